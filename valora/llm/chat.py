"""Rebuild conversations from their event logs and render them for training.

A log holds what a chat service streamed: pieces of messages, edits, and answers that were generated anew. The final
messages are folded from it in sequence order and rendered with control strings that no message text can forge.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A rendered message reads OPEN role BODY text CLOSE.
OPEN, BODY, CLOSE = "[INST]", "[/INST]", "</s>"
#: In roles and texts, this character follows the first character of a control string, and doubles itself.
ESCAPE = "\\"

_MESSAGE = re.compile(re.escape(OPEN) + "(.*?)" + re.escape(BODY) + "(.*)" + re.escape(CLOSE), re.DOTALL)
_ESCAPED = re.compile(re.escape(ESCAPE) + "(.)", re.DOTALL)


def escape(text: Column) -> Column:
    """Make control strings in a text harmless; `unescape` restores the text exactly."""
    out = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    for control in (OPEN, BODY, CLOSE):
        out = F.replace(out, F.lit(control), F.lit(control[0] + ESCAPE + control[1:]))
    return out


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages (conv_id, message, role, text) of conversations, from their events.

    ``events``: conv_id, seq (order of the events in a conversation), message (the message's position), kind, role,
    text. A ``delta`` appends its text to the message, an ``edit`` replaces what the message held before, and a
    ``regenerate`` does so too and removes the later messages as they stood then. Null texts are empty. A message's
    role is that of its last event with one, else null. Events that are equal in ``seq`` apply in the order of their
    texts; an event delivered twice applies twice. Rows without ``conv_id``, ``seq`` or ``message`` belong to no
    conversation and are left out.
    """
    conversation = Window.partitionBy("conv_id").orderBy("message")
    message = Window.partitionBy("conv_id", "message")
    redone = F.max(F.when(F.col("kind") == "regenerate", F.col("seq")))
    reset = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    lowest = F.lit(-(2**63))
    live = (
        events.dropna(subset=["conv_id", "seq", "message"])
        .withColumn("message", F.col("message").cast("long"))
        .withColumn("_cut", redone.over(conversation.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("_reset", reset.over(message))
        .withColumn("role", F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).over(message))
        .where(F.col("seq") >= F.greatest(F.coalesce("_cut", lowest), F.coalesce("_reset", lowest)))
    )
    pieces = F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return live.groupBy("conv_id", "message").agg(
        F.first("role").alias("role"),
        F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """Add to each message its rendered form; a conversation's messages in order, joined by nothing, are its text.

    ``rendered`` is the string; the training loss covers its characters from ``loss_start`` to ``loss_end`` (both 0
    unless the role is ``learn``). Null roles and texts are rendered as empty ones.
    """
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    learned = F.coalesce(F.col("role") == learn, F.lit(False))
    start = F.length(role) + len(OPEN + BODY)
    return (messages.withColumn("rendered", F.concat(F.lit(OPEN), role, F.lit(BODY), text, F.lit(CLOSE)))
            .withColumn("loss_start", F.when(learned, start).otherwise(0))
            .withColumn("loss_end", F.when(learned, F.length("rendered") - len(CLOSE)).otherwise(0)))


def parse_rendered(rendered: str) -> tuple[str, str]:
    """Role and text of one rendered message."""
    role, text = _MESSAGE.fullmatch(rendered).groups()
    return unescape(role), unescape(text)


def summarize(rendered: DataFrame) -> DataFrame:
    """One row per conversation, read back from its rendered messages: sizes, and digests of its turns and loss texts.

    The messages stream through a task in order, so that a conversation of any length takes the memory of one batch.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, turns, loss, counts = None, None, None, None

        def row() -> pd.DataFrame:
            n, learned, size = counts
            return pd.DataFrame([(current, n, turns.hexdigest(), learned, loss.hexdigest(), size)], columns=columns)

        for frame in frames:
            done = []
            for conv, text, start, end in zip(frame["conv_id"], frame["rendered"], frame["loss_start"], frame["loss_end"]):
                if conv != current:
                    if current is not None:
                        done.append(row())
                    current, turns, loss, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, body = parse_rendered(text)
                learned = unescape(text[start:end])
                turns.update(f"{role}\n{body}\n".encode())
                loss.update(learned.encode())
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(text)]
            if done:
                yield pd.concat(done)
        if current is not None:
            yield row()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    columns = [field.split()[0] for field in schema.split(", ")]
    return (rendered.select("conv_id", "message", "rendered", "loss_start", "loss_end")
            .repartition("conv_id").sortWithinPartitions("conv_id", "message").mapInPandas(run, schema))


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold, render and read back every conversation of an event log."""
    return summarize(render(fold_events(events)))
