"""Delete runs of lines that occur earlier in the corpus.

The corpus is one sequence of lines, and its suffix array is built by prefix doubling: suffixes are ranked by their
first line, then by 1, 2, 4 ... more lines at a time, each time from the ranks at half the length. Suffixes that share
their first n lines form one interval of the array, and two overlapping ranks name it for any n. For each line, the
shortest run from it and the shortest run up to it that hold enough words are looked up this way: together, these runs
cover every longer repeated run. All but the first copy of a run are deleted. Suffixes that share nothing with others
leave the array early, so that rounds shrink to what is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import WHITESPACE_WORDS, slices, split_words, with_columns
from .storage import read_table, set_aside, stored

#: Words that a repeated run holds at least.
MIN_WORDS = 50
#: Ranges of line hashes that are numbered side by side.
_RANGES = 4096


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """A row per line: doc_id, line, hash, and the lengths in lines of the shortest runs with enough words that begin
    (``ahead``) and end (``behind``) there; 0 where the text is too short."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lists = pc.split_pattern(pc.fill_null(part.column("text").cast(pa.large_string()), ""), "\n")
            lines, offsets = lists.flatten(), np.asarray(lists.offsets, np.int64)
            offsets = offsets - offsets[0]
            total = np.r_[0, np.cumsum(split_words(lines, WHITESPACE_WORDS).counts())]
            number, sizes = np.arange(len(lines)), np.diff(offsets)
            first, last = (np.repeat(o, sizes) for o in (offsets[:-1], offsets[1:]))
            end = np.searchsorted(total, total[:-1] + min_words, "left")  # the run is [number, end)
            begin = np.searchsorted(total, total[1:] - min_words, "right") - 1  # the run is [begin, number]
            hashes = [xxhash.xxh3_64_intdigest(x) for x in lines.cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), pa.array((number - first).astype(np.int32)),
                 pa.array(np.array(hashes, np.uint64).view(np.int64)),
                 pa.array(np.where(end <= last, end - number, 0).astype(np.int32)),
                 pa.array(np.where(begin >= first, number + 1 - begin, 0).astype(np.int32))],
                ["doc_id", "line", "hash", "ahead", "behind"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, line int, hash long, ahead int, behind int")


def _first_ranks(lines: DataFrame) -> DataFrame:
    """Where the suffixes that begin with each repeated line start in the suffix array: hash, rank."""
    counts = lines.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").withColumn("part", F.pmod("hash", F.lit(_RANGES)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    starts = counts.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("part").orderBy("hash").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(F.broadcast(starts), "part")
            .select("hash", (F.col("start") + F.col("within")).alias("rank")))


def suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """Ranks (doc_id, line, level, rank) of the suffixes that share their first 2^level lines with another suffix.

    Suffixes have equal ranks at a level exactly if they share that many lines. Levels go up to runs of ``longest``.
    """
    ranks = lines.join(_first_ranks(lines), "hash").select("doc_id", "line", "rank")
    levels, level = [], 0
    while True:
        ranks = stored(ranks)
        levels.append(ranks.withColumn("level", F.lit(level)))
        step = 1 << level
        if 2 * step > longest or ranks.isEmpty():
            break
        after = Window.partitionBy("doc_id").orderBy("line").rangeBetween(step, step)
        pairs = ranks.withColumn("next", F.max("rank").over(after)).where("next is not null")
        smaller = Window.partitionBy("rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
        doubled = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").select(
            "rank", "next", (F.col("rank") + F.coalesce(F.sum("n").over(smaller), F.lit(0))).alias("doubled"))
        ranks = pairs.join(doubled, ["rank", "next"]).select("doc_id", "line", F.col("doubled").alias("rank"))
        level += 1
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines (doc_id, start, length) that occur earlier, in the order of doc_id and line, without overlapping their first copy."""
    lines = stored(_lines(docs.where(F.col("doc_id").isNotNull()), min_words))
    longest = lines.agg(F.greatest(F.max("ahead"), F.max("behind"))).first()[0] or 0
    ranks = suffix_ranks(lines, longest)
    run = lambda start, length: F.struct(start.alias("start"), F.col(length).alias("length"))
    runs = (lines.join(ranks.where("level = 0").select("doc_id", "line"), ["doc_id", "line"])
            .select("doc_id", F.explode(F.array(run(F.col("line"), "ahead"), run(F.col("line") - F.col("behind") + 1, "behind"))).alias("r"))
            .select("doc_id", "r.*").where("length > 0").distinct()
            .withColumn("level", F.floor(F.log2("length") + 1e-9).cast("int"))
            .withColumn("last", F.expr("start + length - shiftleft(1, level)")))
    at = lambda line, rank: ranks.select("doc_id", F.col("line").alias(line), "level", F.col("rank").alias(rank))
    named = stored(runs.join(at("start", "head"), ["doc_id", "start", "level"]).join(at("last", "tail"), ["doc_id", "last", "level"])
                   .select("doc_id", "start", "length", "head", "tail"))
    first = named.groupBy("length", "head", "tail").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # A run may overlap its own copy, as in a text that repeats one line; what overlaps the first copy belongs to it.
    later = (F.col("doc_id") > F.col("first.doc_id")) | ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("start") >= F.col("first.start") + F.col("length")))
    return named.join(first, ["length", "head", "tail"]).where(later).select("doc_id", "start", "length")


def delete_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Delete runs of lines from texts; adds ``deleted``, the number of lines that went, and ``n_lines`` before that."""
    found = runs.groupBy("doc_id").agg(F.collect_list("start").alias("_starts"), F.collect_list("length").alias("_lengths"))

    def start():
        def work(part: pa.RecordBatch) -> list[pa.Array]:
            texts, deleted, total = [], [], []
            for text, starts, lengths in zip(*(part.column(c) for c in ("text", "_starts", "_lengths"))):
                text, gone = text.as_py(), 0
                size = text.count("\n") + 1 if text else 0
                if text and starts.is_valid:
                    at, n = (x.values.to_numpy() for x in (starts, lengths))
                    edges = np.bincount(at, minlength=size + 1) - np.bincount(at + n, minlength=size + 1)
                    keep = np.cumsum(edges)[:size] == 0
                    gone = size - int(keep.sum())
                    text = "\n".join(line for line, k in zip(text.split("\n"), keep) if k)
                texts.append(text)
                deleted.append(gone)
                total.append(size)
            return [pa.array(texts, pa.string()), pa.array(deleted, pa.int32()), pa.array(total, pa.int32())]
        return work

    names = [c for c in docs.columns if c not in ("_starts", "_lengths", "text")]
    return with_columns(docs.join(found, "doc_id", "left"), start, "text string, deleted int, n_lines int",
                        uses=("text", "_starts", "_lengths"), keep=names)


def deduplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Texts without the later copies of line runs of ``min_words`` words or more.

    Lines end at newlines; a run never crosses texts, and lines are equal if all their characters are. A text that is a
    copy as a whole becomes empty. Null texts stay null. Rows without ``doc_id`` stay as they are; rows that repeat one
    must repeat the text too.
    """
    return delete_runs(docs, later_copies(docs, min_words))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated passages, and how many lines went."""
    return deduplicate_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def delete_repeated_runs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without repeated passages; those that were copies as a whole go."""
    docs, own = set_aside(docs, ("deleted", "n_lines", "_starts", "_lengths"))
    out = deduplicate_lines(docs).where("deleted = 0 or text != ''")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(own)
