"""Encode texts to the ids of a byte-level byte-pair tokenizer and back, many words at a time.

The definition is a JSON file of the ``tokenizers`` library. Texts are cut into words by rules on character classes, and
each distinct word of a slice is encoded once. For this, the bytes of all distinct words lie in one flat array of
symbols. A round looks up the rank of every pair of neighbours by binary search over the sorted merge pairs, finds the
lowest rank in each word, and merges the pairs that have it; words without a pair left are done.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from .batches import code_points, with_columns
from .storage import read_table

#: The definition in the folder of public tokenizers that TOKENIZER_DIR names.
DEFINITION = "byte_bpe_50k.json"

_SLICE_BYTES = 4 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)
#: English endings that are words of their own.
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
_NEVER = np.int32(np.iinfo(np.int32).max)


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a definition: itself if it is printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    return [chr(c) for _, c in sorted([*((b, b) for b in shown), *((b, 256 + i) for i, b in enumerate(hidden))])]


def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    classes, everything = np.zeros(0x110000, np.uint8), "".join(map(chr, range(0x110000)))
    library = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for kind, pattern, before in ((LETTER, r"\p{L}+", "a"), (NUMBER, r"\p{N}+", "1"), (SPACE, r"\s+", "")):
        for run in regex.finditer(pattern, everything):
            classes[run.start():run.end()] = kind
            for c in run.group() if before else "":
                # Versions of Unicode differ in their newest characters; these are classed as the library does.
                if unicodedata.category(c) == "Cn" and len(library.pre_tokenize_str(before + c)) > 1:
                    classes[ord(c)] = OTHER
    return classes


def word_starts(chars: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a word begins at each character of texts that lie one after the other; ``ends`` are their offsets.

    Words are runs of one class. A plain space belongs to the run after it; any other white space before a run is a
    word of its own, apart from the white space before that.
    """
    n = len(chars)
    first = np.zeros(n + 1, bool)
    first[ends] = True
    kind = classes[chars]
    run = first[:-1].copy()
    run[1:] |= kind[1:] != kind[:-1]
    last = np.append(run[1:], True)
    space = kind == SPACE
    gap = space & last & ~first[1:]  # white space right before another run
    starts = run | gap
    joined = np.flatnonzero(gap & (chars == 32)) + 1
    starts[joined] = False
    quote = np.flatnonzero((chars == 39) & run)
    quote = quote[starts[quote]]
    for ending in _ENDINGS:
        size = len(ending) + 1
        at = quote[quote + size <= n]
        same = np.ones(len(at), bool)
        for i, letter in enumerate(ending, 1):
            same &= (chars[at + i] == ord(letter)) & ~first[at + i]
        starts[at[same] + 1] = False
        after = at[same] + size
        starts[after[after < n]] = True
    return starts


class BytePairEncoder:
    """A compiled tokenizer definition. ``special`` tells whether special tokens' strings in a text stand for these tokens."""

    def __init__(self, definition: str, special: bool = True):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        unsupported = (model["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel" or not split.get("use_regex", True)
                       or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
                       or any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")))
        if unsupported:
            raise ValueError("only byte-level byte-pair tokenizers without normalizer are supported")
        self.prefix = split["add_prefix_space"]
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {content.encode(): i for content, i in added.items()} if special else {}
        vocabulary = model["vocab"]
        self.size = max([*vocabulary.values(), *added.values()]) + 1
        spelled = [b""] * self.size
        for content, i in [*vocabulary.items(), *added.items()]:
            spelled[i] = bytes(map(byte_of.get, content)) if all(c in byte_of for c in content) else content.encode()
        self.spelled = pa.array(spelled, pa.large_binary())
        self.bytes = np.array([vocabulary[c] for c in byte_of], np.int64)
        self.classes = character_classes()
        self._compile_merges(vocabulary, [m.split(" ") if isinstance(m, str) else m for m in model["merges"]], spelled)

    def _compile_merges(self, vocabulary: dict[str, int], merges: list[list[str]], spelled: list[bytes]) -> None:
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = np.append(keys[order], -1), np.append(order, _NEVER).astype(np.int32), np.append(pairs[order, 2], -1)
        made = np.full(self.size, -1)
        np.maximum.at(made, pairs[:, 2], np.arange(len(pairs)))
        #: No merge can make a pair that ranks before itself, so equal pairs of a word may merge at once.
        self.ordered = bool((made[pairs[:, :2]].max(1, initial=-1) < np.arange(len(pairs))).all())
        #: Pairs of bytes within a piece. Between all others no merge can reach across, so words are cut there.
        self.inside = np.zeros(1 << 16, bool)
        for i in set(pairs[:, 2].tolist()):
            piece = np.frombuffer(spelled[i], np.uint8).astype(np.int64)
            self.inside[piece[:-1] << 8 | piece[1:]] = True

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair of neighbours is among the sorted merge pairs; the last place stands for none."""
        wanted = left * self.size + right
        at = np.searchsorted(self.keys[:-1], wanted)
        return np.where(self.keys[at] == wanted, at, len(self.keys) - 1)

    def encode_words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words whose bytes lie one after the other, and the byte at which each id begins."""
        done = np.full(len(data), -1, np.int64)
        symbols, at = self.bytes[data], np.arange(len(data))
        first = np.zeros(len(data) + 1, bool)
        first[starts] = first[-1] = True
        first[1:-1] |= ~self.inside[data[:-1].astype(np.int64) << 8 | data[1:]]
        first = first[:-1]
        last = np.append(first[1:], True)[:len(data)]
        place = np.full(len(data), len(self.keys) - 1)
        stale = np.flatnonzero(~last)
        while len(symbols):
            place[stale] = self._ranks(symbols[stale], symbols[stale + 1])
            rank = self.ranks[place]
            begins = np.flatnonzero(first)
            sizes = np.diff(np.append(begins, len(symbols)))
            least = np.minimum.reduceat(rank, begins)
            going = np.repeat(least != _NEVER, sizes)
            done[at[~going]] = symbols[~going]
            hit = going & (rank == np.repeat(least, sizes))
            if self.ordered:  # of a run such as x x x, every other pair merges, from the left
                hits = np.flatnonzero(hit)
                run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
                hit[hits[(np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))) % 2 == 1]] = False
            else:
                hits = np.flatnonzero(hit)
                owner = np.searchsorted(begins, hits, side="right")
                hit[hits[1:][owner[1:] == owner[:-1]]] = False
            symbols = np.where(hit, self.merged[place], symbols)
            last[:-1] |= hit[:-1] & last[1:]
            stays = going & ~np.append(False, hit[:-1])
            fresh = (hit | np.append(hit[1:], False))[stays]
            symbols, at, first, last, place = symbols[stays], at[stays], first[stays], last[stays], place[stays]
            place[last] = len(self.keys) - 1
            stale = np.flatnonzero(fresh & ~last)
        begins = np.flatnonzero(done >= 0)
        return done[begins], begins

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Lists of ids; null and empty texts have none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.prefix:
            add = pc.and_(pc.greater(pc.binary_length(texts), 0), pc.invert(pc.starts_with(texts, " ")))
            texts = pc.binary_join_element_wise(pc.if_else(add, " ", "").cast(pa.large_string()), texts, pa.scalar("", pa.large_string()))
        chars, ends = code_points(texts, lower=False)
        text_ends = ends
        special = self._special_spans(texts, ends)
        if len(special):
            ends = np.unique(np.concatenate((ends, special.ravel())))
        starts = word_starts(chars, ends, self.classes)
        for begin, end in special:
            starts[begin + 1:end] = False
        data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
        byte_at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        begins = np.flatnonzero(starts)
        bounds = byte_at[np.append(begins, len(chars))]
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(bounds.astype(np.int64).tobytes()),
                                                                      pa.py_buffer(data)]).dictionary_encode()
        distinct, codes = words.dictionary, words.indices.to_numpy()
        _, offsets, flat = distinct.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(distinct) + 1]
        flat = np.frombuffer(flat, np.uint8)[:offsets[-1]] if len(distinct) else np.zeros(0, np.uint8)
        ids, at = self.encode_words(flat, offsets[:-1])
        first = np.searchsorted(at, offsets)
        for content, i in self.special.items():
            found = pc.index(distinct, pa.scalar(content, pa.large_binary())).as_py() if len(special) else -1
            if found >= 0:  # the word keeps its place among the ids, with a single one
                ids = np.concatenate((ids[:first[found]], [i], ids[first[found + 1]:]))
                first[found + 1:] -= first[found + 1] - first[found] - 1
        sizes = np.diff(first)
        lengths = sizes[codes]
        after = np.r_[0, np.cumsum(lengths)]
        out = ids[np.arange(after[-1]) + np.repeat(first[:-1][codes] - after[:-1], lengths)]
        return pa.ListArray.from_arrays(after[np.searchsorted(begins, text_ends)].astype(np.int32), out.astype(np.int32))

    def _special_spans(self, texts: pa.Array, ends: np.ndarray) -> np.ndarray:
        """Begin and end of each special token's string, in characters of all texts together."""
        spans = []
        if self.special:
            pattern = "|".join(re.escape(s.decode()) for s in sorted(self.special, key=len, reverse=True))
            holds = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(holds).tolist():
                spans += [(ends[i] + m.start(), ends[i] + m.end()) for m in re.finditer(pattern, texts[i].as_py())]
        return np.array(spans, np.int64).reshape(-1, 2)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts that lists of ids stand for; bytes that are not UTF-8 become U+FFFD."""
        pieces = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.spelled.take(ids.flatten()))
        return [b.decode("utf-8", "replace") for b in pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()]


@lru_cache(maxsize=2)
def compiled(definition: str, special: bool = True) -> BytePairEncoder:
    """The definition's encoder; a worker process compiles it once."""
    return BytePairEncoder(definition, special)


def definition_file(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFINITION), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, special: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the tokens of each text. A column of this name is replaced; null and empty texts have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def start():
        encoder = compiled(shared.value, special)
        return lambda part: [encoder.encode(part.column("text"))]

    return with_columns(docs, start, "ids array<int>", keep=keep, limit=_SLICE_BYTES)


def decode_ids(rows: DataFrame, definition: str) -> DataFrame:
    """Add ``text``, decoded from the column ``ids``. A column of this name is replaced; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(definition)

    decode = F.arrow_udf(lambda ids: pa.array(compiled(shared.value).decode(ids), pa.string()), "string")
    return rows.withColumn("text", decode(F.coalesce("ids", F.array().cast("array<int>"))))


def round_trips(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode each text in one pass: doc_id, n_tokens, and digests of the ids and of the decoded text.

    Ids are digested as little-endian 32-bit integers, texts in UTF-8. Null and empty texts have no tokens. Each row
    counts by itself, so repeated rows come out as often as they went in.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def start():
        encoder = compiled(shared.value)

        def work(part: pa.RecordBatch) -> list[pa.Array]:
            ids = encoder.encode(part.column("text"))
            flat, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_pylist()
            return [ids.value_lengths().cast(pa.int64()),
                    pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])], pa.string()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in encoder.decode(ids)], pa.string())]
        return work

    return with_columns(docs, start, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep=["doc_id"], limit=_SLICE_BYTES)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text they decode to."""
    return round_trips(read_table(spark, folder, "documents"), definition_file())
