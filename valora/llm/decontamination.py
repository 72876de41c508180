"""Find passages of benchmark questions and answers in documents.

Questions and answers are cut into pieces of a few words, and one Aho-Corasick automaton, that reads whole words, finds
these pieces in each document in one pass. A piece that is found is extended to both sides as far as document and
benchmark agree; it counts if a whole window fits. Matches are reported as word ranges and as character offsets in the
original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import ALPHANUMERIC_WORDS, Words, split_words, with_columns
from .storage import read_table, set_aside, stored

#: Words in a window.
WINDOW = 10
#: Bytes of benchmark text in one automaton; a larger benchmark takes several passes.
AUTOMATON_BYTES = 16 << 20

#: Matches that are extended at a time.
_BLOCK = 1 << 19
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_RANGE = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_FIELDS = "n_words long, ranges array<struct<first:int,last:int,start:int,end:int>>, items array<string>"


def _merged(ranges: list[dict]) -> list[dict]:
    out: list[dict] = []
    for r in sorted(ranges, key=lambda r: (r["first"], r["last"])):
        if out and r["first"] <= out[-1]["last"] + 1:
            if r["last"] > out[-1]["last"]:
                out[-1] |= {"last": r["last"], "end": r["end"]}
        else:
            out.append(dict(r))
    return out


def _sequence(split: Words, codes: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words in one array, with a gap before, between and after them; and where each text begins."""
    out = np.full(len(codes) + len(split.offsets), gap, np.int64)
    out[np.arange(len(codes)) + split.owners() + 1] = codes
    return out, split.offsets[:-1] + np.arange(1, len(split.offsets))


def _letters(words: np.ndarray, base: int) -> str:
    """Three letters for each word number below ``base`` cubed, so that no node of an automaton has many children.

    First, second and third letters are different ones; matches therefore begin and end with words.
    """
    digits = np.stack([words // base ** 2, base + words // base % base, 2 * base + words % base], 1) + 1
    return digits.astype("<u4").tobytes().decode("utf-32-le")


def _agree(a: np.ndarray, at: np.ndarray, b: np.ndarray, place: np.ndarray, steps: range) -> np.ndarray:
    """For how many steps in a row the words at these distances from ``at`` and ``place`` are equal."""
    same, n = np.ones(len(at), bool), np.zeros(len(at), np.int64)
    for step in steps:
        same &= a.take(at + step, mode="clip") == b.take(place + step, mode="clip")
        n += same
    return n


class Passages:
    """The benchmark's words, and an automaton that finds pieces of them.

    Pieces are half a window long and lie end to end, so that every window holds one; an item that is shorter than a
    window is one piece. This takes a tenth of the patterns that all windows would.
    """

    def __init__(self, items: Sequence[tuple[str, str]], window: int):
        split = split_words(pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC_WORDS)
        self.ids, self.vocabulary, lengths = [item for item, _ in items], split.vocabulary, split.counts()
        self.words, begin = _sequence(split, split.codes, len(self.vocabulary) + 1)
        self.item, self.needed = np.repeat(np.arange(len(items)), lengths + 1), np.minimum(lengths, window)
        half = (window + 1) // 2
        self.reach = window - half
        self.base = int((len(self.vocabulary) + 2) ** (1 / 3)) + 1
        self.automaton, letters = ahocorasick.Automaton(ahocorasick.STORE_INTS), _letters(self.words, self.base)
        pieces, ends, sizes = [], [], []
        for first, length in zip(begin.tolist(), lengths.tolist()):
            size = half if length >= window else length
            for start in range(first, first + length - size + 1, size) if length else ():
                words = letters[3 * start:3 * (start + size)]
                piece = self.automaton.get(words, -1)
                if piece < 0:
                    piece = len(sizes)
                    self.automaton.add_word(words, piece)
                    sizes.append(size)
                pieces.append(piece)
                ends.append(start + size - 1)
        self.automaton.make_automaton()
        order = np.argsort(np.array(pieces, np.int64), kind="stable")
        self.ends, self.sizes = np.array(ends, np.int64)[order], np.array(sizes, np.int64)
        self.starts = np.r_[0, np.cumsum(np.bincount(np.array(pieces, np.int64), minlength=len(sizes)))]

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First word, last word and item of each stretch of the sequence that holds a window."""
        found = np.array(list(self.automaton.iter(_letters(text, self.base))), np.int64).reshape(-1, 2) // (3, 1)
        times = np.diff(self.starts)[found[:, 1]]
        block = np.cumsum(times) // _BLOCK
        for part in np.split(np.arange(len(found)), np.flatnonzero(np.diff(block)) + 1):
            n = times[part]
            end, piece = np.repeat(found[part], n, axis=0).T
            place = self.ends[self.starts[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)]
            size, item = self.sizes[piece], self.item[place - 1]
            after = _agree(text, end, self.words, place, range(1, self.reach + 1))
            before = _agree(text, end - size, self.words, place - size, range(0, -self.reach, -1))
            whole = before + size + after >= self.needed[item]
            yield (end - size + 1 - before)[whole], (end + after)[whole], item[whole]

    def scan(self, texts: pa.Array) -> list[tuple[int, list[dict], set[str]]]:
        """For each text: its number of words, the ranges of words that lie in windows, and the items that these are from."""
        split = split_words(texts, ALPHANUMERIC_WORDS)
        out = [(n, [], set()) for n in split.counts().tolist()]
        if not len(self.sizes) or not len(split.codes):
            return out
        known = pc.fill_null(pc.index_in(split.vocabulary, self.vocabulary), len(self.vocabulary)).to_numpy(zero_copy_only=False)
        text, begin = _sequence(split, known[split.codes], len(self.vocabulary))
        places: dict[int, list[tuple[int, int]]] = {}
        for first, last, item in self._hits(text):
            row = np.searchsorted(begin, first, "right") - 1
            for i, of in np.unique(np.stack([row, item], 1), axis=0).tolist():
                out[i][2].add(self.ids[of])
            for i, a, b in np.unique(np.stack([row, first - begin[row], last - begin[row]], 1), axis=0).tolist():
                at = places.get(i) or places.setdefault(i, [m.span() for m in _WORD.finditer(texts[i].as_py())])
                out[i][1].append({"first": a, "last": b, "start": at[a][0], "end": at[b][1]})
        return [(n, _merged(ranges), items) for n, ranges, items in out]


@lru_cache(maxsize=1)
def _compiled(items: tuple[tuple[str, str], ...], window: int) -> Passages:
    """The benchmark's passages, built once in each Python worker."""
    return Passages(items, window)


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[tuple[str, str], ...]]:
    block, size = [], 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if text:
            if block and size + len(text) > limit:
                yield tuple(block)
                block, size = [], 0
            block.append((item, text))
            size += len(text)
    yield tuple(block)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None,
                  automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Add to each document ``n_words``, ``ranges`` and ``items``.

    ``ranges`` are the runs of words that lie in any occurrence of a benchmark window (``first`` and ``last`` word from
    0, ``start`` and ``end`` character of the original text); ``items`` the ids of the benchmark items found, sorted as
    strings. ``benchmark`` has ``item_id`` and ``text``. Null and empty texts have no words and match nothing; repeated
    rows are scanned like any other; an empty benchmark finds nothing. ``keep``: columns to return (default: all).
    """
    spark, found = docs.sparkSession, None
    several = (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > automaton_bytes
    kept = [*keep, "text"] if keep is not None and several else keep
    for block in _blocks(benchmark, automaton_bytes):
        shared, first = spark.sparkContext.broadcast(block), found is None

        def start(shared=shared, first=first):
            passages = _compiled(shared.value, window)

            def work(part: pa.RecordBatch) -> list[pa.Array]:
                scans = passages.scan(part.column("text"))
                if not first:  # add to what earlier blocks of the benchmark have found
                    scans = [(n, _merged(r + old), of | set(items)) for (n, r, of), old, items in
                             zip(scans, part.column("ranges").to_pylist(), part.column("items").to_pylist())]
                return [pa.array([n for n, _, _ in scans], pa.int64()), pa.array([r for _, r, _ in scans], pa.list_(_RANGE)),
                        pa.array([sorted(of) for _, _, of in scans], pa.list_(pa.string()))]
            return work

        if first:
            found = with_columns(docs, start, _FIELDS, keep=kept)
        else:
            found = with_columns(stored(found), start, _FIELDS, uses=("text", "ranges", "items"))
    return found if kept == keep or "text" in keep else found.drop("text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: how many of its words lie in passages of the benchmark, and in which items."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
                        F.transform("ranges", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("spans"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    docs, own = set_aside(docs, ("n_words", "ranges", "items"))
    return find_passages(docs, read_table(spark, folder, "benchmark")).where(F.size("items") == 0).select(own)
