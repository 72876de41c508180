"""Group words that differ in one letter, and lead rare spellings to the frequent word they stand for.

Two words differ by one insertion, deletion or replacement at most if one of two disjoint bigrams of the first is intact in
the second. These two, the word's pivots, are chosen among its rarest bigrams by dynamic programming, and are looked up
among the rarest bigrams of all other words. With an intact pivot, the edit lies on one side of it. The other side is then
equal, and so is one half of the edited side; both join the key, with the pivot's position and the length of the word.
This keeps the groups of words that share a key small, however many words share a bigram. Pairs are verified at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import code_points, slices
from .storage import stored

#: Shorter and rarer words are left out. Below four letters, a word's rarest bigrams might all overlap.
LETTERS, OCCURRENCES = 7, 2
#: A word's form occurs at least this many times as often.
RATIO = 10

#: Bigrams among which the pivots are chosen; of three, two are disjoint.
_RAREST = 3
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _is_letter(chars: np.ndarray) -> np.ndarray:
    return (chars >= 97) & (chars <= 122) | (chars >= 0xC0) & (chars <= 0xFF)


def count_words(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """How often each word occurs in all texts: word, n.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            chars, ends = code_points(part.column("text"))
            inside, first = _is_letter(chars), np.zeros(len(chars) + 1, bool)
            first[ends] = True
            begins = np.flatnonzero(inside & (first[:-1] | ~np.append(False, inside[:-1])[:len(chars)]))
            after = np.flatnonzero(inside & (first[1:] | ~np.append(inside[1:], False)[:len(chars)])) + 1
            long = after - begins >= letters
            begins, sizes = begins[long], (after - begins)[long]
            offsets = np.r_[0, np.cumsum(sizes)]
            data = chars[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)].astype(np.uint8).tobytes()  # all below U+0100
            words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data)])
            counted = words.value_counts()
            yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counted.field(0).to_pylist()], pa.string()), counted.field(1)],
                                             ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The indexes and the characters (one row each) of words of each length."""
    chars, ends = code_points(words, lower=False)
    sizes = np.diff(ends)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        for some in np.array_split(rows, -(-len(rows) * size // (1 << 20)) or 1):
            yield some, chars[ends[some][:, None] + np.arange(size)].astype(np.uint64)


def _bigrams(chars: np.ndarray) -> np.ndarray:
    return (chars[:, :-1] << np.uint64(8) | chars[:, 1:]).astype(np.int64)


def bigram_ranks(words: DataFrame) -> np.ndarray:
    """The rank of each bigram, from the one in the fewest places up. There are 90 letters, so at most 8,100 bigrams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for part in batches:
            for _, chars in _by_length(part.column("word")):
                counts += np.bincount(_bigrams(chars).ravel(), minlength=1 << 16)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bigram", "n"])

    counts = words.select("word").mapInArrow(run, "bigram long, n long").groupBy("bigram").agg(F.sum("n").alias("n")).toArrow()
    counts = counts.sort_by([("n", "ascending"), ("bigram", "ascending")])
    ranks = np.zeros(1 << 16, np.int64)
    ranks[counts.column("bigram").to_numpy()] = np.arange(1, len(counts) + 1)
    return ranks


def rarest_and_pivots(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length, with the ranks of their bigrams: which bigrams are among the rarest, and the places of two pivots.

    The pivots are disjoint and have the least sum of ranks. The best place for one up to each position comes first,
    then the best place for a second one after it.
    """
    rarest = ranks <= np.sort(ranks, 1)[:, _RAREST - 1:_RAREST]
    cost = np.where(rarest, ranks, 1 << 40)
    one = np.minimum.accumulate(cost, 1)
    second = np.argmin(cost[:, 2:] + one[:, :-2], 1) + 2
    first = np.argmin(np.where(np.arange(cost.shape[1]) <= second[:, None] - 2, cost, 1 << 41), 1)
    return rarest, np.stack((first, second), 1)


class _Parts:
    """Hashes of parts of words that have one length."""

    def __init__(self, chars: np.ndarray):
        self.size = chars.shape[1]
        self.upto = np.zeros((len(chars), self.size + 1), np.uint64)
        self.power = np.cumprod(np.append(np.uint64(1), np.full(self.size, _BASE)))
        for i in range(self.size):
            self.upto[:, i + 1] = self.upto[:, i] * _BASE + chars[:, i] + np.uint64(1)

    def hashed(self, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.upto[row, end] - self.upto[row, start] * self.power[end - start]

    def keys(self, row: np.ndarray, at: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys of the bigrams at the places ``at``, for comparison with words of a given size: the rows and their keys.

        A word of that size that holds the bigram, and differs in one edit to the right or the left of it, has one of
        the keys in common, computed there for its own size.
        """
        n, zero, whole = self.size, np.zeros_like(at), np.full_like(at, self.size)

        def key(kind: int, place: np.ndarray, one: np.ndarray, other: np.ndarray | int = 0) -> np.ndarray:
            mixed = (one * _MIX ^ (one >> np.uint64(29))) + other
            return (mixed ^ (mixed >> np.uint64(32))) * _BASE + ((place * 4 + kind) * (1 << 20) + size).astype(np.uint64) * _MIX

        right = size - at - 2  # letters after the bigram in the other word
        near = np.maximum(right, 0) // 2
        ok, far = right >= 0, (right >= 0) & (near > 0)
        yield row[ok], key(0, at[ok], self.hashed(row[ok], zero[ok], (at + 2 + near)[ok]))
        yield row[far], key(1, at[far], self.hashed(row[far], zero[far], at[far] + 2),
                            self.hashed(row[far], (n - right + near)[far], whole[far]))
        left, after = at + size - n, n - at - 2  # letters before the bigram in the other word, and after it in both
        near = np.maximum(left, 0) // 2
        ok, far = left >= 0, (left >= 0) & (near > 0)
        yield row[ok], key(2, after[ok], self.hashed(row[ok], (at - near)[ok], whole[ok]))
        yield row[far], key(3, after[far], self.hashed(row[far], at[far], whole[far]), self.hashed(row[far], zero[far], (left - near)[far]))


def _keys(words: DataFrame, ranks: np.ndarray, pivots: bool) -> DataFrame:
    """Keys of each word's pivots, or of its rarest bigrams: key, word, n."""
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for some, chars in _by_length(part.column("word")):
                parts, (rarest, pair) = _Parts(chars), rarest_and_pivots(shared.value[_bigrams(chars)])
                row, at = (np.repeat(np.arange(len(some)), 2), pair.ravel()) if pivots else np.nonzero(rarest)
                sizes = (parts.size - 1, parts.size, parts.size + 1) if pivots else (parts.size,)
                for rows, keys in (found for size in sizes for found in parts.keys(row, at, size)):
                    own = part.select(["word", "n"]).take(pa.array(some[rows]))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *own.columns], ["key", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "key long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ in one edit, both ways round: word, n, near, near_n."""
    ranks = bigram_ranks(words)
    one = _keys(words, ranks, pivots=True)
    other = _keys(words, ranks, pivots=False).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = one.join(other, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    ordered = F.when(F.col("word") < F.col("near"), F.struct("word", "n", "near", "near_n")).otherwise(
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    once = pairs.select(ordered.alias("pair")).select("pair.*").distinct()
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return once.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), back)).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last one: word, root. A form is far more frequent, so there are no circles."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")))
    return roots.drop("moved")


def spelling_forms(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES, ratio: int = RATIO) -> DataFrame:
    """Each word of the texts with the form it is a spelling of: word, form, root, n, n_near, form_n.

    ``n_near`` counts the words that differ in one letter. The most frequent of these is the form if it occurs ``ratio``
    times as often (ties: the first by code points), else there is none. ``root`` is the end of a chain of forms, the
    word itself without one. Words are those of `count_words`, with at least ``letters`` letters and ``occurrences``.
    """
    if letters < 4:
        raise ValueError("words need at least four letters")
    words = stored(count_words(docs, letters, occurrences))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
