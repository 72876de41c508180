"""Toxicity scores of documents: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

An n-gram counts by its rate in a text: occurrences per 1000 characters. So texts of any length compare, and n-grams
tell that occur in all texts but more often in toxic ones. The rate is multiplied by the log ratio of the n-gram's mean
rates in toxic and other texts (smoothed by one occurrence), and a logistic regression weighs these values. Only the
n-grams with the most evidence for either class are kept, by the likelihood-ratio statistic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import code_points, ngram_codes, slices, with_columns
from .labels import fold, labelled_sample
from .storage import read_table, set_aside, stored

#: Lengths of the n-grams, in characters.
ORDERS = (4, 5)
#: Labelled documents to fit on, and n-grams to keep.
SAMPLE_ROWS, FEATURES = 20_000, 4096
#: Documents with this remainder (modulo 5) are held out.
HELD_OUT, FOLDS = 0, 5

_FILTER_BITS = 22
#: Text worked on at a time, in bytes. Each character has several 8-byte codes, and sorting them needs as much again.
_SLICE_BYTES = 2 << 20


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each order: a code of the n-gram at every character of the joined texts, the texts' offsets, and the order."""
    chars, offsets = code_points(texts)
    for order, codes in ngram_codes(chars, ORDERS):
        yield codes, offsets, order


@dataclass
class NGramModel:
    codes: np.ndarray  # sorted
    values: np.ndarray
    bias: float = 0.0

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of text and feature, each once, and the feature's rate in the text."""
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[self.codes >> np.uint64(64 - _FILTER_BITS)] = True
        pairs, lengths = [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
        for codes, offsets, order in ngrams(texts):
            lengths = np.diff(offsets)
            at = np.flatnonzero(known[codes >> np.uint64(64 - _FILTER_BITS)]) if len(self.codes) else np.zeros(0, int)
            feature = np.searchsorted(self.codes, codes[at]).clip(max=max(0, len(self.codes) - 1))
            text = np.searchsorted(offsets, at, "right") - 1
            same = (self.codes[feature] == codes[at]) & (at + order <= offsets[text + 1]) if len(at) else np.zeros(0, bool)
            pairs.append(text[same] * len(self.codes) + feature[same])
        found, times = np.unique(np.concatenate(pairs), return_counts=True)
        text, feature = np.divmod(found, max(1, len(self.codes)))
        return text, feature, 1000 * times / lengths[text]

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, feature, rate = self.hits(texts)
        total = self.bias + np.bincount(text, self.values[feature] * rate, minlength=len(texts))
        return 1 / (1 + np.exp(-total.clip(-500, 500)))


def _summed_rates(sample: DataFrame) -> DataFrame:
    """An n-gram's rates, summed over the documents of each class: code, n0, n1.

    The sums are whole numbers of occurrences per million characters, so they don't depend on the order of addition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_SLICE_BYTES):
            labels = part.column("label").to_numpy()
            seen, rates = ([np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]), ([np.zeros(0)], [np.zeros(0)])
            for codes, offsets, order in ngrams(part.column("text")):
                for label, start, end in zip(labels, offsets, offsets[1:]):
                    if end - start >= order:
                        found, times = np.unique(codes[start:end - order + 1], return_counts=True)
                        seen[label].append(found)
                        rates[label].append(np.rint(1e6 * times / (end - start)))
            codes, at = np.unique(np.concatenate(seen[0] + seen[1]), return_inverse=True)
            split = sum(map(len, seen[0]))
            sums = [np.bincount(x, np.concatenate(r), minlength=len(codes)).astype(np.int64) for x, r in zip((at[:split], at[split:]), rates)]
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *map(pa.array, sums)], ["code", "n0", "n1"])

    return sample.mapInArrow(run, "code long, n0 long, n1 long").groupBy("code").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def logistic_regression(row: np.ndarray, column: np.ndarray, value: np.ndarray, y: np.ndarray, width: int,
                        penalty: float = 1e-4, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias for sparse rows (coordinates), by Adam on the whole sample."""
    w, m, v = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(w[-1] + np.bincount(row, w[column] * value, minlength=len(y))).clip(-500, 500)))
        error = (p - y) / len(y)
        g = np.r_[np.bincount(column, error[row] * value, minlength=width) + penalty * w[:-1], error.sum()]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, features: int = FEATURES) -> NGramModel:
    """Fit on about ``rows`` labelled documents outside the held-out fold.

    Without labels of both classes, the model has no features and scores every text with the share of toxic labels.
    """
    sample = stored(labelled_sample(docs.where(fold(FOLDS) != HELD_OUT), labels, "toxic", rows).select(
        "text", F.col("label").cast("long").alias("label")))
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n0, n1 = size.get(0, 0), size.get(1, 0)
    if not n0 or not n1:
        return NGramModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((n1 + 0.5) / (n0 + 0.5))))
    a, b = F.col("n1") / 1000, F.col("n0") / 1000  # per 1000 characters
    part = lambda k, n: F.when(k > 0, k * F.log(k * (n0 + n1) / ((a + b) * n))).otherwise(0.0)
    evidence = part(a, n1) + part(b, n0)
    ratio = F.log((a + 1) / (n1 + 2)) - F.log((b + 1) / (n0 + 2))
    best = (_summed_rates(sample).select("code", evidence.alias("evidence"), ratio.alias("ratio"))
            .where(F.abs("ratio") >= 1).orderBy(F.desc("evidence"), "code").limit(features).collect())
    codes = np.array([r["code"] for r in best], np.int64).view(np.uint64)
    order = np.argsort(codes)
    model = NGramModel(codes[order], np.array([r["ratio"] for r in best])[order])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_SLICE_BYTES):
            text, feature, rate = model.hits(part.column("text"))
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, x) for x in (feature.astype(np.int32), rate.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([part.column("label"), *lists], ["label", "features", "rates"])

    rows = sample.mapInArrow(found, "label long, features array<int>, rates array<float>").toArrow()
    lists = rows.column("features").combine_chunks()
    column, rate = lists.flatten().to_numpy(), rows.column("rates").combine_chunks().flatten().to_numpy()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    weights, bias = logistic_regression(row, column, model.values[column] * rate, rows.column("label").to_numpy(), len(codes))
    return NGramModel(model.codes, model.values * weights, bias)


def score_toxicity(docs: DataFrame, model: NGramModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 (harmless) to 1 (toxic), and ``predicted``, 1 from a score of 0.5 on.

    Null and empty texts, and texts shorter than an n-gram, get the score of a text without known n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(part: pa.RecordBatch) -> list[pa.Array]:
            scores = shared.value.scores(part.column("text"))
            return [pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))]
        return work

    return with_columns(docs, start, "score double, predicted int", keep=keep, limit=_SLICE_BYTES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and whether the document was held out from fitting."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")), keep=["doc_id"])
    return scored.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score", "predicted")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier doesn't call toxic."""
    docs, own = set_aside(docs, ("score", "predicted"))
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
    return scored.where("predicted = 0").select(own)
