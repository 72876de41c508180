"""Quality scores of documents: the labels of their nearest labelled neighbours in a latent-semantic space.

A text's vector holds the weighted counts of its hashed character pairs and triples, case and punctuation included,
and of repeated words; a truncated singular value decomposition of labelled texts gives the latent space. Each
document is compared with every labelled vector, in blocks, and its nearest neighbours vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .batches import WHITESPACE_WORDS, code_points, slices, split_words, with_columns
from .labels import fold, labelled_sample
from .storage import read_table

#: Labelled documents to fit on and to vote, counts per text, latent dimensions, and voters.
SAMPLE_ROWS, BUCKETS, DIMENSIONS, NEIGHBOURS = 8192, 1024, 64, 15
#: Score from which a document counts as good.
GOOD = 0.7
#: Documents with this remainder (modulo 4) are held out.
HELD_OUT, FOLDS = 2, 4

_SLICE_BYTES, _BLOCK = 2 << 20, 512
#: Buckets set apart for repeated words, by how far back the word was seen.
_REPEATS = 8


def term_counts(texts: pa.Array) -> np.ndarray:
    """One row per text: logarithms of its counts, without weights."""
    chars, offsets = code_points(texts, lower=False)
    n, width = len(texts), BUCKETS
    owner = np.repeat(np.arange(n), np.diff(offsets))
    out = np.zeros(n * width)
    chars = chars.astype(np.uint64)
    for order in (2, 3):
        code = np.zeros(max(0, len(chars) - order + 1), np.uint64)
        for i in range(order):
            code = code * np.uint64(0x9E3779B97F4A7C15) + chars[i:i + len(code)]
        whole = owner[:len(code)] == owner[order - 1:]
        bucket = (code * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)) % np.uint64(width - _REPEATS)
        out += np.bincount((owner[:len(code)] * width)[whole] + bucket[whole].astype(np.int64), minlength=n * width)
    words = split_words(texts, WHITESPACE_WORDS)
    of = words.owners()
    for back in range(1, _REPEATS + 1):
        same = (words.codes[back:] == words.codes[:-back]) & (of[back:] == of[:-back])
        out += np.bincount(of[back:][same] * width + width - back, minlength=n * width)
    return np.log1p(out).astype(np.float32).reshape(n, width)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourModel:
    weights: np.ndarray  # of the counts
    axes: np.ndarray  # latent space
    vectors: np.ndarray  # of the labelled texts
    labels: np.ndarray
    share: float  # of good texts; the score where nothing is similar

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(counts * self.weights) @ self.axes)

    def scores(self, texts: pa.Array) -> np.ndarray:
        own, k = self.latent(term_counts(texts)), min(NEIGHBOURS, len(self.labels))
        out = np.full(len(own), self.share)
        for at in range(0, len(own) if k else 0, _BLOCK):
            cosine = own[at:at + _BLOCK] @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            vote = np.take_along_axis(cosine, near, axis=1).clip(min=0).astype(np.float64) ** 4
            total = vote.sum(axis=1)
            out[at:at + _BLOCK] = np.where(total > 0, (vote * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), self.share)
        return out.clip(0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, dimensions: int = DIMENSIONS) -> NeighbourModel:
    """Fit on about ``rows`` labelled documents outside the held-out fold; without any, every score is 0.5."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_SLICE_BYTES):
            found = [row.tobytes() for row in term_counts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(found, pa.binary())], ["label", "counts"])

    sample = labelled_sample(docs.where(fold(FOLDS) != HELD_OUT), labels, "quality", rows)
    table = sample.selectExpr("text", "int(label) label").mapInArrow(counts, "label int, counts binary").toArrow()
    known = table.column("label").to_numpy().astype(np.float64)
    matrix = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.float32).reshape(-1, BUCKETS)
    weights = np.log((1 + len(matrix)) / (1 + (matrix > 0).sum(axis=0))).astype(np.float32) + 1
    rows_ = _unit(matrix * weights)
    _, axes = np.linalg.eigh((rows_.T @ rows_).astype(np.float64))
    model = NeighbourModel(weights, axes[:, ::-1][:, :dimensions].astype(np.float32), np.zeros((0, dimensions), np.float32),
                           known, float(known.mean()) if len(known) else 0.5)
    model.vectors = model.latent(matrix)
    return model


def score_quality(docs: DataFrame, model: NeighbourModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 (poor) to 1 (good), and ``predicted``, 1 from a score of 0.7 on.

    Null and empty texts are similar to nothing and get the share of good texts among the labelled ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(part: pa.RecordBatch) -> list[pa.Array]:
            pieces = slices(iter([part]), part.schema.names[0], _SLICE_BYTES)
            scores = np.concatenate([shared.value.scores(piece.column("text")) for piece in pieces])
            return [pa.array(scores, pa.float64()), pa.array((scores >= GOOD).astype(np.int32))]
        return work

    return with_columns(docs, start, "score double, predicted int", keep=keep)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether the document was held out from fitting."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")), keep=["doc_id"])
    return scored.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score", "predicted")
