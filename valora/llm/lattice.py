"""Log-probabilities of documents under a subword unigram model that sums over all segmentations.

The pieces of a public tokenizer span a lattice over each word; a forward recursion in log space adds up the
probabilities of all paths. Pieces never run across the start of a word, so a document's probability is the product
of its words' and of the end token's. The vocabulary's own scores are the prior of the piece probabilities, which
expectation maximization then fits to the distinct words of the training documents. A word that these hold has one
more path: an arc for the whole word, weighted by its count against the number of distinct words (Witten-Bell). Word
counts alone give a plain unigram baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .batches import WHITESPACE_WORDS, code_points, ngram_codes, slices, split_words
from .labels import fold
from .sentencepiece import model_file
from .storage import read_table, stored, with_row_keys

#: Documents with this remainder (modulo 7) are held out.
HELD_OUT, FOLDS = 2, 7
#: Rounds of expectation maximization, and how many counts the prior is worth.
ROUNDS, PRIOR = 2, 1000.0
#: The most frequent words, which each task scores by itself; all others are joined to their counts.
COMMON = 1 << 16

#: Characters that are scored side by side; a longer word is a block of its own.
_BLOCK = 240_000
_FILTER_BITS = 22


@dataclass
class PieceModel:
    """Log-probabilities of pieces. After the pieces come one for the bytes of unknown characters, and the end token."""

    codes: np.ndarray  # sorted n-gram codes of the pieces
    logp: np.ndarray
    longest: int

    @classmethod
    def from_vocabulary(cls, model: bytes) -> PieceModel:
        """Scores of a unigram vocabulary are log-probabilities; merge ranks of a byte-pair one become a Zipf law."""
        library = SentencePieceProcessor(model_proto=model)
        own = [i for i in range(library.vocab_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        pieces, scores = [library.id_to_piece(i) for i in own], np.array([library.get_score(i) for i in own])
        ranks = bool(len(scores)) and float(scores.min()) < -1000
        weights = 1 / (2.7 - scores) if ranks else np.exp(scores)
        codes = np.array([[c for _, c in ngram_codes(np.frombuffer(p.encode("utf-32-le"), np.uint32), [len(p)])][0][0] for p in pieces], np.uint64)
        order = np.argsort(codes)
        p = np.r_[weights[order], weights.mean() * np.ones(2)]
        return cls(codes[order], np.log(p / p.sum()), max(map(len, pieces)))

    def _arcs(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece length and character: the piece that begins there (-1: none) and its log-probability."""
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[self.codes >> np.uint64(64 - _FILTER_BITS)] = True
        piece = np.full((self.longest, len(chars)), -1, np.int32)
        left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(chars))  # characters up to the word's end
        for n, codes in ngram_codes(chars, range(1, self.longest + 1)):
            at = np.flatnonzero(known[codes >> np.uint64(64 - _FILTER_BITS)] & (left[:len(codes)] >= n))
            found = np.searchsorted(self.codes, codes[at]).clip(max=len(self.codes) - 1)
            same = self.codes[found] == codes[at]
            piece[n - 1, at[same]] = found[same]
        logp = np.where(piece >= 0, self.logp[piece], -np.inf)
        unknown = piece[0] < 0
        size = 1 + (chars > 0x7F) + (chars > 0x7FF).astype(int) + (chars > 0xFFFF)
        logp[0, unknown] = size[unknown] * (self.logp[-2] - np.log(256))
        piece[0, unknown] = len(self.codes)
        return piece, logp

    def _forward(self, logp: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-probability of all paths to each position; ``sizes`` fall. Word i's positions begin at starts[i] + i."""
        first = starts + np.arange(len(starts))
        alpha = np.full(int(sizes.sum()) + len(sizes), -np.inf)
        alpha[first] = 0
        for t in range(1, int(sizes.max(initial=0)) + 1):
            n = np.searchsorted(-sizes, -t, "right")
            at, char = first[:n] + t, starts[:n] + t
            alpha[at] = np.logaddexp.reduce([alpha[at - k] + logp[k - 1, char - k] for k in range(1, min(t, self.longest) + 1)])
        return alpha

    def blocks(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, tuple]]:
        """Per block of words: their indexes, their log-probabilities, and the lattice."""
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        order = np.argsort(-sizes, kind="stable")
        for index in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // _BLOCK)) + 1) if words else ():
            chars, ends = code_points(pa.array(["▁" + words[j] for j in index], pa.large_string()), lower=False)
            piece, logp = self._arcs(chars, ends)
            starts, sizes = ends[:-1], np.diff(ends)
            alpha = self._forward(logp, starts, sizes)
            yield index, alpha[ends[1:] + np.arange(len(index))], (piece, logp, starts, sizes, alpha)

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words))
        for index, total, _ in self.blocks(words):
            out[index] = total
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the words, over all segmentations by their probability."""
        out = np.zeros(len(self.logp))
        for index, total, (piece, logp, starts, sizes, alpha) in self.blocks(words):
            first = starts + np.arange(len(starts))
            beta = np.full(len(alpha) + self.longest, -np.inf)
            beta[first + sizes] = 0
            for t in range(int(sizes.max(initial=0)) - 1, -1, -1):
                n = np.searchsorted(-sizes, -t, "left")
                at, char = first[:n] + t, starts[:n] + t
                beta[at] = np.logaddexp.reduce([beta[at + k] + logp[k - 1, char] for k in range(1, self.longest + 1)])
            word = np.repeat(np.arange(len(starts)), sizes)
            for k in range(1, self.longest + 1):
                char = np.flatnonzero(piece[k - 1] >= 0)
                of = word[char]
                share = np.exp(alpha[char + of] + logp[k - 1, char] + beta[char + of + k] - total[of])
                out += np.bincount(piece[k - 1, char], share * counts[index][of], minlength=len(out))
        return out


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of the corpus with its count in training documents: word, n. ``docs`` has ``text`` and ``held_out``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=16 << 20):
            words = split_words(part.column("text"), WHITESPACE_WORDS)
            training = ~part.column("held_out").to_numpy(zero_copy_only=False)
            n = np.bincount(words.codes, training[words.owners()], minlength=len(words.vocabulary))
            yield pa.RecordBatch.from_arrays([words.vocabulary.cast(pa.string()), pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select("text", "held_out").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, model: PieceModel, rounds: int = ROUNDS) -> PieceModel:
    """Fit piece probabilities to distinct words, since the pieces stand for words that training hasn't seen."""
    prior = PRIOR * np.exp(model.logp)
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.logp))
            for part in batches:
                total += shared.value.expected_counts(part.column("word").to_pylist(), np.ones(part.num_rows))
            piece = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(total[piece])], ["piece", "n"])

        found = words.where("n > 0").select("word").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        p = prior.copy()
        p[found.column("piece").to_numpy()] += found.column("n").to_numpy()
        p[-1] += 1
        model = PieceModel(model.codes, np.log(p / p.sum()), model.longest)
    return model


def score_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Score texts by the piece model and by word counts, both learned from the rows that aren't ``held_out``.

    Tokens are the lower-cased words and one end per text. Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10-probability by word counts plus one) and score (by the piece model).
    Null and empty texts hold the end token alone. ``vocabulary`` is the content of a SentencePiece model file.
    Each row is scored by itself, also without a ``doc_id`` or with one that another row has.
    """
    spark = docs.sparkSession
    docs = with_row_keys(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text"), "key")
    counted = stored(word_counts(docs))
    documents = docs.where("not held_out").count()
    n, v = counted.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = n + documents, v + (documents > 0)
    model = fit_pieces(counted, PieceModel.from_vocabulary(vocabulary))
    shared = spark.sparkContext.broadcast(model)
    new = max(1, distinct)

    def mixed(count: np.ndarray | int, logp: np.ndarray | float) -> np.ndarray:
        """log10-probability over the whole-word arc and all segmentations."""
        seen = np.log(np.maximum(count, 1e-300))
        return (np.logaddexp(seen, np.log(new) + logp) - np.log(train_tokens + new)) / np.log(10)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            words = part.column("word").to_pylist()
            hashes = np.array([xxhash.xxh3_64_intdigest(w.encode()) for w in words], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), part.column("n"), pa.array(mixed(part.column("n").to_numpy(), shared.value.log_probabilities(words)))], ["word", "n", "logp"])

    weighed = stored(counted.mapInArrow(weigh, "word long, n long, logp double"))
    top = weighed.orderBy(F.desc("n"), "word").limit(COMMON).toArrow().sort_by("word")
    common = spark.sparkContext.broadcast([top.column(c).to_numpy() for c in ("word", "n", "logp")])
    floor = np.log10(train_tokens + distinct + 1)
    end = (documents > 0, np.log10(documents + 1) - floor, float(mixed(documents, model.logp[-1])))
    names = ["key", "doc_id", "held_out", "word", "times", "tokens", "known", "base", "score"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, logp = common.value
        for part in slices(batches):
            words = split_words(part.column("text"), WHITESPACE_WORDS)
            own, size = words.hashes().view(np.int64), part.num_rows
            at = np.searchsorted(hashes, own).clip(max=max(0, len(hashes) - 1))
            easy = hashes[at] == own if len(hashes) else np.zeros(len(own), bool)
            owner, mine = words.owners(), easy[words.codes]
            place, text = at[words.codes[mine]], owner[mine]
            total = lambda values: np.bincount(text, values, minlength=size)
            pairs, times = np.unique(owner[~mine] * max(1, len(own)) + words.codes[~mine], return_counts=True)
            row, code = np.divmod(pairs, max(1, len(own)))
            keys, zero = part.column("key"), np.zeros(len(pairs))
            # One row sums up a text's common words and its end; its word is the row's key, so that no task gets them all.
            yield pa.RecordBatch.from_arrays(
                [keys, part.column("doc_id"), part.column("held_out"), keys, pa.array(np.zeros(size, np.int64)), pa.array(words.counts() + 1),
                 pa.array(total((counts[place] > 0).astype(float)).astype(np.int64) + end[0]),
                 pa.array(total(np.log10(counts[place] + 1.0) - floor) + end[1]), pa.array(total(logp[place]) + end[2])], names)
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(row)), pa.nulls(len(pairs), pa.int64()), pa.nulls(len(pairs), pa.bool_()), pa.array(own[code]), pa.array(times), pa.array(zero.astype(np.int64)),
                 pa.array(zero.astype(np.int64)), pa.array(zero), pa.array(zero)], names)

    parts = docs.mapInArrow(
        read, "key long, doc_id long, held_out boolean, word long, times long, tokens long, known long, base double, score double")
    joined = parts.join(weighed, "word", "left")
    count, times = F.coalesce("n", F.lit(0)), F.col("times")
    return joined.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        F.sum("tokens").alias("n_tokens"), F.sum(F.col("known") + F.when(count > 0, times).otherwise(0)).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + times * (F.log10(count + 1) - float(floor))).alias("base_score"),
        F.sum(F.col("score") + times * F.coalesce("logp", F.lit(0.0))).alias("score")).drop("key")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10-probability of every document under the piece model and under plain word counts."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold(FOLDS) == HELD_OUT)
    return score_documents(docs, model_file())
