"""Align the tokens that two tokenizers make of the same texts, and count which tokens end together.

Both tokenizers' tokens are byte ranges of one text, given by their ends. Where tokens are alike, ends agree at a constant
index shift, so such stretches are jumped: exponential probing compares longer and longer slices of both lists at the
current shift. What lies between two stretches is a group of tokens that cross, which is resolved by stepping on whichever
side ends first; its lengths give the next shift.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .batches import code_points, slices
from .byte_pairs import SPACE, compiled, definition_file
from .sentencepiece import model_file
from .storage import read_table, stored

_SLICE_BYTES = 2 << 20
_ROW = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where each group ends: the indexes after its last token, in two lists of ascending ends whose last ones agree."""
    starts, shifts, lengths = [], [], []
    i, j, n = 0, 0, len(a)
    while i < n:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        start = i
        shift = j - i
        i += 1
        size = 2
        while i < n and a[i:i + size] == b[i + shift:i + shift + size]:
            i += size
            size *= 2
        while size > 1:  # less than this many more ends agree
            size //= 2
            if a[i:i + size] == b[i + shift:i + shift + size]:
                i += size
        i = min(i, n)
        starts.append(start)
        shifts.append(shift)
        lengths.append(i - start)
        j = i + shift
    lengths = np.array(lengths, np.int64)
    after = np.repeat(np.array(starts, np.int64) - np.cumsum(lengths) + lengths, lengths) + np.arange(1, lengths.sum() + 1)
    return after, after + np.repeat(np.array(shifts, np.int64), lengths)


class Tokenizer:
    """A tokenizer as its function from texts to lists of ids, and the bytes of each id."""

    MARKS = b",", b"|", b";", b""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], pieces: list[bytes]):
        self.encode = encode
        self.pieces = pa.array(pieces, pa.large_binary())
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        #: Each id in decimal form, with every mark that can follow it in a list of groups.
        self.written = pa.array([b"%d%s" % (i, mark) for i in range(len(pieces)) for mark in self.MARKS], pa.large_binary())

    def spelled(self, ids: pa.ListArray) -> pa.Array:
        return pc.binary_join(_lists(ids.offsets.to_numpy(), self.pieces.take(ids.values)), pa.scalar(b"", pa.large_binary()))


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values)


def _only(ids: pa.ListArray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the lists to keep and all lists' offsets; the others are empty."""
    sizes = np.diff(ids.offsets.to_numpy())
    return ids.values.to_numpy()[np.repeat(keep, sizes)].astype(np.int64), np.r_[0, np.cumsum(np.where(keep, sizes, 0))]


@dataclass
class Aligned:
    """Texts as two tokenizers see them; all columns have an entry for each text."""

    #: Whether both sides spell the whole text. Where they don't, it has no tokens.
    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    #: Each group's last token of either side, packed into one number.
    links: pa.LargeListArray
    #: All groups in writing: ``a1,a2|b1;a3|b2,b3``.
    groups: pa.Array


def align(texts: pa.Array, first: Tokenizer, second: Tokenizer) -> Aligned:
    """Align the tokens of each text."""
    a, b = first.encode(texts), second.encode(texts)
    content = texts.cast(pa.large_binary())
    whole = pc.and_(pc.equal(first.spelled(a), content), pc.equal(second.spelled(b), content)).to_numpy(zero_copy_only=False)
    (a, last_a), (b, last_b) = _only(a, whole), _only(b, whole)
    # Both sides spell the same bytes, so the texts' ends are common ones and all texts align in one go.
    after_a, after_b = common_ends(np.cumsum(first.sizes[a]).tolist(), np.cumsum(second.sizes[b]).tolist())

    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[after_a - 1], mark_b[after_b - 1] = 1, 2
    mark_b[last_b[1:][np.diff(last_b) > 0] - 1] = 3
    # In writing, a group's tokens of one side come before those of the other.
    size_a, size_b = np.diff(after_a, prepend=0), np.diff(after_b, prepend=0)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.repeat(after_b - size_b, size_a)] = a * 4 + mark_a
    order[np.arange(len(b)) + np.repeat(after_a, size_b)] = len(first.written) + b * 4 + mark_b
    written = pa.concat_arrays([first.written, second.written]).take(pa.array(order))
    return Aligned(whole, np.diff(last_a), np.diff(last_b),
                   _lists(np.searchsorted(after_a, last_a, side="right"), pa.array(a[after_a - 1] << 32 | b[after_b - 1])),
                   pc.binary_join(_lists(last_a + last_b, written), pa.scalar(b"", pa.large_binary())))


def align_by_word(texts: pa.Array, first: Tokenizer, second: Tokenizer, classes: np.ndarray) -> Aligned:
    """As `align`, for tokenizers that never join a plain space to a character before it unless that is white space too.

    Texts are cut at these places, and each distinct part is aligned once.
    """
    chars, ends = code_points(texts, lower=False)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    begins = (chars == 32) & ~np.append(False, classes[chars[:-1]] == SPACE)[:len(chars)]
    begins[ends[:-1][np.diff(ends) > 0]] = True
    raw = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    bounds = np.append(np.flatnonzero(raw & 0xC0 != 0x80)[begins], len(raw)) + offsets[0]
    parts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.tobytes()), data]).dictionary_encode()
    found, codes, text_ends = align(parts.dictionary, first, second), parts.indices, np.searchsorted(bounds, offsets)

    def totals(values: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(values[codes.to_numpy()])][text_ends])

    whole = totals(~found.whole) == 0
    # A text with a part that isn't whole loses its other parts too.
    kept = np.repeat(whole, np.diff(text_ends))
    codes, text_ends = codes.filter(pa.array(kept)), np.r_[0, np.cumsum(np.where(whole, np.diff(text_ends), 0))]
    links = found.links.take(codes)
    return Aligned(whole, totals(found.n_a), totals(found.n_b), _lists(links.offsets.to_numpy()[text_ends], links.values),
                   pc.binary_join(_lists(text_ends, found.groups.take(codes)), pa.scalar(b";", pa.large_binary())))


@lru_cache(maxsize=1)
def byte_pairs_and_pieces(definition: str, model: bytes) -> tuple[Tokenizer, Tokenizer]:
    """A byte-level byte-pair tokenizer and a SentencePiece one, both for texts that begin with the space that the latter adds."""
    encoder, processor = compiled(definition, special=False), SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces):
        raise ValueError("the model has pieces that run across the start of a word")
    space = processor.piece_to_id("▁")
    spelled = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(texts: pa.Array) -> pa.ListArray:
        texts = texts.to_pylist()
        lists = processor.encode([t[1:] for t in texts], num_threads=1)  # adds the space again, but not to nothing
        return pa.array([[space] if t == " " else ids for t, ids in zip(texts, lists)], pa.list_(pa.int32()))

    return Tokenizer(encoder.encode, encoder.spelled.to_pylist()), Tokenizer(encode, spelled)


def align_texts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align each text's byte-pair tokens (a) with its SentencePiece tokens (b): doc_id, n_a, n_b, n_groups, groups_sha256, links.

    ``links`` holds a number for each pair of tokens that end together: the id of a, times 2^32, plus that of b. The
    digest is that of all groups in writing, or empty without tokens. Strings of special tokens are plain text. Null and
    empty texts have no tokens, nor have those with characters that a tokenizer changes. Each row counts by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    names = [part.split()[0] for part in _ROW.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=_SLICE_BYTES):
            texts = pc.fill_null(part.column("text").cast(pa.large_string()), "")
            space = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string())
            texts = pc.binary_join_element_wise(space, texts, pa.scalar("", pa.large_string()))
            found = align_by_word(texts, *byte_pairs_and_pieces(*shared.value), compiled(shared.value[0], special=False).classes)
            digests = [hashlib.sha256(g).hexdigest() if g else "" for g in found.groups.to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.n_a), pa.array(found.n_b), found.links.value_lengths(),
                                              pa.array(digests, pa.string()), found.links.cast(pa.list_(pa.int64()))], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _ROW)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens ends together in all texts: link, n, and whether that is the most for the pair's b."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    b = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    most = counts.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    return counts.withColumn("b", b).join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add to each text how its links fare in all texts: n_links, n_best (those most frequent for their b) and count_sum.

    The counts are sent to every task. Of two tokens that end together one is the other's ending, so however large the
    corpus, there are at most as many pairs as the two vocabularies have endings of pieces: well under a million here.
    """
    counts = link_counts(aligned).toArrow().sort_by("link")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(counts.column(c).to_numpy() for c in ("link", "n", "best")))
    kept = [f for f in aligned.schema if f.name != "links"]
    fields = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "n_links long, n_best long, count_sum long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for part in batches:
            links = part.column("links")
            at, ends = np.searchsorted(known, links.flatten().to_numpy()), np.r_[0, np.cumsum(links.value_lengths().to_numpy())]
            totals = [np.diff(np.r_[0, np.cumsum(values[at], dtype=np.int64)][ends]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(np.diff(ends)), *map(pa.array, totals)],
                                             [*(f.name for f in kept), "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(run, fields)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the groups in which byte-pair and SentencePiece tokens cover the same bytes."""
    aligned = stored(align_texts(read_table(spark, folder, "documents"), definition_file(), model_file()))
    return rate_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
