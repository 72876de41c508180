"""Encode texts to SentencePiece ids and back, by shortest paths through a weighted transducer.

The transducer has an arc for every piece that reads the piece's characters and writes its id, and for every character
without a piece, arcs that write its bytes. A unigram model's arcs cost the negative piece score. In a byte-pair model
an arc costs nothing where the merge rules can leave its piece beside the one before it, and infinitely much elsewhere;
exactly one path of finite cost then reaches each position. Since no piece runs across the start of a word, an input's
shortest path is that of its words, one after the other, and each distinct word of a batch is solved once.
"""

from __future__ import annotations

import math
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from .batches import with_columns
from .storage import free_name, read_table, set_aside

#: The model in the folder of public tokenizers that TOKENIZER_DIR names.
MODEL = "piece_bpe_32k.model"
#: Solved words, and pairs of pieces, that a worker process remembers between slices of text.
REMEMBERED, REMEMBERED_PAIRS = 1 << 18, 1 << 19

_SLICE_BYTES = 3 << 20
#: What a character without a piece costs in a unigram model.
UNKNOWN_COST = 1e6

_SPACE = "▁"
_NONE = (-1, -1)


class Transducer:
    """A compiled SentencePiece model."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        kind, norm = model_pb2.ModelProto.SentencePiece, proto.normalizer_spec
        self.prefix = norm.add_dummy_prefix
        self.library = SentencePieceProcessor(model_proto=model) if norm.precompiled_charsmap or norm.remove_extra_whitespaces else None
        self.pairs = proto.trainer_spec.model_type == model_pb2.TrainerSpec.BPE
        own = [(i, p) for i, p in enumerate(proto.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)]
        self.ids = {p.piece.replace(_SPACE, " "): i for i, p in own}
        self.costs = {i: -p.score for i, p in own}
        self.bytes = {int(p.piece[3:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kind.UNKNOWN)
        self.longest = max(map(len, self.ids), default=1)
        self.by_word = not any(" " in piece.lstrip(" ") for piece in self.ids)
        written = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        written[self.unknown] = " ⁇ ".encode()
        self.written = pa.array([written.get(i, b"") for i in range(len(proto.pieces))], pa.large_binary())
        self.solved: dict[str, bytes] = {}
        self.beside: dict[tuple[int, int], bool] = {}
        if self.pairs:
            self._compile_merges()

    def _compile_merges(self) -> None:
        """The rank of each piece's merge and the two pieces it joins; single characters come first and join nothing."""
        self.spelled = {i: piece for piece, i in self.ids.items()}
        self.rank = {i: -1 for i in self.spelled}
        self.halves: dict[int, tuple[int, int]] = {}
        merged = sorted((i for i in self.spelled if len(self.spelled[i]) > 1), key=self.costs.get)
        self.rank |= {i: r for r, i in enumerate(merged)}
        for i in merged:
            piece = self.spelled[i]
            splits = ((self.ids.get(piece[:k], -1), self.ids.get(piece[k:], -1)) for k in range(1, len(piece)))
            self.halves[i] = next((s for s in splits if -1 not in s and max(map(self.rank.get, s)) < self.rank[i]
                                   and self._stay_apart(*s, self.rank[i])), _NONE)

    def _stay_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether the merges ranked under ``before`` leave two neighbouring pieces unmerged.

        Undoes their merges, the latest first, and looks for a piece across the border that would have come sooner.
        """
        while True:
            across = self.ids.get(self.spelled[left] + self.spelled[right])
            if across is not None and self.rank[across] < before:
                return False
            if self.rank[left] < 0 and self.rank[right] < 0:
                return True
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.halves[left][1]
            else:  # of equal merges the left one comes first, here the one across the border
                before, right = self.rank[right] + 1, self.halves[right][0]
            if left < 0 or right < 0:
                return True

    def solve(self, words: list[str]) -> None:
        """Find the ids along each word's shortest path. Words that follow one another share the paths of their common start."""
        extend, before, paths = self._only_path if self.pairs else self._cheapest_path, "", ([-1], [0], [0.0])
        for word in sorted(words):
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            for values in paths:
                del values[same + 1:]
            extend(word, same + 1, *paths)
            self.solved[word], before = self._written(word, *paths[:2]), word

    def _written(self, word: str, last: list[int], begin: list[int]) -> bytes:
        path, end = [], len(word)
        while end:
            piece, start = last[end], begin[end]
            if piece >= 0:
                path.append(piece)
            elif self.bytes:
                path.extend(self.bytes[b] for b in reversed(word[start:end].encode("utf-8", "replace")))
            else:
                path.append(self.unknown)
            end = start
        return array("i", reversed(path)).tobytes()

    def _only_path(self, word: str, first: int, last: list[int], begin: list[int], _: list[float]) -> None:
        """For each position from ``first``: the piece that ends there on the path of finite cost (-1: none), and its start."""
        find, beside, longest = self.ids.get, self.beside, self.longest
        for end in range(first, len(word) + 1):
            for start in range(end - longest if end > longest else 0, end):
                piece = find(word[start:end])
                if piece is not None:
                    left = last[start]
                    fits = left < 0 or beside.get((left, piece))  # bytes and unknown characters never merge
                    if fits is None:
                        fits = beside[left, piece] = self._stay_apart(left, piece)
                    if fits:
                        break
            else:
                piece, start = -1, end - 1
            last.append(piece)
            begin.append(start)

    def _cheapest_path(self, word: str, first: int, last: list[int], begin: list[int], cost: list[float]) -> None:
        """As `_only_path`, for a model whose pieces have costs of their own."""
        for end in range(first, len(word) + 1):
            found = (cost[end - 1] + UNKNOWN_COST, -1, end - 1)
            for start in range(max(0, end - self.longest), end):
                piece = self.ids.get(word[start:end])
                if piece is not None:
                    found = min(found, (cost[start] + self.costs[piece], piece, start))
            for values, value in zip((cost, last, begin), found):
                values.append(value)

    def normalized(self, texts: pa.Array) -> pa.Array:
        """Texts as the pieces read them, with plain spaces."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.library:
            texts = pa.array([self.library.normalize(t) for t in texts.to_pylist()], pa.large_string())
            return pc.replace_substring(texts, _SPACE, " ")
        texts = pc.replace_substring(texts, _SPACE, " ")
        start = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " " if self.prefix else "").cast(pa.large_string())
        return pc.binary_join_element_wise(start, texts, pa.scalar("", pa.large_string()))

    def encode(self, normalized: pa.Array) -> pa.ListArray:
        """Lists of ids for normalized texts."""
        _, offsets, data = normalized.buffers()
        ends = np.frombuffer(offsets, np.int64)[normalized.offset:normalized.offset + len(normalized) + 1]
        begins = np.zeros(ends[-1] + 1, bool)
        begins[ends[:-1]] = True
        if self.by_word and data is not None:  # a word begins at a space after another character
            space = np.frombuffer(data, np.uint8)[:ends[-1]] == 32
            begins[1:-1] |= space[1:] & ~space[:-1]
        starts = np.flatnonzero(begins[ends[0]:-1]) + ends[0]
        bounds = np.append(starts, ends[-1])
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds.tobytes()), data]).dictionary_encode()
        for known, most in ((self.solved, REMEMBERED), (self.beside, REMEMBERED_PAIRS)):
            if len(known) > most:
                known.clear()
        distinct = words.dictionary.to_pylist()
        self.solve([word for word in distinct if word not in self.solved])
        paths = [self.solved[word] for word in distinct]
        sizes = np.fromiter(map(len, paths), np.int64, len(paths)) // 4
        pool = np.frombuffer(b"".join(paths), np.int32)
        codes = words.indices.to_numpy()
        lengths = sizes[codes]
        after = np.r_[0, np.cumsum(lengths)]
        ids = pool[np.arange(after[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - after[:-1], lengths)]
        return pa.ListArray.from_arrays(after[np.searchsorted(bounds, ends)].astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The normalized texts that lists of ids stand for, as bytes."""
        pieces = self.written.take(ids.flatten())
        return pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), pieces), pa.scalar(b"", pa.large_binary()))

    def text(self, ids: list[int]) -> str:
        """One text from its ids."""
        out = self.decode(pa.array([ids], pa.list_(pa.int32())))[0].as_py().decode("utf-8", "replace")
        return out[1:] if self.prefix and out.startswith(" ") else out


_COMPILED: dict[bytes, Transducer] = {}


def compiled(model: bytes) -> Transducer:
    """The model's transducer; a worker process compiles it once."""
    if model not in _COMPILED:
        _COMPILED.clear()
        _COMPILED[model] = Transducer(model)
    return _COMPILED[model]


def encode_texts(docs: DataFrame, model: bytes, keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, their number ``n_ids``, and ``exact``: whether decoding them gives the normalized text again.

    ``model`` is the content of a SentencePiece model file. Null and empty texts have no ids and are exact.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        transducer = compiled(shared.value)

        def work(part: pa.RecordBatch) -> list[pa.Array]:
            normalized = transducer.normalized(part.column("text"))
            ids = transducer.encode(normalized)
            exact = pc.equal(transducer.decode(ids), normalized.cast(pa.large_binary()))
            return [ids, ids.value_lengths(), exact]
        return work

    return with_columns(docs, start, "ids array<int>, n_ids int, exact boolean", keep=keep, limit=_SLICE_BYTES)


def model_file(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_texts(read_table(spark, folder, "documents"), model_file(), keep=["doc_id"])


def tokenize_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' other columns with the ids of their texts.

    Where a document has a column of its own called ``ids``, ``n_ids`` or ``exact``, the new one begins with an underscore.
    """
    added = ("ids", "n_ids", "exact")
    moved, own = set_aside(docs, added)
    encoded = encode_texts(moved, model_file(), keep=[c for c in moved.columns if c != "text"])
    return encoded.select(*(column for name, column in zip(docs.columns, own) if name != "text"),
                          *(F.col(name).alias(free_name(docs, name)) for name in added))
