"""Texts of Arrow batches as NumPy arrays: words, word hashes and code points, without a Python step per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text that is worked on at a time, in bytes; arrays of a few times this size come with it.
SLICE_BYTES = 8 << 20

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_SEPARATORS = bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))

#: Byte tables for `split_words`: both lower-case A-Z; words end at white space, or at any ASCII byte but letters and digits.
WHITESPACE_WORDS = bytes.maketrans(_UPPER + _SPACES, _LOWER + b" " * len(_SPACES))
ALPHANUMERIC_WORDS = bytes.maketrans(_UPPER + _SEPARATORS, _LOWER + b" " * len(_SEPARATORS))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of text at most, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Map every byte of the texts by ``table``; nulls become empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = b"" if data is None else data.slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes()
    return pa.Array.from_buffers(pa.large_string(), len(texts),
                                 [None, pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(raw.translate(table))])


@dataclass
class Words:
    """Words of a batch: text ``i`` holds ``codes[offsets[i]:offsets[i + 1]]``, indexes into ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every process."""
        return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self.vocabulary.cast(pa.large_binary()).to_pylist()),
                           np.uint64, len(self.vocabulary))


def split_words(texts: pa.Array, table: bytes) -> Words:
    lists = pc.ascii_split_whitespace(translated(texts, table))
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends = np.r_[0, np.cumsum(full, dtype=np.int64)]
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    coded = words.filter(pa.array(full)).dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), ends[offsets - offsets[0]], coded.dictionary)


def code_points(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The texts' characters, one after the other, and the offsets where each text begins and ends.

    ``lower`` turns A-Z into lower case.
    """
    lowered = translated(texts, bytes.maketrans(_UPPER, _LOWER) if lower else bytes(range(256)))
    ends = np.r_[0, np.cumsum(pc.utf8_length(lowered).to_numpy(zero_copy_only=False), dtype=np.int64)]
    data = lowered.buffers()[2]
    joined = b"" if data is None else data.to_pybytes()
    return np.frombuffer(joined.decode("utf-8", "replace").encode("utf-32-le"), np.uint32), ends


def ngram_codes(chars: np.ndarray, orders: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each ascending order: the order, and a 64-bit code of the n-gram that begins at each character."""
    codes, n = np.zeros(len(chars), np.uint64), 0
    for order in orders:
        while n < order:
            codes = codes[:max(0, len(chars) - n)] * np.uint64(0x9E3779B97F4A7C15) + chars[n:]
            n += 1
        yield order, codes * np.uint64(0xC2B2AE3D27D4EB4F)


def with_columns(docs: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]], fields: str,
                 uses: tuple[str, ...] = ("text",), keep: Iterable[str] | None = None,
                 limit: int = SLICE_BYTES) -> DataFrame:
    """Add columns that are computed from slices of a table's rows.

    ``start`` runs once in each task and returns the function from a slice, with the columns ``uses`` (a text first),
    to the new columns that the DDL string ``fields`` declares. ``keep`` names the columns to carry along (default:
    all). A new column replaces an old one of the same name. A slice holds about ``limit`` bytes of text.
    """
    added = StructType.fromDDL(fields)
    taken = {name.lower() for name in added.names}
    kept = [f for f in docs.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    names = list(dict.fromkeys([*uses, *(f.name for f in kept)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for part in slices(batches, uses[0], limit):
            work = work or start()
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *work(part)],
                                             names=[*(f.name for f in kept), *added.names])

    return docs.select(*(F.col(f"`{n}`") for n in names)).mapInArrow(run, StructType([*kept, *added.fields]))
