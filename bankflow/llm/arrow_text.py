"""Texts of Arrow batches as NumPy arrays: bytes, words and shingles."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def map_texts(
    docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``docs.mapInArrow`` with small batches, as rows with texts are large.

    A worker process outlives its task, so memory that the task leaves unused goes back at its end.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
            libc.malloc_trim(0)

    return docs.mapInArrow(run, schema)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next call."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(1 << n.bit_length(), base % 2**64, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column one after another, and each text's start, with the end of the last; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in pieces whose texts hold about ``most`` bytes, or whose lists hold as many items, so that work arrays stay small."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def hash_prefix(data: np.ndarray) -> np.ndarray:
    """Polynomial hash sums of every prefix; :func:`hash_between` takes spans from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, equal for equal bytes wherever they stand."""
    return (sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 2**64), len(sums))[starts]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and the index of each text's first word, with the number of words at the end."""
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = ~_SPACE[data]
    begins, ends = word.copy(), np.zeros(len(data) + 1, bool)
    begins[1:] &= ~word[:-1]
    ends[1:] = word[:-1] & ~word[1:]
    ends[starts[1:-1]] |= (word[starts[1:-1] - 1]) & (starts[1:-1] > 0)
    begins[starts[:-1]] = word[starts[:-1]]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = mix64(hash_between(hash_prefix(_LOWER[data]), first, last) + (last - first).astype(np.uint64))
    return hashes, np.searchsorted(first, starts)


def shingle_sets(column: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's set of hashed ``width``-word shingles, sorted.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    data, starts = text_bytes(column)
    words, first = word_hashes(data, starts)
    n = max(0, len(words) - width + 1)
    factors = powers(0xD6E8FEB86659FD93, width + 1)[1:]
    shingles = np.zeros(n, np.uint64)
    for k in range(width):
        shingles += words[k : k + n] * factors[k]
    shingles = mix64(shingles)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(shingles[a : b - width + 1]))
        elif b > a:
            whole = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix64(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
