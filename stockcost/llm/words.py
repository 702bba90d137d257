"""Words of whole Arrow batches of texts, found and hashed with numpy.

A word is a maximal run of bytes other than the space and the control
characters 9 to 13; the letters A-Z count as a-z.  Arrays run over the words of
many texts in order, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_RANDOM = np.random.default_rng(20240229)
# One odd 64-bit value per byte; a capital letter shares the value of its small letter.
_BYTE = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SOLID = np.ones(256, dtype=bool)
_SOLID[[32, 9, 10, 11, 12, 13]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]

# Texts are handled in runs of about this many bytes, which bounds memory and fits caches.
SLICE_BYTES = 1 << 18


class Words(NamedTuple):
    """Words of a run of texts: text i owns the words ``first[i]`` to ``first[i + 1]``.

    ``start`` and ``end`` are byte offsets into ``data``, in which text i begins at ``at[i]``."""

    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    at: np.ndarray

    def owner(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python at most ``rows`` texts at a time; Spark's own bound is made for narrow rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, min(rows, int(spark.conf.get(setting)) or rows))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for i, factor in enumerate((_STEP, _BACK)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def give_back_memory() -> None:
    """Return freed memory to the system, since workers stay alive between stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def runs(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about ``size`` bytes; a longer text is a run of its own.

    Once the caller has handled the last run, the memory that it freed goes back to the system."""
    _, at = text_bytes(texts)
    begin = 0
    while begin < len(at) - 1:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, side="right")) - 1)
        yield begin, end
        begin = end
    give_back_memory()


def hash_words(texts: pa.Array, in_word: np.ndarray = _SOLID) -> Words:
    """Find and hash the words of every text; ``in_word`` tells for every byte whether words may hold it."""
    data, at = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(len(at), dtype=np.int64), none.astype(np.uint64), none, none, data, at)
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = in_word[data]
    begins, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    begins[at] |= solid[at + 1]  # words never run on into the next text
    ends[at] |= solid[at]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    forth, back = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * forth[:-1], out=total[1:])
    hashes = mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))
    return Words(np.searchsorted(start, at), hashes, start, end, data, at)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of every run of ``width`` neighbouring values, in order, from the sums of all prefixes."""
    n = len(hashes)
    forth, back = _power_tables(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * forth[:-1], out=total[1:])
    return (total[width:] - total[: n + 1 - width]) * back[: n + 1 - width] if n >= width else hashes[:0]


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values, in order."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = (total ^ hashes[i : i + n]) * _STEP + np.uint64(i + 1)
    return mix(total)
