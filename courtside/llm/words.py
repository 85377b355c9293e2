"""Word hashes of whole Arrow columns of text, computed without Python loops.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A
word's hash is a polynomial over random byte values, taken from running sums, so
the cost per byte is a few array operations.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

SLICE = 1 << 20
TEXTS_AT_ONCE = 500
BYTES_AT_ONCE = 1 << 20
_RANDOM = np.random.default_rng(20240229)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    if base not in _powers or len(_powers[base]) < n:
        size = max(SLICE + 1, n)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Return freed memory to the system, as workers live on from task to task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch | pa.Array, column: str | None = None,
           size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch | pa.Array]:
    """``batch`` in slices whose texts hold about ``size`` bytes, or one text if that
    is longer, so that arrays made from them stay small whatever the size of a batch."""
    _, offsets = text_bytes(batch.column(column) if column else batch)
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high
    release_memory()


def measured(texts: pd.Series, measure: Callable[[pa.Array], pd.DataFrame]) -> pd.DataFrame:
    """``measure`` of all texts, a slice at a time."""
    if not len(texts):
        return measure(pa.array([], pa.large_string()))
    return pd.concat([measure(part) for i in range(0, len(texts), TEXTS_AT_ONCE)
                      for part in slices(pa.array(texts.iloc[i:i + TEXTS_AT_ONCE], pa.large_string()))], ignore_index=True)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the offsets of each
    row's words among them."""
    data, offsets = text_bytes(column)
    if not len(column) or not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    new_row = np.zeros(len(data) + 1, bool)
    new_row[offsets] = True
    space = _SPACE[data]
    edge = np.concatenate([[True], space[:-1]]) | new_row[:-1]
    starts = np.flatnonzero(~space & edge)
    edge = np.concatenate([space[1:], [True]]) | new_row[1:]
    ends = np.flatnonzero(~space & edge) + 1
    hashes = np.empty(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    first = 0
    while first < len(starts):  # whole words of about SLICE bytes at a time
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE, "right")))
        low, high = starts[first], ends[last - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE[data[low:high]] * _power(_BASE, high - low)[:high - low], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = (sums[b] - sums[a]) * _power(inverse, high - low)[a]
        first = last
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, repeats included, and
    each row's offsets among them.  A row of fewer words has one shingle, its
    whole sequence; a row without words has none."""
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    if not ends[-1]:
        return np.zeros(0, np.uint64), ends
    at = np.repeat(offsets[:-1] - ends[:-1], made) + np.arange(ends[-1])
    short = np.repeat(np.minimum(counts, size), made)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    sums = np.zeros(len(at), np.uint64)
    for i in range(size):
        sums += np.where(i < short, padded[at + i] * _PLACE[i], np.uint64(0))
    return mixed(sums + short.astype(np.uint64)), ends
