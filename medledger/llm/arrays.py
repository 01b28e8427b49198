"""Numpy views of Arrow text: runs of bytes (words, lines) with their hashes.

UTF-8 never uses an ASCII byte inside a longer character, so words and lines
can be cut out of the bytes of a whole Arrow column at once, without making a
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240501)
_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]


def _powers(base: int) -> np.ndarray:
    out = np.full(_SEGMENT + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))

#: Bytes that end a word: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LINE_ENDS = np.arange(256) == 0x0A


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive texts with about ``size`` bytes each; a longer text comes alone, an empty column as it is."""
    if not len(texts):
        yield texts
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    after = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(after, after[start] - lengths[start] + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry than texts); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over all bits."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def runs(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray,
         fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and 64-bit hashes of the longest runs without a separator inside each text.

    The hash is a polynomial in the bytes, taken from running sums, so a run
    costs the same whatever its length. Work memory does not grow with the
    text: sums are kept for one segment at a time. ``fold_case`` hashes A-Z as a-z.
    """
    n = len(data)
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    values = _FOLDED if fold_case else _VALUES
    starts, ends, low, high = [], [], [], []
    total, up, down, inside_before = np.zeros(1, np.uint64), np.uint64(1), np.uint64(1), False
    for a in range(0, n, _SEGMENT):
        part = data[a:a + _SEGMENT]
        inside = ~separators[part]
        before = np.concatenate([[inside_before], inside[:-1]])
        cut = first[a:a + len(part)]
        sums = np.concatenate([total, values[part] * (_UP[:len(part)] * up)])
        np.add.accumulate(sums, out=sums)
        begins, stops = np.flatnonzero(inside & (~before | cut)), np.flatnonzero(before & (~inside | cut))
        starts.append(begins + a)
        ends.append(stops + a)
        low.append(np.stack([sums[begins], _DOWN[begins] * down]))
        high.append(sums[stops])
        total, inside_before = sums[-1:], bool(inside[-1])
        with np.errstate(over="ignore"):
            up, down = up * _UP[len(part)], down * _DOWN[len(part)]
    if inside_before:
        ends.append(np.array([n]))
        high.append(total)
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low = np.concatenate(low, axis=1)
    return np.concatenate(starts), np.concatenate(ends), mix((np.concatenate(high) - low[0]) * low[1])


def windows(keys: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of ``n`` neighbouring keys: where each window starts, and its hash.

    ``bounds`` are the texts' first positions in ``keys``; no window crosses them.
    """
    if len(keys) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = keys[:len(keys) - n + 1].copy()
    for i in range(1, n):
        rolled = rolled * np.uint64(_BASE) + keys[i:len(keys) - n + 1 + i]
    whole = np.ones(len(rolled), bool)
    for i in range(1, n):
        crossing = bounds[1:-1] - i
        whole[crossing[(crossing >= 0) & (crossing < len(whole))]] = False
    at = np.flatnonzero(whole)
    return at, mix(rolled[at])
