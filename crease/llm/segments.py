"""Words, lines and sentences of whole texts as numpy arrays over the bytes of an Arrow batch.

Operators that look at every word of a corpus run inside ``mapInArrow``.  They
never build a Python string per word: a batch's texts lie in one UTF-8 buffer,
and words, lines or sentences are pairs of byte positions in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_STEP = 1 << 18
_MASK = (1 << 64) - 1
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches to about ``SLICE_BYTES`` of text: (rows, text bytes, row offsets into them).

    A longer text gets a slice of its own; NULL counts as an empty text.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
            own = offsets[first:last + 1]
            yield batch.slice(first, last - first), data[own[0]:own[-1]], own - own[0]
            first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true bytes; runs end with their text."""
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    before[cuts], after[cuts - 1] = False, False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def rows_of(start: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row whose text holds each start position."""
    return np.searchsorted(offsets, start, side="right") - 1


def code_points(data: np.ndarray) -> np.ndarray:
    """Code points before each byte position, the end included."""
    out = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    powers = [np.cumprod(np.r_[np.uint64(1), np.full(_STEP, f, dtype=np.uint64)]) for f in (_FACTOR, _INVERSE)]
    return values, *powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; both position arrays ascend.

    One running polynomial sum over the buffer serves all segments, so the
    cost does not depend on how many or how long they are.
    """
    values, powers, inverses = _tables()
    at_start, at_end = np.zeros(len(start), dtype=np.uint64), np.zeros(len(end), dtype=np.uint64)
    undo = np.ones(len(start), dtype=np.uint64)
    carry, scale, unscale = 0, 1, 1
    for low in range(0, len(data) + 1, _STEP):
        high = min(low + _STEP, len(data))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * powers[:high - low], out=sums[1:])
        sums = sums * np.uint64(scale) + np.uint64(carry)
        a, b = np.searchsorted(start, [low, low + _STEP])
        at_start[a:b] = sums[start[a:b] - low]
        undo[a:b] = inverses[start[a:b] - low] * np.uint64(unscale)
        a, b = np.searchsorted(end, [low, low + _STEP])
        at_end[a:b] = sums[end[a:b] - low]
        carry = int(sums[-1])
        scale, unscale = scale * int(powers[_STEP]) & _MASK, unscale * int(inverses[_STEP]) & _MASK
    return mix((at_end - at_start) * undo)


def windows(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one row, and the index of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    out = words[:n].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(_FACTOR) + words[k:n + k])
    whole = np.flatnonzero(rows[:n] == rows[size - 1:])
    return out[whole], whole
