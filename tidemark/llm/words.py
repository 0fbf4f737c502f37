"""Texts of an Arrow column as numpy arrays, for counting and hashing whole columns at once.

Texts are taken as their UTF-8 bytes.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; a longer text is still handled whole.
PART_BYTES = 1 << 20

#: True for the bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: The word pattern for Spark's regular expression functions.
WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def parts(texts: pa.Array, size: int = PART_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of consecutive texts, about ``size`` at a time, with the offset of each text."""
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal non-zero ``kind`` that lies within one text."""
    if not len(kind):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(kind), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][offsets[:-1] < len(kind)]] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(kind))
    kept = kind[start] > 0
    return start[kept], end[kept]


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, from one running sum over all of ``data``."""
    global _powers
    if _powers.shape[1] < len(data) + 1:
        base = np.array([[_MULTIPLIER], [pow(_MULTIPLIER, -1, 1 << 64)]], np.uint64)
        _powers = np.ones((2, len(data) + 1), np.uint64)
        _powers[:, 1:] = base
        np.cumprod(_powers, axis=1, out=_powers)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0, : len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * _powers[1, start])


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with every input bit spread over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
