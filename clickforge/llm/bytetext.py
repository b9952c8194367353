"""Vectorised words and substring hashes over Arrow string columns.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so a task's
memory follows its longest text and not its number of rows. A prefix sum of
``value[byte] * base ** position`` gives the 64-bit hash of any substring with
one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Word bytes: ASCII digits and letters, and every byte of a non-ASCII character.
ALNUM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Word bytes: everything but ASCII white space.
NON_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWERED = _VALUES.copy()
_LOWERED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


class SubstringHashes:
    """Hashes of any substring of a byte array; ``lower`` folds A-Z to a-z."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        size = 1 << max(21, int(len(data) + 1).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.empty(len(data) + 1, dtype=np.uint64)
        self._sums[0] = 0
        np.cumsum((_LOWERED if lower else _VALUES)[data] * power[: len(data)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def rolling(self, length: int) -> np.ndarray:
        """The unmixed hash of the ``length`` bytes from every position on."""
        n = max(0, len(self._sums) - length)
        return (self._sums[length:] - self._sums[:n]) * self._inverse[:n]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES,
                block_rows: int = 1024) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts.

    Yields the first row's number, the block's bytes and the texts' offsets in
    them (one more than texts). Nulls count as empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + block_rows, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's first word (one more than texts)."""
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[edges] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n])
    return out
