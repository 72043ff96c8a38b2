"""Word boundaries and hashes of whole Arrow string columns, computed with numpy on their raw bytes.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. No Python string is built,
so a worker's memory stays within a few times ``CHUNK_BYTES`` (or one document, if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and doubled on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(10, (n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:n]


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Hash of each slice values[start:end], equal wherever equal slices stand."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n), out=total[1:])
    inverse = pow(base, -1, 1 << 64)
    return mix((total[ends] - total[starts]) * powers(inverse, n + 1)[starts])


@dataclass
class Words:
    """Documents first .. first+n of a batch: bytes, document offsets and word boundaries."""

    first: int
    data: np.ndarray
    offsets: np.ndarray  # n+1 byte positions
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # n+1 word positions

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        return segment_hashes(_LOWER[self.data], self.starts, self.ends)


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 offsets into them; null counts as empty."""
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_string())
    column = column.fill_null("") if column.null_count else column
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def word_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The column's documents in order, a few megabytes at a time; long documents stay whole."""
    data, offsets = string_buffers(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, n)
        part = data[offsets[first] : offsets[last]]
        at = offsets[first : last + 1] - offsets[first]
        word = np.zeros(len(part) + 1, bool)
        word[:-1] = ~_SPACE[part]
        begins = word[:-1].copy()
        begins[1:] &= ~word[:-2]
        heads = at[:-1][at[:-1] < at[1:]]
        begins[heads] = word[heads]
        stops = word[:-1] & ~word[1:]
        tails = at[1:][at[:-1] < at[1:]] - 1
        stops[tails] = word[tails]
        starts = np.flatnonzero(begins)
        yield Words(first, part, at, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, at))
        first = last
