"""Words of texts and their hashes, computed over whole batches with numpy.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``),
which is what ``bytes.split()`` gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 17
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


@lru_cache(maxsize=8)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    base = int(np.random.default_rng(seed + 1000).integers(2**62, 2**63)) * 2 + 1
    steps = np.full(size, base % 2**64, np.uint64)
    back = np.full(size, pow(base, -1, 2**64), np.uint64)
    steps[0] = back[0] = 1
    return np.cumprod(steps), np.cumprod(back)


def _room(n: int) -> int:
    return max(BLOCK_BYTES, 1 << (n - 1).bit_length()) if n else BLOCK_BYTES


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every bit depends on all."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def rolling(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``width`` consecutive values; empty when there are fewer."""
    n = len(values)
    if n < width:
        return np.empty(0, np.uint64)
    up, down = _powers(seed, _room(n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:n - width + 1])


def _hash_block(data: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    turns = np.flatnonzero(np.diff(inside))
    start, end = turns[::2], turns[1::2]
    up, down = _powers(seed, _room(len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(seed)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start]), start, end


@dataclass
class Words:
    """The words of several texts: hashes, byte positions, and where each text's words begin."""

    data: bytes
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hash_words(texts: list[bytes | None], lower: bool = False, seed: int = 0) -> Words:
    """Hashes every word of the texts; a missing text has no words."""
    joined = b" ".join(x or b"" for x in texts)
    data = np.frombuffer(joined, np.uint8)
    if lower:
        data = _LOWER[data]
    parts, at = [], 0
    while at < len(data):
        to = min(len(data), at + BLOCK_BYTES)
        while to < len(data):  # end the block between two words
            gap = np.flatnonzero(_SPACE[data[to:to + 4096]])
            to += int(gap[0]) if len(gap) else min(4096, len(data) - to)
            if len(gap):
                break
        h, s, e = _hash_block(data[at:to], seed)
        parts.append((h, s + at, e + at))
        at = to
    if not parts:
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    hashes, start, end = (np.concatenate(x) for x in zip(*parts))
    begins = np.cumsum([0, *(len(x or b"") + 1 for x in texts)])
    return Words(joined, hashes, start, end, np.searchsorted(start, begins))


def as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def pieces(batch: pa.RecordBatch, text: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows so that a part holds about ``most`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0)).cumsum()
    at = 0
    while at < batch.num_rows:
        base = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, base + most)))
        yield batch.slice(at, to - at)
        at = to


def spans_within(first: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of the ``n`` runs of ``width`` words starting at each word stay inside one text."""
    inside = np.zeros(n, bool)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            inside[a:b - width + 1] = True
    return inside


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima of blocks in both directions."""
    n = len(values)
    if n < width:
        return values[:0]
    blocks = np.full(-(-n // width) * width, values.max())
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], onward[width - 1:n])


class RangeHashes:
    """Hashes of any byte ranges of one text, from a single pass over it."""

    def __init__(self, data: np.ndarray, seed: int = 0) -> None:
        up, self.down = _powers(seed, _room(len(data)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(seed)[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])
