"""Texts of an Arrow batch as flat byte arrays, with words and their hashes found by numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. UTF-8 never uses those bytes inside a longer character, so words of bytes are words of
characters. Texts are handled in blocks of about a megabyte, so memory does not grow with the
batch; a longer text forms a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_KEYS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``first`` onwards, their bytes, and where each starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


@dataclass
class Words:
    """Words of a block in order: byte range, hash, and per text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def block_words(block: Block, lower: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
    """Find and hash all words of a block; ``lower`` folds A-Z first, ``breaks`` marks the bytes between words."""
    data = LOWER[block.data] if lower else block.data
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    cuts = block.offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # two texts touch without white space between
    begins[cuts] = True
    finishes[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    up, down = _Powers.of(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_KEYS[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` consecutive words; fewer words form one shorter run."""
    if not len(words):
        return words
    length = min(size, len(words))
    total = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        total += words[k : len(words) - length + 1 + k] * _PLACE_KEYS[k]
    return mix(total)
