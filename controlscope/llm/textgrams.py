"""Vectorised word and shingle hashes over Arrow text columns.

A column's UTF-8 buffer is hashed as one numpy array, a block of documents at
a time, so no Python object is made per word. A word is a run of ASCII letters
and digits or non-ASCII bytes; case of A-Z is folded on request. All hashes
are fixed functions of the text: recomputed tasks give the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = 0xD6E8FEB86659FD93

_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[128:] = True
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


@dataclass
class Block:
    """Consecutive documents: their bytes and where each document begins.

    ``offsets`` has one entry more than there are documents."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``size`` bytes of whole
    documents. A null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def word_hashes(block: Block, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the block, and the index of each document's first
    word (one entry more than there are documents)."""
    data, n = block.data, len(block.data)
    if not n:
        return np.empty(0, dtype=np.uint64), np.zeros(len(block.offsets), dtype=np.int64)
    inside = np.empty(n + 1, dtype=bool)
    inside[:n] = _IS_WORD[data]
    inside[n] = False
    cut = np.zeros(n + 1, dtype=bool)
    cut[block.offsets] = True
    cut[1:] |= ~inside[:-1]
    starts = np.flatnonzero(inside & cut)
    stop = ~inside
    stop[block.offsets] = True
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    _POWERS.upto(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_FOLD[data] if fold else data] * _POWERS.up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * _POWERS.down[starts]), np.searchsorted(starts, block.offsets)


def shingle_hashes(block: Block, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words, with repeats, and the index of
    each document's first shingle. A document of fewer words, but at least
    one, has one shingle of all its words; one without words has none."""
    words, first = word_hashes(block)
    if not len(words):
        return words, np.zeros(len(first), dtype=np.int64)
    counts = np.diff(first)
    begin, end = np.repeat(first[:-1], counts), np.repeat(first[1:], counts)
    at = np.arange(len(words))
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    out = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        out *= np.uint64(_SHINGLE_BASE)
        out += np.where(at + k < end, padded[k : k + len(words)], np.uint64(0))
    keep = (at + width <= end) | (at == begin)
    return mix(out[keep]), np.concatenate([[0], np.cumsum(np.maximum(counts - width + 1, np.minimum(counts, 1)))])


def per_document(ufunc: np.ufunc, values: np.ndarray, first: np.ndarray, empty: int | float) -> np.ndarray:
    """``ufunc`` reduced over each document's values; ``empty`` where a
    document has none."""
    out = np.full(len(first) - 1, empty, dtype=values.dtype)
    full = first[1:] > first[:-1]
    if full.any():
        out[full] = ufunc.reduceat(values, first[:-1][full])
    return out
