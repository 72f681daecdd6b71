"""Vectorised word tables: where the words of a batch of texts lie, and a 64-bit hash of each.

Words are runs of characters other than space and the control characters 9 to 13. In
UTF-8 these separators are single bytes that occur in no longer character, so whole
blocks of texts are split as bytes, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]


class TextBlock(NamedTuple):
    """Neighbouring texts of a batch: ``data`` holds their bytes, text i lies at start[i]:end[i]."""

    first: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Words(NamedTuple):
    """The words of a block in order: the text each belongs to, its bytes and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts with about ``most`` bytes; null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return
    offsets = np.frombuffer(filled.buffers()[1], np.int64, len(filled) + 1, filled.offset * 8)
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(filled):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        own = offsets[i:j + 1] - offsets[i]
        yield TextBlock(i, data[offsets[i]:offsets[j]], own[:-1], own[1:])
        i = j


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64."""
    up, down = _powers(max(1 << 19, 1 << int(n + 1).bit_length()))
    return up[:n + 1], down[:n + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hash`` gets the hash of any range of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0][:-1], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges start:end; equal ranges have equal hashes wherever they lie."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def split_words(block: TextBlock, lower: bool = False) -> Words:
    """The words of a block. ``lower`` hashes A-Z as a-z."""
    space = IS_SPACE[block.data]
    filled = block.end > block.start
    before, after = np.ones(len(space), bool), np.ones(len(space), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[block.start[filled]] = True
    after[block.end[filled] - 1] = True
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(~space & after) + 1
    text = np.searchsorted(block.start, start, "right") - 1
    prefix = prefix_hash((LOWER_VALUE if lower else BYTE_VALUE)[block.data])
    return Words(text, start, end, range_hash(prefix, start, end))
