"""Vectorised word scanning over Arrow text columns.

Words are maximal runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, unless a caller says otherwise. All of these are single bytes
in UTF-8, so words are found and hashed on the raw bytes of a whole Arrow column with numpy,
without making a Python object per word. Texts are handled in blocks of about a megabyte, which keeps
the temporary arrays small; only a single text longer than that makes a larger block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b".,;:!?'\"()[]{}")] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_PLAIN = np.arange(256, dtype=np.uint64) + np.uint64(1)
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += np.uint8(32)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Words:
    """Words of a run of texts. ``first[i]:first[i + 1]`` are the words of text ``row0 + i``."""

    row0: int
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its texts' offsets into them. A null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    return data, offsets


def not_space(data: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    return ~_SPACE[data], None


def scan_words(column: pa.Array, lower: bool, trim: bool = False,
               split: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray | None]] = not_space,
               seed: int = 0) -> Iterator[Words]:
    """Words of each text with a 64-bit hash; ``lower`` folds A-Z first, ``trim`` leaves out punctuation around a word.

    ``split`` says which bytes belong to words and, if words can touch, which bytes begin a new one. Another ``seed`` gives other hashes.
    """
    if not len(column):
        return
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield _scan_block(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], row, lower, trim, split, _BASE + 2 * seed)
        row = stop


def _scan_block(data: np.ndarray, offsets: np.ndarray, row0: int, lower: bool, trim: bool,
                split: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray | None]], base: int) -> Words:
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    word, fresh = split(data)
    before, after = np.empty_like(word), np.empty_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    if fresh is not None:
        before &= ~fresh
        after[:-1] &= ~fresh[1:]
    before[offsets[filled]] = False  # a word never runs on into the next text
    after[offsets[filled + 1] - 1] = False
    start, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    first = np.searchsorted(start, offsets)
    if trim:
        for _ in range(3):
            end -= _PUNCTUATION[data[end - 1]] & (end - start > 1)
            start += _PUNCTUATION[data[start]] & (end - start > 1)
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER if lower else _PLAIN)[data] * _powers(base, size)[:len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * _powers(pow(base, -1, 1 << 64), size)[start])
    return Words(row0, first, start, end, hashes, data, offsets)


def word_strings(words: Words, at: np.ndarray) -> pa.Array:
    """The words numbered ``at``, with A-Z folded."""
    size = words.end[at] - words.start[at]
    cuts = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(cuts), pa.py_buffer(FOLD[words.data[expand(words.start[at], size)]]))


def expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions ``start[i] .. start[i] + count[i] - 1`` of every i, one after another."""
    return np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words, and where each text's runs begin.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    count = np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, (count > 0).astype(count.dtype))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    last = np.repeat(words.first[1:], runs)
    padded = np.concatenate([words.hash, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(out), first
