"""Vectorised text work inside Spark tasks: blocks of documents as flat byte arrays.

A block is one ``uint8`` array holding the UTF-8 bytes of several documents and an array
of offsets, small enough to stay in the processor's cache. Words are runs of bytes other
than ASCII white space, and never cross documents. Hashes of any byte or word range come
from one running sum (a polynomial over 64-bit integers), so a pass over the text costs the
same whatever ranges are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KINDS = _LOWER.copy()  # one class for small letters and other scripts, one for capitals, one for digits
_KINDS[97:123] = _KINDS[128:] = ord("a")
_KINDS[65:91] = ord("A")
_KINDS[48:58] = ord("0")
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64) * 2 + 1
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = both[0], both[1]
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def row_slices(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices with about ``size`` bytes of text in one column.

    Work on Python strings needs several times the memory of the text, so it goes slice by
    slice; a single text is never split.
    """
    for batch in batches:
        first = held = 0
        for i, length in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist(), 1):
            held += length
            if held >= size or i == batch.num_rows:
                yield batch.slice(first, i - first)
                first, held = i, 0


class RangeHash:
    """Hashes of arbitrary ranges of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self._down = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class Block:
    """Consecutive rows of a batch: their text as bytes, with ``offsets`` per row."""

    def __init__(self, first_row: int, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.first_row, self.offsets = first_row, offsets
        self.data = _LOWER[data] if lower else data
        self._words: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the index of each row's first word."""
        if self._words is None:
            word = ~_SPACE[self.data]
            first, last = word.copy(), word.copy()
            first[1:] &= ~word[:-1]
            last[:-1] &= ~word[1:]
            inner = self.offsets[(self.offsets > 0) & (self.offsets < len(word))]
            first[inner] = word[inner]
            last[inner - 1] = word[inner - 1]
            starts = np.flatnonzero(first)
            self._words = starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)
        return self._words

    def byte_hash(self) -> RangeHash:
        return RangeHash(_BYTE_VALUES[self.data])

    def word_hashes(self) -> np.ndarray:
        starts, ends, _ = self.words()
        return self.byte_hash()(starts, ends)


def windows(bounds: np.ndarray, width: int) -> np.ndarray:
    """Start index of every run of ``width`` items that stays inside one row."""
    n = int(bounds[-1])
    if n < width:
        return np.zeros(0, np.int64)
    inside = np.ones(n - width + 1, bool)
    for shift in np.unique(bounds[1:-1]):
        inside[max(0, shift - width + 1):shift] = False
    return np.flatnonzero(inside)


def word_shapes(block: Block) -> np.ndarray:
    """A hash of each word's shape: letters, capitals and digits as classes, repeats folded."""
    starts, ends, _ = block.words()
    kinds = _KINDS[block.data]
    change = np.ones(len(kinds), bool)
    change[1:] = kinds[1:] != kinds[:-1]
    change[starts] = True
    places = np.flatnonzero(change)
    return RangeHash(_BYTE_VALUES[kinds[places]])(np.searchsorted(places, starts), np.searchsorted(places, ends))


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def byte_grams(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every run of ``width`` bytes that stays inside one row."""
    at = windows(offsets, width)
    return RangeHash(_BYTE_VALUES[data])(at, at + width), at


def text_blocks(column: pa.Array | pa.ChunkedArray, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text or binary column into blocks of about ``size`` bytes; NULL counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], lower)
        row = end


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int = 8 << 20) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables of about ``size`` bytes that never split a key's rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield table.slice(0, whole)
                held = table.slice(whole).combine_chunks().to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def packed_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per row: the raw little-endian bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1,
        [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])
