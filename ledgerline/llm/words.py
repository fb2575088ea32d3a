"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All texts of a column are handled at once on its raw bytes,
in slices, so one very long text needs no more memory than its hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U = np.uint64
_STEP = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTERS[[9, 10, 11, 12, 13, 32]] = 0
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TABLES: dict[int, np.ndarray] = {}


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = x ^ U((salt * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) & (1 << 64) - 1)
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64, at least n of them."""
    table = _TABLES.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, _STEP + 4096), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * _STEP:
            _TABLES[base] = table
    return table


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 1500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of some rows, as the arrays over all words of a slice take
    many times the room of its text."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1] if where else np.zeros(1, np.int64)
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(offsets) else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)


@dataclass
class Words:
    """All words of a column in order. ``hashes``, ``starts`` and ``ends`` (byte
    positions) have an entry a word; ``first`` has n + 1 word positions, where each
    text's words begin and end."""

    raw: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the position of its text in the column."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split and hash the words of every text; ``lower`` folds A-Z first."""
    raw, offsets = text_bytes(column)
    if lower:
        raw = _LOWER[raw]
    inside = np.zeros(len(raw) + 1, bool)
    np.logical_not(_SPACE[raw], out=inside[:-1])
    begins, stops = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops[:] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _STEP, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        part = _LETTERS[raw[low:high]]
        part *= _powers(_BASE, high - low)[: high - low]
        hashes[at:to] = np.add.reduceat(part, starts[at:to] - low) * _powers(_INVERSE, high - low)[starts[at:to] - low]
        at = to
    return Words(raw, offsets, mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring entries, by its first entry. Runs
    that cross from one text to the next are included; see ``whole``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= U(_BASE)
        out += hashes[i : i + n]
    return mix(out, size)


def whole(found: Words, size: int) -> np.ndarray:
    """For each run of ``runs_of``: whether it lies inside one text."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    of = found.text_of
    return of[:n] == of[size - 1 :]
