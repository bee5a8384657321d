"""Word splitting and hashing of Arrow text columns, vectorised over whole batches.

A text column is one byte buffer, so words, lines and shingles of all its rows
are found with a few array passes instead of a loop over rows.  Hashes are
64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
ROW_BITS = 12
PIECE_BYTES = 1 << 18

def separators(data: np.ndarray) -> np.ndarray:
    """Mark spaces and the controls from tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def lower_case(data: np.ndarray) -> np.ndarray:
    """Turn A to Z into a to z."""
    return data + ((data - np.uint8(65) < 26) * np.uint8(32))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about 256 KB of text (or a single row) and under 4,096 rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column).fill_null("")).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            stop = int(np.searchsorted(ends, base + PIECE_BYTES, "right"))
            stop = min(max(stop, at + 1), at + (1 << ROW_BITS), batch.num_rows)
            yield batch.slice(at, stop - at)
            at = stop


class Texts:
    """The texts of one piece: their bytes, row limits and hashes of any span.

    A null text is an empty one.  ``lower`` turns A to Z into small letters;
    without ``signs``, ASCII signs other than line feeds become spaces.
    """

    def __init__(self, column: pa.Array, lower: bool = False, signs: bool = True):
        array = column.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
        data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.rows = len(array)
        self.data = lower_case(data) if lower else data
        if not signs:
            letter = ((self.data | 32) - np.uint8(97) < 26) | (self.data - np.uint8(48) < 10) | (self.data >= 128)
            self.data = np.where(letter | (self.data == 10), self.data, np.uint8(32))
        self.limits = offsets - offsets[0]
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        self._eights = np.ndarray(len(self.data) + 1, np.uint64, padded, strides=(1,))

    def total(self, marks: np.ndarray) -> np.ndarray:
        """Per row, the number of marked bytes."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(sums[self.limits])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span of bytes, whatever its place: a sum over its blocks of eight bytes."""
        left = ends - starts
        value = mix(left.astype(np.uint64))
        going, at, block = np.arange(len(starts)), starts, 0
        while len(going) and block < 4:
            value[going] += self._block(at, left, block)
            more = left > 8
            going, at, left, block = going[more], at[more] + 8, left[more] - 8, block + 1
        if len(going):
            blocks = -(-left // 8)
            first = np.cumsum(blocks) - blocks
            within = np.arange(blocks.sum()) - np.repeat(first, blocks)
            at, left = np.repeat(at, blocks) + 8 * within, np.repeat(left, blocks) - 8 * within
            value[going] += np.add.reduceat(self._block(at, left, within + block), first)
        return mix(value)

    def _block(self, at: np.ndarray, left: np.ndarray, number: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes and their place in the span, mixed."""
        place = np.asarray(number + 1).astype(np.uint64) * np.uint64(MULTIPLIER)
        return mix((self._eights[at] & _KEEP[np.minimum(left, 8)]) + place)

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """As ``hashes``, with other values, and fast where most spans have 8 to 16 bytes: these are their first and last eight."""
        sizes = ends - starts
        eights = np.ascontiguousarray(self._eights)
        value = eights[starts] * np.uint64(MULTIPLIER)
        value += eights[np.maximum(ends - 8, 0)]
        value = mix(value)
        other = np.flatnonzero((sizes < 8) | (sizes > 16))
        value[other] = self.hashes(starts[other], ends[other])
        return value

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end of each run of bytes other than space and tab to carriage return."""
        inside = ~separators(self.data)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.limits[:-1][np.diff(self.limits) > 0]
        first[filled] = inside[filled]
        before = filled[filled > 0] - 1
        last[before] = inside[before]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return self.row_of(starts), starts, ends

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end of each line; lines end at a line feed, and every row has at least one."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.limits[:-1], breaks + 1])
        rows = np.concatenate([np.arange(self.rows), self.row_of(breaks)])
        order = np.lexsort((starts, rows))
        rows, starts = rows[order], starts[order]
        last = np.append(rows[1:] != rows[:-1], True)
        ends = np.where(last, self.limits[1:][rows], np.append(starts[1:], 0) - 1)
        return rows, starts, ends

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.limits[1:], positions, "right")


def windows(rows: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` neighbouring words of one row."""
    n = len(rows) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = value * np.uint64(MULTIPLIER) + hashes[k : k + n]
    starts = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return starts, mix(value[starts])


def distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, hash) pairs of a piece in order; hashes are cut to 52 bits."""
    keys = (rows.astype(np.uint64) << np.uint64(64 - ROW_BITS)) | (hashes >> np.uint64(ROW_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return (keys >> np.uint64(64 - ROW_BITS)).astype(np.int64), keys & np.uint64((1 << (64 - ROW_BITS)) - 1)


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as an Arrow column of Spark's long type."""
    return pa.array(hashes.view(np.int64))


def distinct_counts(hashes: list[np.ndarray]) -> pa.RecordBatch:
    """Columns ``hash`` and ``n`` of the distinct values of some arrays."""
    values, n = np.unique(np.concatenate(hashes), return_counts=True)
    return pa.record_batch([signed(values), pa.array(n)], ["hash", "n"])
