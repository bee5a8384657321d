"""Compare rows that share a tile, with the rows of a task sorted by tile."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Batches are gathered to this size, since many small ones cost more than the comparisons.
LEAST_ROWS = 20_000
Test = Callable[[np.ndarray, np.ndarray], np.ndarray]


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted batches between tiles; a tile that the next batch may continue waits for it."""
    held: list[pa.RecordBatch] = []
    least = LEAST_ROWS
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        tiles = table.column("tile").to_numpy()
        cut = int(np.searchsorted(tiles, tiles[-1]))
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held = table.slice(cut).to_batches()
        least = max(LEAST_ROWS, 2 * (len(table) - cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def pairs(tile: np.ndarray, root: np.ndarray, every: bool, near: Test, passes: Test) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one tile that pass a test.

    ``every`` gives each such pair between different roots; otherwise each row
    gets the nearest partner on either side only.  ``near`` must stay false
    along a tile once it is: it ends the search for a row.
    """
    starts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])) if len(tile) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(tile)))
    end = np.repeat(starts + sizes, sizes)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ahead, behind = np.zeros(len(tile), bool), np.zeros(len(tile), bool)
    i = np.arange(len(tile))
    if every:
        low, high = (f.reduceat(root, starts) if len(tile) else root for f in (np.minimum, np.maximum))
        i = i[np.repeat(low != high, sizes)]
    step = 1
    while len(i := i[i + step < end[i]]):
        i = i[near(i, i + step)]
        j = i + step
        open_ = root[i] != root[j] if every else ~(ahead[i] & behind[j])
        a, b = i[open_], j[open_]
        passed = passes(a, b)
        a, b = a[passed], b[passed]
        ahead[a] = behind[b] = True
        left.append(a)
        right.append(b)
        if not every:
            alone = np.append(np.flatnonzero(~behind), -1)
            last = alone[np.searchsorted(alone[:-1], end[i]) - 1]
            i = i[~ahead[i] | (last > j)]
        step += 1
    return np.concatenate(left), np.concatenate(right)


def ordered(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Pairs of ids with the smaller first."""
    return pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
