"""Compress vectors to four bytes by product quantisation, with exact integer arithmetic.

A vector is cut into four parts, and each part is named by the nearest of 256
codebook entries.  Codebooks improve in rounds of assigning parts and averaging
them.  Most parts need one distance a round, as each keeps its closest entries
with lower bounds on their distances, and one bound for all other entries.
When entries move, bounds shrink by as much; only where they no longer decide
are further distances computed, always as exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.storage import shared_folder

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Closest entries with a bound of their own: at first, and at least.
FIRST_BOUNDS, LEAST_BOUNDS = 16, 4
#: Bounds are kept this much lower than computed, far above any rounding error.
SLACK = 1e-5
#: Rows whose distances to all entries are held at once.
BLOCK = 2048
STATE = "vec_id long, label string, vector binary, closest binary, bounds binary, errors binary"


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row to each entry; every value stays below 2**53."""
    return (parts**2).sum(1)[:, None] + (entries**2).sum(1) - 2 * (parts @ entries.T)


class Nearest:
    """For some rows of one part: their closest entries in order, and lower bounds on distances.

    ``bounds`` has one column more than ``closest``, for all entries not named there.
    """

    def __init__(self, closest: np.ndarray, bounds: np.ndarray, errors: np.ndarray):
        self.closest, self.bounds, self.errors = closest, bounds, errors

    @classmethod
    def search(cls, parts: np.ndarray, entries: np.ndarray, keep: int) -> Nearest:
        """Compare with every entry; of equally near ones the lower index comes first."""
        squared = _distances(parts, entries)
        order = np.argsort(squared, 1, kind="stable")[:, : keep + 1]
        found = np.take_along_axis(squared, order, 1)
        bounds = np.full((len(parts), keep + 1), np.inf)
        bounds[:, : order.shape[1]] = np.sqrt(found) * (1 - SLACK)
        closest = np.zeros((len(parts), keep), np.int64)
        closest[:, : order.shape[1]] = order[:, :keep]
        return cls(closest, bounds, found[:, 0])

    def follow(self, parts: np.ndarray, entries: np.ndarray, moves: np.ndarray, keep: int) -> int:
        """Update after the entries moved, and keep fewer bounds from now on.  Returns the most bounds that a row needed."""
        self.bounds[:, :-1] -= moves[self.closest] * (1 + SLACK)
        self.bounds[:, -1] -= moves.max() * (1 + SLACK)
        self.errors = ((parts - entries[self.closest[:, 0]]) ** 2).sum(1)
        radius = np.sqrt(self.errors)
        self.bounds[:, 0] = radius * (1 - SLACK)
        doubtful = self.bounds[:, 1:] <= radius[:, None]
        needed = int(doubtful[:, :-1].sum(1).max(initial=0)) + 1

        some = np.flatnonzero(doubtful.any(1))
        rivals = self.closest[some]
        squared = ((parts[some][:, None] - entries[rivals]) ** 2).sum(2)
        order = np.lexsort((rivals, squared), axis=1)
        squared = np.take_along_axis(squared, order, 1)
        self.closest[some] = np.take_along_axis(rivals, order, 1)
        self.bounds[some, :-1] = np.sqrt(squared) * (1 - SLACK)
        self.errors[some] = squared[:, 0]

        lost = some[self.bounds[some, -1] <= np.sqrt(squared[:, 0])]
        again = Nearest.search(parts[lost], entries, self.closest.shape[1])
        self.closest[lost], self.bounds[lost], self.errors[lost] = again.closest, again.bounds, again.errors

        outer = self.bounds[:, keep:].min(1)
        self.closest, self.bounds = self.closest[:, :keep], np.column_stack([self.bounds[:, :keep], outer])
        return needed


def _packed(array: np.ndarray, kind: type) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(array, kind)], pa.binary())


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield batch.slice(at, BLOCK)


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector as packed 32-bit numbers, without rows that lack a finite vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            values = np.floor(b.column("embedding").flatten().to_numpy().astype(np.float64) * SCALE)
            ends = np.cumsum(b.column("size").to_numpy())
            rows = [v.astype(np.int32).tobytes() for v in np.split(values, ends[:-1])]
            yield pa.record_batch([b.column("vec_id"), b.column("label"), pa.array(rows, pa.binary())], ["vec_id", "label", "vector"])

    most = F.lit((1 << 31) / SCALE - 1)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    small = F.when(F.forall("embedding", lambda x: F.abs(x) < most), F.size("embedding")).otherwise(
        F.raise_error(F.lit("a vector component is too large to be encoded exactly"))
    )
    kept = vectors.where(finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"), small.cast("long").alias("size")
    )
    return kept.mapInArrow(run, "vec_id long, label string, vector binary")


def _assign(rows: DataFrame, codebooks: np.ndarray, moves: np.ndarray | None, held: int, keep: int) -> DataFrame:
    """The state of all rows under new codebooks, written to the checkpoint folder."""
    shared = rows.sparkSession.sparkContext.broadcast((codebooks, moves))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, shifts = shared.value
        for b in _blocks(batches):
            n = b.num_rows
            parts = _unpacked(b.column("vector"), np.int32).astype(np.float64).reshape(n, PARTS, -1)
            found = []
            if shifts is not None:
                closest = _unpacked(b.column("closest"), np.uint8).astype(np.int64).reshape(n, PARTS, held)
                bounds = _unpacked(b.column("bounds"), np.float32).astype(np.float64).reshape(n, PARTS, held + 1)
            needed = 0
            for p in range(PARTS):
                if shifts is None:
                    one = Nearest.search(parts[:, p], entries[p], keep)
                else:
                    one = Nearest(closest[:, p].copy(), bounds[:, p].copy(), np.zeros(n))
                    needed = max(needed, one.follow(parts[:, p], entries[p], shifts[p], keep))
                found.append(one)
            stack = lambda name: np.stack([getattr(one, name) for one in found], 1).reshape(n, -1)
            bounds = _packed(stack("bounds") * (1 - SLACK), np.float32)
            state = [_packed(stack("closest"), np.uint8), bounds, _packed(stack("errors"), np.int64), pa.array(np.full(n, needed))]
            yield pa.record_batch([*b.columns[:3], *state], ["vec_id", "label", "vector", "closest", "bounds", "errors", "needed"])

    return rows.mapInArrow(run, f"{STATE}, needed long").checkpoint()


def _averages(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry's parts summed and divided, rounded down; entries without parts stay.

    A task sums its rows first, so it shuffles at most one number per codebook component.
    """
    wide = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS * ENTRIES, wide + 1), np.int64)
        for b in _blocks(batches):
            parts = _unpacked(b.column("vector"), np.int32).reshape(b.num_rows * PARTS, wide)
            code = _unpacked(b.column("closest"), np.uint8).reshape(b.num_rows, PARTS, -1)[:, :, 0] + np.arange(PARTS) * ENTRIES
            np.add.at(sums, code.ravel(), np.column_stack([parts, np.ones(len(parts), np.int64)]))
        places = np.flatnonzero(np.repeat(sums[:, -1] > 0, wide + 1))
        yield pa.record_batch([pa.array(places), pa.array(sums.ravel()[places])], ["place", "total"])

    sums = np.zeros(PARTS * ENTRIES * (wide + 1), np.int64)
    for place, total in state.select("vector", "closest").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    sums = sums.reshape(PARTS, ENTRIES, wide + 1)[:, : codebooks.shape[1]]
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks).astype(np.float64)


def encode(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of every row (``vec_id``, ``label``, ``embedding``) with a finite vector, and the codebooks.

    The codes have ``vec_id``, ``label`` as text, ``code`` (two hexadecimal digits
    a part) and ``error``, the squared distance to what the code stands for.  Codebooks
    start as the parts of the 256 smallest ids; with fewer rows they have fewer
    entries.  Rows that repeat are kept.  All vectors must have the same length, a
    multiple of four, and components small enough for exact sums of squares.
    """
    shared_folder(vectors.sparkSession)
    rows = whole_numbers(vectors).checkpoint()
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").collect()
    if not first:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0))
    codebooks = np.stack([np.frombuffer(r.vector, np.int32) for r in first]).reshape(len(first), PARTS, -1).transpose(1, 0, 2).astype(np.float64)
    held = keep = FIRST_BOUNDS
    state = _assign(rows, codebooks, None, held, keep)
    for _ in range(rounds):
        moved = _averages(state, codebooks)
        moves = np.sqrt(((moved - codebooks) ** 2).sum(2))
        codebooks = moved
        state = _assign(state, codebooks, moves, held, keep)
        held = keep
        keep = min(keep, max(LEAST_BOUNDS, state.agg(F.max("needed")).first()[0]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            codes = _unpacked(b.column("closest"), np.uint8).reshape(b.num_rows, PARTS, -1)[:, :, 0]
            errors = _unpacked(b.column("errors"), np.int64).sum(1)
            yield pa.record_batch([b.column("vec_id"), b.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], ["vec_id", "label", "code", "error"])

    return state.mapInArrow(read, "vec_id long, label string, code string, error long"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame, salts: int = 16) -> DataFrame:
    """Add ``label_error``, the errors of all rows with an equal label; missing labels are equal.

    A label may hold a third of all rows, so each label's rows meet copies of its total in several places.
    """
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = codes.withColumn("_own", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int"))
    met = salted.join(totals, F.col("label").eqNullSafe(F.col("_label")) & (F.col("_own") == F.col("_salt")))
    return met.select(*codes.columns, "label_error")
