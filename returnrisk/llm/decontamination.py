"""Find documents that hold passages of a benchmark, even with some words replaced.

Spaced seeds are masks over runs of words: a hash covers only the marked
places, so it survives a change at any other.  Where a document and a benchmark
item share such a hash, the words around it are compared one by one.  An item
too short for the masks is hashed as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.bit_table import BitTable
from returnrisk.llm.storage import saved
from returnrisk.llm.text import MULTIPLIER, Texts, mix, pieces, signed

#: However the allowed number of words is replaced, one of these falls on kept words only.
SEEDS = ["101011011", "110100000111", "1110111"]
SPAN = 12
#: The masks of whole items with fewer than ``SPAN`` words follow.
MASKS = SEEDS + ["1" * size for size in range(1, SPAN)]
AROUND = 24
WINDOW = 20
SIMILAR = 0.8
_HIT = "mask int, seed long, id long, words array<long>"


def _hits(filter_: Callable[[np.ndarray], np.ndarray], masks: list[int], items: bool):
    """Each seed hash of the given masks that the filter lets through, with the words around it.

    Items have hashes only of the masks meant for their length.
    """
    outside = 0 if items else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = Texts(piece.column("text"), lower=True)
            rows, starts, ends = texts.words()
            words = texts.hashes(starts, ends)
            size = np.bincount(rows, minlength=texts.rows)[rows]
            for k in masks:
                seed = MASKS[k]
                n = max(len(rows) - len(seed) + 1, 0)
                inside = rows[:n] == rows[len(seed) - 1 :] if n else np.zeros(0, bool)
                if items:
                    inside &= size[:n] >= SPAN if k < len(SEEDS) else size[:n] == len(seed)
                value = np.full(n, k + 1, np.uint64)
                for at, used in enumerate(seed):
                    if used == "1":
                        value = value * np.uint64(MULTIPLIER) + words[at : at + n]
                value = mix(value)
                found = np.flatnonzero(inside)
                found = found[filter_(value[found])]
                places = found[:, None] + np.arange(-AROUND, SPAN + AROUND)
                real = (places >= 0) & (places < len(rows))
                places = np.where(real, places, 0)
                real &= rows[places] == rows[found][:, None] if len(found) else real
                around = np.where(real, words[places] >> np.uint64(1), np.uint64(outside)) if len(found) else np.zeros(0, np.uint64)
                limits = np.arange(0, around.size + 1, SPAN + 2 * AROUND, dtype=np.int32)
                ids = piece.column("id").take(pa.array(rows[found]))
                yield pa.record_batch(
                    [pa.array(np.full(len(found), k, np.int32)), signed(value[found]), ids, pa.ListArray.from_arrays(pa.array(limits), signed(around.ravel()))],
                    ["mask", "seed", "id", "words"],
                )

    return run


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Best share of equal words over aligned windows of ``WINDOW`` words, or over the whole of a shorter item."""
    for batch in batches:
        if not batch.num_rows:
            continue
        doc, item = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("words", "item_words"))
        equal = np.concatenate([np.zeros((len(doc), 1), int), np.cumsum(doc == item, 1)], 1)
        size = (item != 0).sum(1)
        best = (equal[:, WINDOW:] - equal[:, :-WINDOW]).max(1) / np.minimum(size, WINDOW)
        yield pa.record_batch([batch.column("doc_id"), batch.column("item_id"), pa.array(best)], ["doc_id", "item_id", "similarity"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` of documents and benchmark items that overlap, with their ``similarity``.

    They overlap when 16 of 20 neighbouring words agree in place, or four fifths
    of an item of 12 to 19 words, or all words of a shorter item, so that an item of
    one word overlaps every document with that word.  Case does not matter.  Empty
    and null texts and rows without an id match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id is not null")
    seeds = saved(items.mapInArrow(_hits(lambda values: np.ones(len(values), bool), list(range(len(MASKS))), True), _HIT))
    masks = sorted(row.mask for row in seeds.select("mask").distinct().collect())
    low, high = BitTable(seeds.select("seed")), BitTable(seeds.select(F.shiftright("seed", 30)))
    known = lambda values: low.has(values) & high.has(values.view(np.int64) >> 30)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    hits = texts.mapInArrow(_hits(known, masks, False), _HIT).withColumnRenamed("id", "doc_id")
    sides = seeds.select("seed", F.col("id").alias("item_id"), F.col("words").alias("item_words"))
    checked = hits.join(sides, "seed").select("doc_id", "item_id", "words", "item_words")
    found = checked.mapInArrow(_verify, "doc_id long, item_id long, similarity double").where(F.col("similarity") >= SIMILAR)
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that overlap no benchmark item."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")
