"""Exact Jaccard join of documents on word shingles.

Documents with equal shingle sets are joined first.  Each remaining set goes to
a few tiles, one for each of its min-hashes, where it meets sets of similar
size.  Two sets of similarity 0.85 share none of 12 tiles once in 10 billion
pairs.  In a tile, hashed bitmaps bound the overlap of two sets from above; only
pairs that the bound lets through have their sorted shingles intersected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.bit_table import BitTable
from returnrisk.llm.components import connected_components
from returnrisk.llm.storage import saved
from returnrisk.llm.text import MULTIPLIER, ROW_BITS, Texts, distinct, mix, pieces, signed, windows
from returnrisk.llm.tiles import ordered, pairs, whole_tiles

WORDS = 4
PERCENT = 85
TILES = 12
#: Tiles with more sets than this are cut into blocks.
BLOCK_ROWS = 4_096
_FACTORS = mix(np.arange(1, TILES + 1, dtype=np.uint64) * np.uint64(MULTIPLIER)) | np.uint64(1)


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct run of ``size`` words; a shorter text is one run."""
    rows, starts, ends = texts.words()
    words = texts.hashes(starts, ends)
    count = np.bincount(rows, minlength=texts.rows)
    at, hashes = windows(rows, words, size)
    found = [(rows[at], hashes)]
    for short in range(1, size):
        at, hashes = windows(rows, words, short)
        whole = count[rows[at]] == short
        found.append((rows[at][whole], mix(hashes[whole] + np.uint64(short))))
    return distinct(*map(np.concatenate, zip(*found)))


def bitmaps(rows: np.ndarray, values: np.ndarray, size: np.ndarray, spread: int = 1) -> pa.Array:
    """One bitmap per set of distinct values, a power of two and at least ``spread`` bits per value wide.

    A bit tells whether an odd number of values fell on it.  Wider maps bound
    the overlap of two sets more closely.
    """
    width = np.where(size > 0, np.maximum(64, 1 << np.ceil(np.log2(np.maximum(size * spread, 1))).astype(np.int64)), 0)
    base = np.concatenate([[0], np.cumsum(width)])
    places = base[rows] + (values.astype(np.int64) & (width[rows] - 1))
    bits = np.packbits((np.bincount(places, minlength=base[-1]) & 1).astype(np.uint8), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((base // 8).astype(np.int32)), pa.py_buffer(bits)])


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        rows, values = shingles(Texts(piece.column("text"), lower=True), WORDS)
        size = np.bincount(rows, minlength=piece.num_rows)
        filled = np.flatnonzero(size)
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else filled

        sums = np.zeros((2, piece.num_rows), np.uint64)
        least = np.zeros((len(filled), TILES), np.uint64)
        if len(filled):
            for k in range(2):
                sums[k, filled] = np.add.reduceat(mix(values + np.uint64(k * MULTIPLIER >> 1)), first)
            for k, factor in enumerate(_FACTORS):
                least[:, k] = mix(np.minimum.reduceat(values * factor, first) + np.uint64(k))

        keys = np.concatenate([[0], np.cumsum((size > 0) * TILES)])
        yield pa.record_batch(
            [
                piece.column("doc_id"),
                pa.array(size, pa.int64()),
                signed(sums[0]),
                signed(sums[1]),
                pa.ListArray.from_arrays(pa.array(keys, pa.int32()), signed(least.ravel())),
                bitmaps(rows, values, size),
            ],
            ["doc_id", "n_shingles", "first_sum", "second_sum", "tiles", "bits"],
        )


class Sets:
    """Sets sorted by tile and size, with their bitmaps in one array."""

    def __init__(self, table: pa.Table, percent: int):
        self.percent = percent
        self.tile, self.id, self.size, self.root = (table.column(c).to_numpy() for c in ("tile", "id", "n", "root"))
        bits = table.column("bits").chunk(0).cast(pa.large_binary())
        offsets = np.frombuffer(bits.buffers()[1], np.int64)[bits.offset : bits.offset + len(bits) + 1]
        self.bits = np.frombuffer(bits.buffers()[2], np.uint64, offsets[-1] // 8)
        self.at, self.width = offsets[:-1] // 8, np.diff(offsets) // 8

    def near(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return 100 * self.size[i] >= self.percent * self.size[j]

    def may_link(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether the greatest overlap that the bitmaps allow is enough."""
        total = self.size[i] + self.size[j]
        return (100 + self.percent) * (total - self._differing(i, j)) >= 2 * self.percent * total

    def _differing(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Bits that differ: no more than the shingles that only one of two sets has.  A wider map is folded first."""
        out = np.zeros(len(i), np.int64)
        for width in np.unique(self.width[i]):
            for wide in (width, 2 * width):
                chosen = np.flatnonzero((self.width[i] == width) & (self.width[j] == wide))
                for part in np.array_split(chosen, 1 + len(chosen) * width // 500_000):
                    left = self.bits[self.at[i[part], None] + np.arange(width)]
                    right = self.bits[self.at[j[part], None] + np.arange(wide)]
                    folded = right if wide == width else right[:, :width] ^ right[:, width:]
                    out[part] = np.bitwise_count(left ^ folded).sum(1, dtype=np.int64)
        return out


def bounded_pairs(tiles: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that meet in a tile and whose bitmaps allow a similarity of ``percent``.

    ``tiles`` has ``tile``, ``id``, ``n`` (size of the set), ``root`` and ``bits``.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            found = Sets(table, percent)
            i, j = pairs(found.tile, found.root, every, found.near, found.may_link)
            yield ordered(found.id[i], found.id[j])

    met = tiles.repartition("tile").sortWithinPartitions("tile", "n", "id").mapInArrow(meet, "a long, b long")
    return saved(met.distinct())


def _shingle_arrays(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Sorted shingles of the documents with the given ids, and some others; a bit table finds them, so that texts need no shuffle."""
    wanted = BitTable(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (b.filter(pa.array(wanted.has(b.column("doc_id").to_numpy()))) for b in batches if b.num_rows)
        for piece in pieces(chosen):
            rows, values = shingles(Texts(piece.column("text"), lower=True), WORDS)
            limits = np.searchsorted(rows, np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(limits), signed(values))], ["id", "shingles"])

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    return saved(texts.mapInArrow(run, "id long, shingles array<long>"))


def overlap(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared and total size of n pairs of sets given as rows and sorted values, by one merge of all of them."""
    keys = [row.astype(np.uint64) << np.uint64(64 - ROW_BITS) | values for row, values in (left, right)]
    merged = np.sort(np.concatenate(keys), kind="stable")
    both = merged[1:][merged[1:] == merged[:-1]] >> np.uint64(64 - ROW_BITS)
    total = np.bincount(left[0], minlength=n) + np.bincount(right[0], minlength=n)
    return np.bincount(both.astype(np.int64), minlength=n), total


def _intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose shingles overlap enough."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            sides = []
            for column in (part.column("left"), part.column("right")):
                rows = np.repeat(np.arange(part.num_rows), np.diff(column.offsets.to_numpy()))
                sides.append((rows, column.flatten().to_numpy().view(np.uint64)))
            shared, total = overlap(*sides, part.num_rows)
            yield part.select(["a", "b"]).filter(pa.array(100 * shared >= PERCENT * (total - shared)))


def _links(candidates: DataFrame, arrays: DataFrame) -> DataFrame:
    left = arrays.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = arrays.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return saved(candidates.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_intersect, "a long, b long"))


def gather(limits: np.ndarray, values: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the chosen sets one after another, with the place of the set in ``chosen``."""
    sizes = limits[chosen + 1] - limits[chosen]
    owner = np.repeat(np.arange(len(chosen)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return owner, values[limits[chosen][owner] + within]


def _tile_links(found: Sets, limits: np.ndarray, values: np.ndarray) -> list[tuple[int, int]]:
    """Roots to join, since two of their sets in one tile are similar; at most one pair for each root that is joined."""
    root, links = found.root.copy(), []
    starts = np.flatnonzero(np.append(True, found.tile[1:] != found.tile[:-1]))
    sizes = np.diff(np.append(starts, len(root)))
    end, i, step = np.repeat(starts + sizes, sizes), np.arange(len(root)), 1
    while len(i := i[i + step < end[i]]):
        i = i[found.near(i, i + step)]
        left = i[root[i] != root[i + step]]
        left = left[found.may_link(left, left + step)]
        for at in range(0, len(left), 256):
            part = left[at : at + 256]
            part = part[root[part] != root[part + step]]
            shared, total = overlap(gather(limits, values, part), gather(limits, values, part + step), len(part))
            for k in part[100 * shared >= found.percent * (total - shared)]:
                if root[k] != root[k + step]:
                    links.append((found.root[k], found.root[k + step]))
                    root[root == root[k + step]] = root[k]
        step += 1
    return links


def _contested(found: Sets) -> np.ndarray:
    """Sets whose bitmaps allow a similar set of another root in their tile."""
    marked = np.zeros(len(found.tile), bool)
    starts = np.flatnonzero(np.append(True, found.tile[1:] != found.tile[:-1]))
    sizes = np.diff(np.append(starts, len(marked)))
    end, i, step = np.repeat(starts + sizes, sizes), np.arange(len(marked)), 1
    while len(i := i[i + step < end[i]]):
        i = i[found.near(i, i + step)]
        left = i[(found.root[i] != found.root[i + step]) & ~(marked[i] & marked[i + step])]
        left = left[found.may_link(left, left + step)]
        marked[left] = marked[left + step] = True
        step += 1
    return marked


def links_between(members: DataFrame, arrays: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Pairs of roots (``a``, ``b``) that have similar sets in a common tile.

    ``members`` has ``tile``, ``id``, ``n`` (size of the set), ``root`` and ``bits``;
    ``arrays`` gives the sorted values (``id``, ``shingles``) of the sets in a table of ids.
    Only tiles of several roots are read, and there only sets that the bitmaps leave
    in doubt are compared exactly.  Both happens where the sets meet, so what leaves
    a task is at most one row per set.  A large tile is cut into blocks: the sets of its
    commonest root, which need no comparison with each other, are dealt out, and the
    others visit every block.
    """
    by_root = members.groupBy("tile", "root").agg(F.count("*").alias("n"))
    tiles = by_root.groupBy("tile").agg(F.count("*").alias("roots"), F.sum("n").alias("rows"), F.max_by("root", "n").alias("main")).where("roots > 1")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    own = F.array(F.pmod(F.xxhash64("id"), blocks).cast("int"))
    visited = F.when(F.col("root") == F.col("main"), own).otherwise(F.sequence(F.lit(0), blocks - 1))
    dealt = members.join(tiles.drop("roots"), "tile").select("tile", "id", "n", "root", "bits", F.explode(visited).alias("block"))
    dealt = dealt.select(F.xxhash64("tile", "block").alias("tile"), "id", "n", "root", "bits")
    in_order = lambda rows: rows.repartition("tile").sortWithinPartitions("tile", "n", "id")

    def doubt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            chosen = table.select(["tile", "id", "n", "root"]).filter(pa.array(_contested(Sets(table, percent))))
            yield from chosen.combine_chunks().to_batches()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            lists = table.column("shingles").combine_chunks()
            limits, values = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy().view(np.uint64)
            size = np.diff(limits)
            bits = bitmaps(np.repeat(np.arange(len(size)), size), values[limits[0] : limits[-1]], size, 4)
            links = _tile_links(Sets(table.append_column("bits", pa.chunked_array([bits])), percent), limits, values)
            yield ordered(*np.array(links, np.int64).reshape(-1, 2).T)

    contested = saved(in_order(dealt).mapInArrow(doubt, "tile long, id long, n long, root long"))
    full = contested.join(arrays(contested.select("id").distinct()), "id")
    return saved(in_order(full).mapInArrow(meet, "a long, b long").distinct())


def group_similar(docs: DataFrame) -> DataFrame:
    """Join documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the least id that
    links lead to, one row per row of ``docs``.  A null or empty text is its own
    component.

    Near neighbours in each tile are checked first and joined to components;
    then tiles that still hold sets of several components have these compared
    in place, so a large group of near copies costs a few checks per member.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = saved(
        docs.mapInArrow(
            _profile, "doc_id long, n_shingles long, first_sum long, second_sum long, tiles array<long>, bits binary"
        )
    )
    same = ["first_sum", "second_sum"]
    sets = saved(
        profiles.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("tiles").alias("tiles"), F.first("bits").alias("bits"))
    )
    tiles = sets.select("id", "n", F.col("id").alias("root"), "bits", F.explode("tiles").alias("tile"))
    near = bounded_pairs(tiles, PERCENT, every=False)
    links = _links(near, _shingle_arrays(docs, near.select(F.explode(F.array("a", "b")).alias("id"))))
    roots = connected_components(links)

    joined = sets.join(roots, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "id"))
    members = joined.select("id", "n", "root", "bits", F.explode("tiles").alias("tile"))
    rest = links_between(members, lambda ids: _shingle_arrays(docs, ids), PERCENT)
    more = connected_components(rest).toDF("root", "lower")
    found = joined.join(more, "root", "left").select(*same, F.coalesce("lower", "root").alias("component_id"))
    return profiles.select("doc_id", "n_shingles", *same).join(found, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, without those whose group has a smaller id."""
    later = group_similar(docs).where("component_id != doc_id").select(F.col("doc_id").alias("later_id")).distinct()
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")
