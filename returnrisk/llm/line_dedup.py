"""Remove lines that repeat, exactly or nearly, across a corpus.

Lines are sets of character shingles.  MinHash bands bring likely pairs
together, their Jaccard similarity is then computed exactly, and of each
connected group of lines the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.bit_table import BitTable
from returnrisk.llm.components import connected_components
from returnrisk.llm.similar_documents import bitmaps, bounded_pairs, gather, overlap
from returnrisk.llm.storage import saved
from returnrisk.llm.text import MULTIPLIER, ROW_BITS, Texts, distinct, mix, pieces, separators, signed
from returnrisk.llm.tiles import ordered, pairs, whole_tiles

CHARS = 9
SIMILAR = 0.8
#: Lines of similarity 0.8 share none of 10 bands of 3 min-hashes once in 1,300 pairs.
BANDS, ROWS = 10, 3
BITS_PER_SHINGLE = 4
#: Bands are columns, not an array, so that Spark can group lines by hashing rather than sorting.
_BAND_NAMES = [f"band{k}" for k in range(BANDS)]
_SIGNED = ", ".join(f"{name} long" for name in ["line", "size", *_BAND_NAMES])
_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


class Lines:
    """Lines with at least one word, with their rows, numbers within the text, and hashes."""

    def __init__(self, texts: Texts):
        rows, starts, ends = texts.lines()
        first = np.searchsorted(rows, rows)
        filled = np.concatenate([[0], np.cumsum(~separators(texts.data), dtype=np.int64)])
        real = filled[ends] > filled[starts]
        self.texts = texts
        self.number = (np.arange(len(rows)) - first)[real]
        self.rows, self.starts, self.ends = rows[real], starts[real], ends[real]
        self.hashes = texts.hashes(self.starts, self.ends)

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Line and hash of every run of ``CHARS`` characters, in order of line; a shorter line is one run."""
        data = self.texts.data
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        whole = len(leads) == len(data)
        first, last = (self.starts, self.ends) if whole else np.searchsorted(leads, (self.starts, self.ends))
        runs = np.maximum(last - first - CHARS + 1, 1)
        lines = np.repeat(np.arange(len(runs)), runs)
        begin = np.arange(len(lines)) + np.repeat(first - np.cumsum(runs) + runs, runs)
        short = np.flatnonzero(last - first < CHARS)
        places = np.cumsum(runs)[short] - 1
        end = begin + CHARS
        end[places] = last[short]
        if not whole:
            leads = np.append(leads, len(data))
            begin, end = leads[begin], leads[end]
        return lines, self.texts.run_hashes(begin, end)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        lines = Lines(Texts(piece.column("text")))
        ids = piece.column("doc_id").take(pa.array(lines.rows))
        yield pa.record_batch([ids, pa.array(lines.number, pa.int32()), signed(lines.hashes)], ["doc_id", "number", "line"])


def _signatures(with_bits: bool):
    """Hash, number of shingles and bands of each line, and on request the bitmap of its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            lines = Lines(Texts(piece.column("text")))
            n = len(lines.rows)
            owner, values = lines.shingles()
            keys = np.sort(owner.astype(np.uint64) << np.uint64(40) | values >> np.uint64(24))
            keys = keys[np.append(True, keys[1:] != keys[:-1])] if n else keys
            owner, values = (keys >> np.uint64(40)).astype(np.int64), (keys & np.uint64((1 << 40) - 1))
            sizes, first = np.bincount(owner, minlength=n), np.searchsorted(owner, np.arange(n))
            short = (values >> np.uint64(8)).astype(np.uint32)
            bands = np.zeros((n, BANDS), np.uint64)
            spread = np.empty_like(short)
            for k, factor in enumerate(_FACTORS if n else []):
                band = bands[:, k // ROWS]
                band *= np.uint64(MULTIPLIER)
                band += np.minimum.reduceat(np.multiply(short, factor, out=spread), first)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            columns = [signed(lines.hashes), pa.array(sizes), *(signed(band) for band in np.ascontiguousarray(bands.T))]
            names = ["line", "size", *_BAND_NAMES]
            if with_bits:
                columns, names = [*columns, bitmaps(owner, values, sizes, BITS_PER_SHINGLE)], [*names, "bits"]
            yield pa.record_batch(columns, names)

    return run


def _neighbours(lines: DataFrame) -> DataFrame:
    """For each line and band, the nearest lines there whose size allows similarity.

    Lines stand in another order in each band, so that each meets new neighbours there.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        always = lambda i, j: np.ones(len(i), bool)
        for table in whole_tiles(batches):
            tile, line, size = (table.column(c).to_numpy() for c in ("tile", "line", "size"))
            alike = lambda i, j: np.minimum(size[i], size[j]) >= SIMILAR * np.maximum(size[i], size[j])
            i, j = pairs(tile, line, False, always, alike)
            yield ordered(line[i], line[j])

    tiles = lines.select("line", "size", F.explode(F.array(*_BAND_NAMES)).alias("tile"))
    shuffled = tiles.repartition("tile").sortWithinPartitions("tile", F.xxhash64("tile", "line"))
    return saved(shuffled.mapInArrow(meet, "a long, b long").distinct())


def _left_over(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Every pair of lines that share a band but not a root, unless their bitmaps rule it out."""
    signed_ = texts.select(F.col("words").alias("text")).mapInArrow(_signatures(with_bits=True), f"{_SIGNED}, bits binary")
    joined = signed_.join(roots, F.col("line") == F.col("node"), "left")
    rows = joined.select(
        F.col("line").alias("id"), F.col("size").alias("n"), F.coalesce("root", "line").alias("root"), "bits",
        F.explode(F.array(*_BAND_NAMES)).alias("tile"),
    )
    return bounded_pairs(rows, round(100 * SIMILAR), every=True)


def _line_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The text of each line among the candidates, once."""
    wanted = BitTable(candidates.select(F.explode(F.array("a", "b")).alias("line")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            lines = Lines(Texts(piece.column("text")))
            _, first = np.unique(lines.hashes, return_index=True)
            first = first[wanted.has(lines.hashes[first])]
            data = lines.texts.data.tobytes()
            texts = [data[lines.starts[k] : lines.ends[k]].decode() for k in first]
            yield pa.record_batch([signed(lines.hashes[first]), pa.array(texts, pa.string())], ["line", "words"])

    found = docs.select("text").mapInArrow(run, "line long, words string")
    return saved(found.groupBy("line").agg(F.min("words").alias("words")))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs of lines whose character shingles are similar enough; a line that recurs in a slice is read once."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1 << ROW_BITS - 1):
            part = batch.slice(at, 1 << ROW_BITS - 1)
            n = part.num_rows
            ids = np.concatenate([part.column("a").to_numpy(), part.column("b").to_numpy()])
            _, first, place = np.unique(ids, return_index=True, return_inverse=True)
            texts = pa.concat_arrays([part.column("left"), part.column("right")]).take(pa.array(first))
            lines = Lines(Texts(texts))
            owner, values = lines.shingles()
            owner, values = distinct(lines.rows[owner], values)
            limits = np.searchsorted(owner, np.arange(len(first) + 1))
            kept = []
            for low in range(0, n, 256):
                rows = np.arange(low, min(low + 256, n))
                sides = [gather(limits, values, place[rows + shift]) for shift in (0, n)]
                shared, total = overlap(*sides, len(rows))
                kept.append(shared >= SIMILAR * (total - shared))
            yield part.select(["a", "b"]).filter(pa.array(np.concatenate(kept)))


def _links(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    left = texts.select(F.col("line").alias("a"), F.col("words").alias("left"))
    right = texts.select(F.col("line").alias("b"), F.col("words").alias("right"))
    joined = candidates.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return saved(joined.mapInArrow(_similar, "a long, b long"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one: ``id`` and ``drop``, the line numbers (from 0) within the document.

    Earlier means a smaller document id, then a smaller line number.
    """
    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    uses = saved(known.mapInArrow(_places, "doc_id long, number int, line long"))
    lines = known.select("text").mapInArrow(_signatures(with_bits=False), _SIGNED)
    near = _neighbours(lines.groupBy("line").agg(*(F.first(c).alias(c) for c in ["size", *_BAND_NAMES])))
    texts = _line_texts(known, near)
    links = _links(near, texts)
    roots = connected_components(links)
    rest = _links(_left_over(texts, roots), texts)
    if not rest.isEmpty():
        roots = connected_components(links.unionByName(rest))

    place = F.struct("doc_id", "number")
    lines = uses.groupBy("line").agg(F.min(place).alias("place"), F.count("*").alias("n"))
    grouped = lines.join(roots, F.col("line") == F.col("node"), "left").select("line", F.coalesce("root", "line").alias("root"), "place", "n")
    first = grouped.groupBy("root").agg(F.min("place").alias("first"), F.sum("n").alias("total")).where("total > 1")
    copies = uses.select("doc_id", "number", "line").join(grouped.select("line", "root").join(first, "root"), "line")
    later = copies.where(place != F.col("first"))
    return later.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("number").alias("drop"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, and with texts rid of lines that repeat an earlier line of the corpus.

    Lines repeat when their sets of nine-character shingles have a Jaccard
    similarity of 0.8 or more, directly or through other lines.  Blank lines
    stay.  A document may be left with an empty text; null texts and rows
    without a ``doc_id`` stay as they are, and rows that share an id lose the
    same lines.
    """
    found = repeated_lines(docs)
    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(found, F.col("doc.doc_id") == F.col("id"), "left").select("doc", "drop")
    names, place = docs.columns, docs.columns.index("text")

    def rewrite(text: str, drop: list[int]) -> str:
        gone = set(drop)
        return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("doc").flatten()
            pairs_ = zip(columns[place].to_pylist(), batch.column("drop").to_pylist())
            texts = [rewrite(text, drop) if drop and text else text for text, drop in pairs_]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(run, docs.schema)
