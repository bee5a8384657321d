"""Find the licence of each file: its own notice, or that of the nearest folder above with a licence file.

An SPDX tag says it outright.  Otherwise texts are compared with licence notices,
file headers and whole licences by the cosine of their TF-IDF vectors: short
notices with every line, and all templates with the passage of their own length
that shares most runs of words with them, across line breaks.  Inverse frequencies
of the templates' terms are counted over the scanned files; any other word counts
as seen in none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.licence_texts import templates
from returnrisk.llm.storage import saved
from returnrisk.llm.text import Texts, mix, pieces, windows

LEAST_COSINE = 0.75
RUN = 3
#: Words from which a template is a header, and from which a whole licence; of several matches the longest kind counts.
HEADER, WHOLE = 25, 400
SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]+)*|\([^)\n]*\))"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.\-_].*)?$"


class Notices:
    """The notices as normalised TF-IDF vectors over their own terms."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        texts = Texts(pa.array([t for texts in notices.values() for t in texts]), lower=True, signs=False)
        self._rows, starts, ends = texts.words()
        hashes = texts.hashes(starts, ends)
        self.terms, self._places = np.unique(hashes, return_inverse=True)
        self.sizes = np.bincount(self._rows, minlength=len(self.names))
        self.kind = (self.sizes >= HEADER).astype(int) + (self.sizes >= WHOLE)
        self.short = np.flatnonzero(self.kind == 0)
        at, runs = windows(self._rows, hashes, RUN)
        order = np.argsort(runs)
        self.runs, self.run_owner = runs[order], self._rows[at][order]
        self.run_place = at[order] - (np.cumsum(self.sizes) - self.sizes)[self.run_owner]

    def weigh(self, files: int, seen: np.ndarray) -> None:
        """Set inverse frequencies from the number of files and how many of them have each term."""
        self.rarity = np.log((files + 1) / (seen + 1)) + 1
        self.unknown = np.log(files + 1) + 1
        self.vectors = np.zeros((len(self.names), len(self.terms)))
        np.add.at(self.vectors, (self._rows, self._places), self.rarity[self._places])
        self.vectors /= np.sqrt((self.vectors**2).sum(1, keepdims=True))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word among the terms, or -1."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def _weights(self, owner: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, term and share in the length of its vector of each known word of n word lists."""
        _, first, uses = np.unique(hashes ^ mix(owner), return_index=True, return_counts=True)
        owner, place = owner[first], self.find(hashes[first])
        weight = uses * np.where(place >= 0, self.rarity[place], self.unknown)
        norm = np.sqrt(np.maximum(np.bincount(owner, weight**2, minlength=n), 1e-9))
        known = place >= 0
        return owner[known], place[known], (weight / norm[owner])[known]

    def compare(self, owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
        """Cosine of each of n word lists to each short notice."""
        owner, place, weight = self._weights(owner, hashes, n)
        return np.stack([np.bincount(owner, weight * vector[place], minlength=n) for vector in self.vectors[self.short]], 1)

    def passages(self, rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
        """Cosine of each template to the passage of each of n texts that lines up with most of its runs."""
        best = np.zeros((n, len(self.names)))
        at, runs = windows(rows, hashes, RUN)
        low, high = np.searchsorted(self.runs, runs), np.searchsorted(self.runs, runs, "right")
        hits = high - low
        if not hits.any():
            return best
        at = np.repeat(at, hits)
        entry = np.arange(len(at)) + np.repeat(low - np.cumsum(hits) + hits, hits)
        key = rows[at] * len(self.names) + self.run_owner[entry]
        longest = self.sizes.max()
        lined, count = np.unique(key * (len(rows) + longest) + at - self.run_place[entry] + longest, return_counts=True)
        key, start = np.divmod(lined, len(rows) + longest)
        order = np.lexsort((count, key))
        key, start = key[order], start[order] - longest
        last = np.append(key[1:] != key[:-1], True)
        row, template = np.divmod(key[last], len(self.names))
        begin = np.maximum(start[last], np.searchsorted(rows, row))
        sizes = np.minimum(start[last] + self.sizes[template], np.searchsorted(rows, row, "right")) - begin
        owner = np.repeat(np.arange(len(row)), sizes)
        words = hashes[np.arange(len(owner)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)]
        owner, place, weight = self._weights(owner, words, len(row))
        best[row, template] = np.bincount(owner, weight * self.vectors[template[owner], place], minlength=len(row))
        return best


def _fit(files: DataFrame, notices: dict[str, list[str]]) -> Notices:
    found = Notices(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(len(found.terms), np.int64), 0
        for piece in pieces(batches):
            texts = Texts(piece.column("text"), lower=True, signs=False)
            rows, starts, ends = texts.words()
            place = found.find(texts.hashes(starts, ends))
            pairs = np.unique(rows[place >= 0] * len(seen) + place[place >= 0])
            seen += np.bincount(pairs % len(seen), minlength=len(seen))
            n += piece.num_rows
        yield pa.record_batch([pa.array(np.arange(-1, len(seen))), pa.array(np.append(n, seen))], ["place", "n"])

    counts = dict(files.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    found.weigh(counts.get(-1, 0), np.array([counts.get(k, 0) for k in range(len(found.terms))]))
    return found


def own_licences(files: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``doc_id``, ``path``, ``licence`` and ``similarity`` of the best match in each text; without one, null and its cosine."""
    shared = files.sparkSession.sparkContext.broadcast(_fit(files, notices or templates()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            model = shared.value
            texts = Texts(piece.column("text"), lower=True, signs=False)
            rows, starts, ends = texts.words()
            hashes = texts.hashes(starts, ends)
            line_rows, line_starts, _ = texts.lines()
            line = np.searchsorted(line_starts, starts, "right") - 1
            best = model.passages(rows, hashes, piece.num_rows)
            notices_ = model.compare(rows, hashes, piece.num_rows)
            np.maximum.at(notices_, line_rows, model.compare(line, hashes, len(line_rows)))
            best[:, model.short] = np.maximum(best[:, model.short], notices_)
            top = (best + model.kind * (best >= LEAST_COSINE)).argmax(1)
            cosine = best[np.arange(len(top)), top]
            names = [model.names[k] if c >= LEAST_COSINE else None for k, c in zip(top, cosine)]
            yield pa.record_batch(
                [piece.column("doc_id"), piece.column("path"), piece.column("tag"), pa.array(names, pa.string()), pa.array(cosine)],
                ["doc_id", "path", "tag", "licence", "similarity"],
            )

    tag = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"(GPL-[0-9.]*[0-9])(-only|-or-later|\+)", "$1")
    return (
        files.select(F.col("doc_id").cast("long"), "path", "text", F.when(tag != "", tag).alias("tag"))
        .mapInArrow(run, "doc_id long, path string, tag string, licence string, similarity double")
        .select(
            "doc_id", "path", F.coalesce("tag", "licence").alias("licence"),
            F.when(F.col("tag").isNotNull(), 1.0).otherwise(F.col("similarity")).alias("similarity"),
        )
    )


def _folder(path: Column | str) -> Column:
    return F.regexp_replace(F.coalesce(path, F.lit("")), "/?[^/]*$", "")


def find_licences(files: DataFrame) -> DataFrame:
    """Licence of every file of ``files`` (``doc_id``, ``path``, ``text``).

    Returns ``doc_id``, ``path``, ``licence``, ``similarity`` and
    ``inherited_from``, the folder whose licence file applies where the text
    itself has no notice.  Of several licence files in a folder the closest
    match counts, then the first name.  A null path lies in the top folder, a
    null text has no notice, and repeated rows stay.
    """
    own = saved(own_licences(files))
    named = own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE) & F.col("licence").isNotNull())
    closest = F.min(F.struct((-F.col("similarity")).alias("distance"), "licence"))
    given = named.groupBy(_folder("path").alias("above")).agg(closest["licence"].alias("given"))

    folders = own.where("licence is null").select(_folder("path").alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(given, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))
    )
    joined = own.withColumn("folder", F.when(F.col("licence").isNull(), _folder("path"))).join(nearest, "folder", "left")
    return joined.select(
        "doc_id", "path", F.coalesce("licence", "nearest.given").alias("licence"), "similarity",
        F.col("nearest.above").alias("inherited_from"),
    )
