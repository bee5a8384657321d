"""Keep or reject documents by simple text rules and a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed words and word pairs: one
counted over trusted documents, one over the whole corpus.  Its mean per
n-gram is high for texts that read like the trusted ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.bit_table import BitTable
from returnrisk.llm.text import Texts, pieces, separators, windows

BUCKETS = 1 << 16
#: A text counts as this many more n-grams of ratio 0, so that a few rare words don't condemn a short one.
PRIOR_GRAMS = 20
#: A bucket counts as seen this much more often among trusted texts and as often in the corpus, so that rare ones stay near 0.
PRIOR_COUNT = 5
LEAST_RATIO = -0.08
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = ", ".join(["doc_id long", *(f"{m} long" for m in MEASURES), "base_failed boolean", "ratio double", "kept boolean"])


def trusted_ids(labels: DataFrame) -> DataFrame:
    """``doc_id`` of every trusted document (``quality`` 1), once."""
    return labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()


def _grams(rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each word and each pair of neighbours."""
    starts, pairs = windows(rows, words, 2)
    hashed = np.concatenate([words, pairs]) >> np.uint64(48)
    return np.concatenate([rows, rows[starts]]), hashed.astype(np.int64)


def _bucket_counts(texts: DataFrame) -> DataFrame:
    """How often each ``bucket`` occurs as ``n``; each task sums its own texts first, so it gives at most one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for piece in pieces(batches):
            found = Texts(piece.column("text"))
            rows, starts, ends = found.words()
            counts += np.bincount(_grams(rows, found.hashes(starts, ends))[1], minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    return texts.select("text").mapInArrow(run, "bucket long, n long")


def _trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The texts of all trusted documents.

    A bit table leaves out most other texts before the join, which is always
    of the same kind, however many trusted ids there are.
    """
    wanted = BitTable(trusted.select("doc_id"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted.has(batch.column("doc_id").to_numpy(zero_copy_only=False))))

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return texts.mapInArrow(likely, "doc_id long, text string").join(trusted.hint("merge"), "doc_id", "left_semi")


def fit_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of trusted to corpus frequency for each bucket, counted over every document.

    ``trusted`` has the distinct ids of all trusted documents as ``doc_id``.
    Without trusted documents all ratios are 0.
    """
    corpus = _bucket_counts(docs).withColumn("chosen", F.lit(0))
    chosen = _bucket_counts(_trusted_texts(docs, trusted)).select("bucket", F.lit(0).alias("n"), F.col("n").alias("chosen"))
    table = np.zeros((2, BUCKETS))
    for row in corpus.unionByName(chosen).groupBy("bucket").agg(F.sum("n"), F.sum("chosen")).collect():
        table[:, row[0]] = row[1:]
    corpus, chosen = table
    if not chosen.any():
        return np.zeros(BUCKETS)
    scale = corpus.sum() / chosen.sum()
    return np.log((chosen + PRIOR_COUNT) * scale / (corpus + PRIOR_COUNT * scale))


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The counts that the rules rest on, and the rows and hashes of all words."""
    n, data = texts.rows, texts.data
    rows, starts, ends = texts.words()
    words = texts.hashes(starts, ends)
    inside = ~separators(data)

    begin, hashed = windows(rows, words, 5)
    keys = hashed ^ (rows[begin].astype(np.uint64) << np.uint64(40))
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(rows) + 5, np.int64)
    if len(again):
        hits = begin[np.isin(keys, again)]
        np.add.at(repeated, hits, 1)
        np.add.at(repeated, hits + 5, -1)
    repeated = np.cumsum(repeated)[: len(rows)] > 0

    line_rows, line_starts, line_ends = texts.lines()
    filled = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    real = filled[line_ends] > filled[line_starts]
    line_rows = line_rows[real]
    lines = texts.hashes(line_starts[real], line_ends[real]) ^ (line_rows.astype(np.uint64) << np.uint64(40))
    _, first = np.unique(lines, return_index=True)

    return {
        "rows": rows,
        "words": words,
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": texts.total(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.total(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": np.bincount(line_rows, minlength=n) - np.bincount(line_rows[first], minlength=n),
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
    }


def judge(texts: Texts, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of each text with the verdict on it."""
    found = measure(texts)
    rows, buckets = _grams(found.pop("rows"), found.pop("words"))
    total = np.bincount(rows, ratios[buckets], minlength=texts.rows)
    ratio = total / (np.bincount(rows, minlength=texts.rows) + PRIOR_GRAMS)
    failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
    return found | {"base_failed": failed, "ratio": ratio, "kept": ~failed & (ratio >= LEAST_RATIO)}


def assess(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Measures, likelihood ratio and verdict, one row per row of ``docs``.

    A document is rejected when it has under 10 words, when over 20 % of its
    words lie in repeated runs of five, or when its mean log ratio is below
    ``LEAST_RATIO``.  A null or empty text has no words and is rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = judge(Texts(piece.column("text")), shared.value)
            yield pa.record_batch([piece.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def keep_good(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield piece.filter(pa.array(judge(Texts(piece.column("text")), shared.value)["kept"]))

    return docs.mapInArrow(run, docs.schema)
