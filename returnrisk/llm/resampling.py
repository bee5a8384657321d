"""Draw documents that read like a target set, by importance weights over hashed n-grams.

Every run of one to three words is a feature, hashed into buckets.  A bucket's
gain says how much more often it occurs in the target texts than in the corpus,
and a document's weight is the sum of gains over its features.  Adding Gumbel
noise, fixed by a seed and the document's id, makes the highest scores a random
draw without replacement in proportion to the weights.

The exact order of the scores comes from parallel sorting by regular sampling:
tasks sort what they hold and name evenly spaced rows of it, these give the
limits between segments, each segment is merged by itself, and the rows in the
segments before it are its first rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnrisk.llm.storage import saved
from returnrisk.llm.text import Texts, pieces

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Words above this many bytes are hashed one by one; all others together, byte by byte.
LONG_WORD = 48
#: Evenly spaced rows that each sorted run names.
SAMPLES = 64

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1).astype(np.uint32)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each run of ASCII letters, digits and bytes of other characters."""
    data = texts.data
    inside = (data - np.uint8(48) < 10) | (data - np.uint8(97) < 26) | (data >= 128)
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[texts.limits] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = inside[starts] if len(starts) else np.zeros(0, bool)
    starts, ends = starts[real], ends[real]
    return texts.row_of(starts), starts, ends


def _extend(data: np.ndarray, crc: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Checksums after the further bytes of each span, as ``zlib.crc32`` with a starting value."""
    state, sizes = ~crc, ends - starts
    going = np.flatnonzero(sizes <= LONG_WORD)
    going = going[np.argsort(-sizes[going], kind="stable")]
    left = np.searchsorted(-sizes[going], -np.arange(LONG_WORD), "left")
    value, at = state[going], starts[going]
    for k, n in enumerate(left):
        if not n:
            break
        part = value[:n]
        value[:n] = _CRC[(part ^ data[at[:n] + k]) & np.uint32(255)] ^ (part >> np.uint32(8))
    state[going] = value
    state = ~state
    for k in np.flatnonzero(sizes > LONG_WORD):
        state[k] = zlib.crc32(data[starts[k] : ends[k]], int(crc[k]))
    return state


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of one to three words, repeats included, and the words of each row."""
    rows, starts, ends = _words(texts)
    crc = _extend(texts.data, np.zeros(len(rows), np.uint32), starts, ends)
    owners, buckets = [rows], [crc % BUCKETS]
    for size in range(1, LONGEST_RUN):
        whole = np.flatnonzero(rows[:-size] == rows[size:]) if len(rows) > size else np.zeros(0, np.int64)
        crc = crc[whole] if size == 1 else crc[np.searchsorted(held, whole)]
        held = whole
        spaced = ~crc
        spaced = ~(_CRC[(spaced ^ np.uint32(32)) & np.uint32(255)] ^ (spaced >> np.uint32(8)))
        crc = _extend(texts.data, spaced, starts[whole + size], ends[whole + size])
        owners.append(rows[whole])
        buckets.append(crc % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets).astype(np.int64), np.bincount(rows, minlength=texts.rows)


def count_features(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for piece in pieces(batches):
            total += np.bincount(features(Texts(piece.column("text"), lower=True))[1], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency, rounded down; both counts are one higher."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    gain = lambda s, t: math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
    return np.array([gain(int(s), int(t)) for s, t in zip(corpus, target)], np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows, buckets, words = features(Texts(piece.column("text"), lower=True))
            weight = np.bincount(rows, shared.value[buckets], minlength=piece.num_rows).astype(np.int64)
            ids = piece.column("doc_id")
            score = weight + np.array([_noise(k, seed) for k in ids.to_pylist()], np.int64)
            columns = [ids, pa.array(words), pa.array(np.bincount(rows, minlength=piece.num_rows)), pa.array(weight), pa.array(score)]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _sampled_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spaced rows of what one task holds, in order of ``down`` and ``doc_id``; batches are sorted runs merged here."""
    held = [b for b in batches if b.num_rows]
    if held:
        run = pa.Table.from_batches(held).sort_by([("down", "ascending"), ("doc_id", "ascending")])
        places = np.unique(np.linspace(0, len(run) - 1, SAMPLES).astype(np.int64))
        yield from run.take(pa.array(places)).combine_chunks().to_batches()


def rank_highest(scored: DataFrame, eligible: str, percent: int = PERCENT) -> DataFrame:
    """Add ``rank`` 1, 2, 3... to the highest ``percent`` of the eligible rows by ``score``; other rows have none.

    Ties go to the smaller ``doc_id``; rows without an id come first among equals.
    ``scored`` should be a stored table, as it is read several times.
    """
    no_id = F.lit(-(1 << 63)).cast("long")
    rows = scored.withColumns({"_id": F.coalesce("doc_id", no_id), "_down": -F.col("score"), "_able": F.expr(eligible)})
    able = rows.where("_able").select(F.col("_down").alias("down"), F.col("_id").alias("doc_id"))
    drawn = able.count() * percent // 100
    samples = sorted(tuple(r) for r in able.mapInArrow(_sampled_runs, "down long, doc_id long").collect())
    segments = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = sorted({samples[len(samples) * k // segments] for k in range(1, segments)}) if samples else []
    down, ids = np.array(limits, np.int64).reshape(-1, 2).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, own_id = batch.column("_down").to_numpy(), batch.column("_id").to_numpy()
            segment = np.searchsorted(down, own, "left")
            while len(more := np.flatnonzero(segment < len(down))):
                at = segment[more]
                more = more[(down[at] == own[more]) & (ids[at] <= own_id[more])]
                if not len(more):
                    break
                segment[more] += 1
            placed = pa.array(segment, mask=~batch.column("_able").to_numpy(zero_copy_only=False))
            yield pa.record_batch([*batch.columns, placed], [*batch.schema.names, "_segment"])

    schema = T.StructType([*rows.schema.fields, T.StructField("_segment", T.LongType())])
    placed = rows.mapInArrow(place, schema)

    sizes = dict(placed.where("_segment is not null").groupBy("_segment").count().collect())
    before, first = {}, 0
    for k in sorted(sizes):
        before[k], first = first, first + sizes[k]
    reached = [k for k in before if before[k] < drawn]
    offset = F.element_at(F.create_map(*[F.lit(v) for k in reached for v in (k, before[k])]), F.col("_segment")) if reached else F.lit(0)
    inside = F.row_number().over(Window.partitionBy("_segment").orderBy("_down", "_id"))
    merged = placed.where(F.col("_segment").isin(reached)).withColumn("rank", (offset + inside).cast("long"))
    merged = merged.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.where(F.col("_segment").isNull() | ~F.col("_segment").isin(reached)).withColumn("rank", F.lit(None).cast("long"))
    return merged.unionByName(rest).drop("_id", "_down", "_able", "_segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every row of ``docs``; the ranked ones are the draw.

    ``target`` has the texts to resemble as ``text``.  Documents under 20 words
    are never drawn.  Null and empty texts have no features and weight 0.  Rows
    that repeat count and can be drawn each.
    """
    gains = bucket_gains(count_features(docs), count_features(target))
    scored = saved(weigh(docs, gains, seed))
    return rank_highest(scored, f"n_words >= {LEAST_WORDS}", percent)
