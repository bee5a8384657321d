"""Structured Streaming jobs over arriving score requests.

Each job reads requests as a stream, parses them with the batch rules, and
writes through ``foreachBatch`` into folders named by the micro-batch id.
A replayed batch (after a failure or restart) overwrites its own folder, so
every output is written exactly once; the checkpoint keeps source offsets
and operator state.  Repeated deliveries are dropped by a stateful
de-duplication on ``request_id``; its state grows with the number of
distinct requests, so large deployments should run with the RocksDB state
store provider, which keeps it on executor disk.  The table of latest scores
needs no such state, as its merge ignores repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.constants import DECISION_THRESHOLD, KEY
from returnrisk.operators.evaluation import decide
from returnrisk.operators.scoring import score
from returnrisk.sources.bundle import Bundle
from returnrisk.sources.schemas import SCORE_REQUESTS
from returnrisk.sources.upload import PARSED_COLUMNS, parse_requests, rejected_requests
from returnrisk.streaming.keyed_table import merge_batch, read_current

SCORED_COLUMNS = (*PARSED_COLUMNS, "fraud_probability", "fraud_prediction")
ALERT_COLUMNS = ("request_id", "received_at", "retailer_id", "transaction_id", "item_id", "fraud_probability")


def request_stream(spark: SparkSession, folder: str, tables: str = "score_requests*", max_files: int | None = None) -> DataFrame:
    """Score requests arriving as Parquet in ``folder``, oldest first.

    A match of ``tables`` may be one file or a folder of part files.
    ``max_files`` limits how many files a micro-batch takes; by default it
    takes all that wait.
    """
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{tables}")


def stream_place(spark: SparkSession, base: str, folder: str, tables: str = "score_requests*") -> str:
    """Where a stream over these files keeps its output and progress, below ``base``.

    Runs go on in the same place while all files they have read are still there,
    unchanged.  When one is gone or was replaced, its rows must go too, so the
    stream starts afresh in a new place.
    """
    files = spark.read.schema("request_id long").parquet(f"{folder.rstrip('/')}/{tables}").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").cast("string").alias("changed"),
        F.col("_metadata.file_size").alias("size"),
    ).distinct()
    known, start = read_output(spark, f"{base}/files", ["start", *files.columns]), 1
    if known is not None:
        start = known.agg(F.max("start")).first()[0] or 1
        read = known.where(F.col("start") == start).drop("start")
        new = files.subtract(read)
        if not read.subtract(files).isEmpty():
            start, new = start + 1, files
        files = new
    files.select(F.lit(start).alias("start"), "*").coalesce(1).write.mode("append").parquet(f"{base}/files")
    return f"{base}/start={start}"


def _sink(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]):
    """A foreachBatch writer: each named output gets ``<path>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for path, make in outputs.values():
                make(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def _run(stream: DataFrame, checkpoint: str, writer, once: bool = True):
    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer)
    q = q.trigger(availableNow=True) if once else q
    handle = q.start()
    if once:
        handle.awaitTermination()
    return handle


def read_output(spark: SparkSession, path: str, columns) -> DataFrame:
    """The rows written so far by a streaming job (batch folders unioned)."""
    try:
        return spark.read.parquet(path).select(*columns)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _deduplicated(stream: DataFrame) -> DataFrame:
    return parse_requests(stream).dropDuplicates(["request_id"])


def _scored(accepted: DataFrame, bundle: Bundle, threshold: float) -> DataFrame:
    s = score(accepted, bundle)
    return s.withColumn("fraud_prediction", decide(F.col("fraud_probability"), threshold))


def score_arrivals(
    stream: DataFrame, bundle: Bundle, output: str, quarantine: str, checkpoint: str,
    threshold: float = DECISION_THRESHOLD, once: bool = True,
):
    """Score each distinct accepted request once; rejected ones go to quarantine."""
    parsed = _deduplicated(stream)

    def accepted(b):
        return _scored(b.where(F.col("_field").isNull()).select(*PARSED_COLUMNS), bundle, threshold).select(
            *SCORED_COLUMNS
        )

    writer = _sink({"scored": (output, accepted), "rejected": (quarantine, _rejects)})
    return _run(parsed, checkpoint, writer, once)


def _rejects(b: DataFrame) -> DataFrame:
    return rejected_requests(b)


def stream_upload_validation(stream: DataFrame, quarantine: str, checkpoint: str, once: bool = True):
    """Append each distinct rejected request, with its first failing field, to quarantine."""
    writer = _sink({"rejected": (quarantine, _rejects)})
    return _run(_deduplicated(stream), checkpoint, writer, once)


def stream_high_risk_alerts(
    stream: DataFrame, bundle: Bundle, alerts: str, checkpoint: str,
    threshold: float = DECISION_THRESHOLD, once: bool = True,
):
    """One alert per distinct accepted request scored at or above the threshold."""

    def flagged(b):
        s = _scored(b.where(F.col("_field").isNull()).select(*PARSED_COLUMNS), bundle, threshold)
        return s.where(F.col("fraud_probability") >= F.lit(float(threshold))).select(*ALERT_COLUMNS)

    return _run(_deduplicated(stream), checkpoint, _sink({"alerts": (alerts, flagged)}), once)


def maintain_latest_scores(
    stream: DataFrame, bundle: Bundle, table: str, checkpoint: str,
    threshold: float = DECISION_THRESHOLD, once: bool = True,
):
    """Keep the newest scored request per returned item in a keyed table.

    Each micro-batch is merged into it by (received_at, request_id), so an older
    request arriving late never replaces a newer one, and repeated deliveries
    change nothing.  :func:`latest_scores` reads the table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(F.col("_field").isNull()).select(*PARSED_COLUMNS)
        scored = _scored(accepted, bundle, threshold).select(*SCORED_COLUMNS)
        merge_batch(scored, batch_id, table, KEY, F.struct("received_at", "request_id"))

    return _run(parse_requests(stream), checkpoint, merge, once)


def latest_scores(spark: SparkSession, table: str, schema) -> DataFrame:
    """Current rows of a table kept by :func:`maintain_latest_scores`."""
    return read_current(spark, table, schema)
