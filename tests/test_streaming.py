"""Streaming jobs write each request once, across restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from returnrisk.streaming.requests import read_output, request_stream, stream_upload_validation


def test_quarantine_survives_restart(spark, data_root):
    source = os.path.join(data_root, "sf0.001", "score_requests.parquet")
    requests = spark.read.parquet(source)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(work, "inbox")
    # Deliver the table in three files, the last repeating some requests.
    parts = requests.randomSplit([0.5, 0.5], seed=3)
    parts[0].coalesce(1).write.parquet(os.path.join(inbox, "score_requests_1"))
    out, ck = os.path.join(work, "q"), os.path.join(work, "ck")
    stream_upload_validation(request_stream(spark, inbox + "/*", "*.parquet"), out, ck)
    first = read_output(spark, out, ["request_id"])
    n_first = 0 if first is None else first.count()
    parts[1].coalesce(1).write.parquet(os.path.join(inbox, "score_requests_2"))
    parts[0].limit(100).coalesce(1).write.parquet(os.path.join(inbox, "score_requests_3"))
    stream_upload_validation(request_stream(spark, inbox + "/*", "*.parquet"), out, ck)
    got = read_output(spark, out, ["request_id", "field", "reason"])
    ids = [r.request_id for r in got.collect()]
    assert len(ids) == len(set(ids)) >= n_first
    from returnrisk.sources.upload import read_score_upload

    _, rejected = read_score_upload(requests)
    assert sorted(ids) == sorted(r.request_id for r in rejected.select("request_id").collect())
    assert got.where(F.col("reason").isNull()).count() == 0
