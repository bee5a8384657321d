"""Streams follow their files, and the keyed table keeps the newest row however batches fall."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from returnrisk.plans import queries as q
from returnrisk.sources import storage

SCHEMA = "k long, at long, value string"


@pytest.fixture
def output_dir(spark):
    spark.conf.set(storage.OUTPUT_SETTING, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield
    spark.conf.unset(storage.OUTPUT_SETTING)


def test_a_replaced_table_leaves_no_old_rows(spark, data_root, output_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"
    requests = spark.read.parquet(os.path.join(data_root, "sf0.001", "score_requests.parquet")).checkpoint()
    rejected = {r.request_id for r in q.read_score_upload(spark, os.path.join(data_root, "sf0.001")).select("request_id").collect()}
    parts = [requests.where(F.col("request_id") % 2 == k) for k in (0, 1)]
    expected = [{r.request_id for r in p.select("request_id").collect()} - rejected for p in parts]
    path = f"{folder}/score_requests.parquet"
    ids = lambda: sorted(r.request_id for r in q.stream_upload_validation(spark, folder).collect())

    parts[0].write.parquet(path)
    assert ids() == ids() == sorted(expected[0])
    parts[1].write.mode("append").parquet(path)
    assert ids() == sorted(expected[0] | expected[1])
    parts[1].write.mode("overwrite").parquet(path)
    assert ids() == ids() == sorted(expected[1])
