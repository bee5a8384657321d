"""Outputs keep their place, real columns are checked, and streams read files and folders alike."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from returnrisk.plans import queries as q
from returnrisk.sources import storage
from returnrisk.sources.tables import read_table


@pytest.fixture
def output_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set(storage.OUTPUT_SETTING, folder)
    yield folder
    spark.conf.unset(storage.OUTPUT_SETTING)


def _copy(spark, data_root, change, parts=1):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    requests = spark.read.parquet(os.path.join(data_root, "sf0.001", "score_requests.parquet"))
    change(requests).repartition(parts).write.parquet(os.path.join(folder, "score_requests.parquet"))
    return folder


def test_stream_reads_a_file_and_a_folder_alike_and_resumes(spark, data_root, output_dir):
    single = os.path.join(data_root, "sf0.001")
    folder = _copy(spark, data_root, lambda d: d, parts=3)
    rows = [sorted(map(str, q.stream_upload_validation(spark, d).collect())) for d in (single, folder, folder)]
    assert rows[0]
    assert rows[0] == rows[1] == rows[2]


def test_empty_stream_gives_an_empty_table(spark, data_root, output_dir):
    folder = _copy(spark, data_root, lambda d: d.limit(0))
    assert q.stream_upload_validation(spark, folder).count() == 0


def test_missing_feature_is_named(spark, data_root, output_dir):
    folder = _copy(spark, data_root, lambda d: d.drop("return_rate", "return_fraud"))
    assert tuple(q.required_column_check(spark, folder).first()) == (["return_rate"], False)
    with pytest.raises(ValueError, match="return_rate"):
        q._score_upload_rows(spark, folder, None)


def test_csv_columns_are_matched_by_name(spark, data_root):
    source = read_table(spark, os.path.join(data_root, "sf0.001"), "customers")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source.select(*reversed(source.columns)).write.option("header", "true").csv(f"{folder}/customers.csv")
    read = read_table(spark, folder, "customers", "csv")
    assert read.exceptAll(source).count() == source.exceptAll(read).count() == 0


def test_rejected_upload_rows_are_written(spark, data_root, output_dir):
    accepted = q.read_score_upload(spark, os.path.join(data_root, "sf0.001"))
    rejected = spark.read.parquet(f"{output_dir}/returnrisk/rejected_uploads/*")
    assert accepted.count() and rejected.where(F.col("reason").isNull()).count() == 0 < rejected.count()


def test_a_saved_model_is_used_again(spark, data_root, output_dir, monkeypatch):
    trained = []

    def train(session, data_dir, path):
        trained.append(path)
        q.save_bundle(session, path, q.Bundle(q.tr.Pipeline(stages=[]).fit(session.range(1)), [], {}, 0.0))

    monkeypatch.setattr(q, "train_and_save", train)
    for _ in range(2):
        assert q.trained_bundle(spark, os.path.join(data_root, "sf0.001")).cutoff == 0.0
    assert len(trained) == 1 and trained[0].startswith(output_dir)
