"""Rows are scored once, however often their scores are read."""

import pytest
from pyspark.sql import functions as F
from returnrisk.plans import queries as q


@pytest.fixture
def counted(spark):
    """Forty labelled rows whose score is counted each time that it is computed."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(k):
        seen.add(1)
        return k / 40

    rows = spark.range(40).select((F.col("id") % 3 == 0).cast("int").alias("label"), score("id").alias("probability"))
    return rows, seen


def test_upload_metrics_score_each_row_once(spark, counted, monkeypatch):
    rows, seen = counted
    scored = rows.select(F.col("label").alias("return_fraud"), F.lit(1).alias("fraud_prediction"), F.col("probability").alias("fraud_probability"))
    monkeypatch.setattr(q, "trained_bundle", lambda *args: None)
    monkeypatch.setattr(q, "_score_upload_rows", lambda *args: scored)
    assert q.labelled_upload_metrics(spark, "tables").first().labelled == 40
    assert seen.value == 40
