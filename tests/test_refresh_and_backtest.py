"""The refreshed feature table equals a rebuilt one, and no later year reaches a backtest."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from returnrisk.constants import KEY
from returnrisk.operators import backtest, review_budget
from returnrisk.plans import queries as q
from returnrisk.sources import storage


@pytest.fixture
def folder(spark, data_root):
    spark.conf.set(storage.OUTPUT_SETTING, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield os.path.join(data_root, "odd")
    spark.conf.unset(storage.OUTPUT_SETTING)


def test_later_years_do_not_change_earlier_results(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    dated = backtest.dated_features(q.features_of(spark, folder), q.return_rows(spark, folder)).checkpoint()
    size = {"trees": 5, "depth": 5}
    whole = {r.year: r for r in backtest.walk_forward_backtest(dated, **size).collect()}
    counts = dict(dated.groupBy("year").count().collect())
    assert sorted(whole) == sorted(counts)[1:]
    assert all(r.train_rows == sum(n for y, n in counts.items() if y < r.year) for r in whole.values())
    assert all(r.forest_roc_auc is not None and r.incumbent_roc_auc > 0.5 for r in whole.values())
    last = max(whole)
    # The last year gets other amounts and labels; a year without incumbent scores has no metrics.
    changed = dated.withColumns({
        "amount": F.when(F.col("year") == last, F.lit(1e6)).otherwise(F.col("amount")),
        "return_fraud": F.when(F.col("year") == last, 1 - F.col("return_fraud")).otherwise(F.col("return_fraud")),
        "model_pred": F.when(F.col("year") != last - 1, F.col("model_pred")),
    })
    again = {r.year: r for r in backtest.walk_forward_backtest(changed, **size).collect()}
    assert all(again[y] == whole[y] for y in whole if y < last - 1) and again[last] != whole[last]
    assert again[last - 1][1:4] == (whole[last - 1].train_rows, 0, 0) and set(again[last - 1][4:]) == {None}


def test_a_larger_budget_never_raises_the_threshold(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows, returns = q._t(spark, folder, "model_data"), q.return_rows(spark, folder)
    chosen = [review_budget.threshold_for_budget(rows, returns, b).first() for b in (0, 1, 3, 10, 10**6)]
    steps = [101 if r.step is None else r.step for r in chosen]
    assert steps == sorted(steps, reverse=True) and steps[-1] == 0 and [r.budget for r in chosen] == [0, 1, 3, 10, 10**6]
    assert all(r.max_flagged <= r.budget for r in chosen if r.step is not None)
    full = rows.limit(3).withColumn("model_pred", F.lit(1.0))
    none = review_budget.threshold_for_budget(full, full.select(*KEY, F.lit("2020-01-01").cast("timestamp_ntz").alias("return_time")), 2).first()
    assert tuple(none) == (2, *[None] * 7)
