"""Jobs that score with a saved model agree with each other and with plain recomputation."""

import functools
import glob
import math
import os
import tempfile
from collections import Counter

import pytest

from returnrisk.constants import FEATURES, KEY
from returnrisk.operators import training
from returnrisk.plans import monitoring
from returnrisk.plans import queries as q
from returnrisk.sources import storage


@pytest.fixture(scope="module")
def folder(spark, data_root):
    """The smallest tables, with a place for output and a small forest that keeps the tests quick."""
    whole = training.fit_forest
    training.fit_forest = functools.partial(whole, trees=8, depth=6)
    spark.conf.set(storage.OUTPUT_SETTING, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    path = os.path.join(data_root, "sf0.001")
    q.train_and_save(spark, path)
    yield path
    spark.conf.unset(storage.OUTPUT_SETTING)
    training.fit_forest = whole


@pytest.fixture(scope="module")
def returns(spark, folder):
    return q.score_returns(spark, folder).checkpoint()


def _rows(df, *columns):
    return Counter(map(str, df.select(*columns or df.columns).collect()))


def _export(spark, folder, kind):
    (path,) = glob.glob(f"{storage.output_root(spark)}/returnrisk/exports/{q._digest(folder)}/{kind}/*threshold_0.5.csv")
    return spark.read.csv(path, header=True)


def test_probabilities_and_importances_are_shares(spark, folder, returns):
    assert returns.count() == q._t(spark, folder, "model_data").count()
    assert returns.where("fraud_probability is null or fraud_probability not between 0 and 1").count() == 0
    importances = q.feature_importance(spark, folder).collect()
    assert sum(r.importance for r in importances) == pytest.approx(1) and [r["rank"] for r in importances] == list(range(1, 14))


def test_ledger_returns_are_scored_by_their_features(spark, folder):
    scored = monitoring.score_ledger_returns(spark, folder).checkpoint()
    assert _rows(scored, *KEY, "return_time") == _rows(q.return_rows(spark, folder), *KEY, "return_time")
    assert _rows(scored, *KEY, "num_true_ret") == _rows(q.num_true_ret(spark, folder))
    again = q.sc.score(scored.select(*KEY, *FEATURES), q.trained_bundle(spark, folder))
    assert _rows(scored, *KEY, "fraud_probability") == _rows(again, *KEY, "fraud_probability")
    cutoff = q.high_value_threshold(spark, folder).first().cutoff
    assert scored.where(f"high_value_return_flag != int(coalesce(amount >= {cutoff}, false))").count() == 0
