"""Preparation jobs against plain computation with numpy."""

import os
import tempfile

import numpy as np
import pytest

from returnrisk.constants import FEATURES, KEY, MODEL_INPUTS
from returnrisk.operators import preparation
from returnrisk.plans import queries as q
from returnrisk.sources import storage


@pytest.fixture(scope="module")
def folder(spark, data_root):
    spark.conf.set(storage.OUTPUT_SETTING, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield os.path.join(data_root, "sf0.001")
    spark.conf.unset(storage.OUTPUT_SETTING)


@pytest.fixture(scope="module")
def inputs(spark, folder):
    return q.model_inputs(spark, folder).checkpoint()


@pytest.fixture(scope="module")
def columns(inputs):
    rows = inputs.collect()
    return {c: np.array([np.nan if r[c] is None else float(r[c]) for r in rows]) for c in MODEL_INPUTS}


def test_model_inputs_hold_the_features_and_the_flag(spark, folder, inputs, columns):
    assert inputs.columns == [*KEY, "label", *MODEL_INPUTS]
    assert (columns["is_first_return"] == np.isnan(columns["days_since_last_return"])).all()
    loaded = q.load_training_columns(spark, folder)
    assert loaded.columns == ["return_fraud", *FEATURES] and loaded.count() == inputs.count()
    long = q.feature_values(spark, folder)
    assert long.count() == 12 * inputs.count()
    assert {(r.feature, r.position) for r in long.select("feature", "position").distinct().collect()} == {(c, k + 1) for k, c in enumerate(FEATURES)}


def test_medians_equal_numpy_and_sketches_stay_near(spark, folder, columns):
    exact = {r.feature: r["median"] for r in q.fit_medians(spark, folder).collect()}
    assert exact == pytest.approx({c: float(np.nanmedian(v)) for c, v in columns.items()})
    for r in q.approx_feature_medians(spark, folder).collect():
        known = np.sort(columns[r.feature][~np.isnan(columns[r.feature])])
        low, high = np.searchsorted(known, r["median"], "left"), np.searchsorted(known, r["median"], "right")
        assert low <= len(known) / 2 + 1 and high >= len(known) / 2 - 1
    n, cutoff = q.approx_high_value_threshold(spark, folder).first()
    assert (n, cutoff) == pytest.approx(tuple(q.high_value_threshold(spark, folder).first()))


def test_filling_changes_gaps_only(spark, folder, columns):
    filled = q.impute_features(spark, folder).collect()
    for c, values in columns.items():
        expected = np.where(np.isnan(values), np.nanmedian(values), values)
        assert sorted(r[c] for r in filled) == pytest.approx(sorted(expected.tolist()))


def test_standardised_training_rows_have_mean_zero_and_spread_one(spark, folder):
    rows = q.standardize_features(spark, folder).where("split = 'train'").collect()
    for c in MODEL_INPUTS:
        values = np.array([r[c] for r in rows])
        assert abs(values.mean()) < 1e-9 and (abs(values.std() - 1) < 1e-9 or not values.any())


def test_weights_balance_the_labels(spark, folder):
    rows = q.balanced_weights(spark, folder).collect()
    totals = [r.train_rows * r.weight for r in rows]
    assert totals == pytest.approx([sum(r.train_rows for r in rows) / 2] * 2)
    positive = q.positive_class_weight(spark, folder).first()
    counts = {r.label: r.train_rows for r in rows}
    assert tuple(positive) == (counts[0], counts[1], counts[0] / counts[1])


def test_a_feature_without_values_is_named(spark, inputs):
    with pytest.raises(ValueError, match="amt_ret"):
        preparation.fit_medians(inputs.drop("amt_ret").selectExpr("*", "cast(null as double) as amt_ret"))
