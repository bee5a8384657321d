"""A saved bundle scores exactly like the model it was saved from."""

import os
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from returnrisk.constants import MODEL_INPUTS
from returnrisk.operators import scoring, training
from returnrisk.plans import queries as q
from returnrisk.sources.bundle import Bundle, load_bundle, save_bundle, scoring_model
from returnrisk.sources.tables import MissingSourceError


def test_reloaded_bundle_gives_identical_probabilities(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    prepared, medians, cutoff = q.prepared_table(spark, data_dir)
    # A small forest keeps this serialisation test quick.
    fitted = training.fit_forest(prepared.where(F.col("split") == "train"), trees=10)
    bundle = Bundle(scoring_model(fitted, medians), list(MODEL_INPUTS), medians, cutoff)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bundle"
    save_bundle(spark, path, bundle)
    save_bundle(spark, path, bundle)  # overwriting an earlier bundle is allowed
    again = load_bundle(spark, path)
    assert again.medians == medians and again.cutoff == cutoff and again.features == list(MODEL_INPUTS)
    features = q.features_of(spark, data_dir)
    before = {tuple(r[:3]): r[-1] for r in scoring.score(features, bundle).collect()}
    after = {tuple(r[:3]): r[-1] for r in scoring.score(features, again).collect()}
    assert before == after
    assert all(0.0 <= p <= 1.0 for p in after.values())
    imp = training.feature_importance(again.model)
    assert abs(sum(i for _, _, i in imp) - 1.0) < 1e-9 and len(imp) == 13


def test_only_a_missing_bundle_counts_as_missing(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bundle"
    with pytest.raises(MissingSourceError):
        load_bundle(spark, path)
    small = Bundle(Pipeline(stages=[]).fit(spark.range(1)), ["a"], {"a": 1.0}, 2.0)
    save_bundle(spark, path, small)
    # A model that was written when the job stopped, before its metadata, changes nothing.
    small.model.write().save(f"{path}/model-unfinished")
    assert load_bundle(spark, path).features == ["a"]
    spark.createDataFrame([("{ damaged",)], "value string").write.mode("overwrite").text(f"{path}/meta")
    with pytest.raises(ValueError):
        load_bundle(spark, path)


def test_loading_a_bundle_does_not_build_its_trees(spark, monkeypatch):
    one = spark.createDataFrame([(0, 0.0), (1, 1.0)] * 9, "label int, x double").select(
        "label", "x", *[F.lit(k).alias(k) for k in ("retailer_id", "transaction_id", "item_id")]
    )
    fitted = training.fit_forest(one, ["x"], trees=2)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bundle"
    save_bundle(spark, path, Bundle(fitted, ["x"], {"x": 1.0}, 2.0))
    monkeypatch.setattr(PipelineModel, "load", lambda path: pytest.fail("the model was loaded"))
    assert load_bundle(spark, path).importances == fitted.stages[-1].featureImportances.toArray().tolist()
