"""Trees grown in tasks follow the data, and large nodes split among tasks give the same trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnrisk.operators import training, tree_growth


@pytest.fixture(scope="module")
def rows(spark):
    noise = [(F.xxhash64("id", F.lit(k)) % 1000 / 1000).alias(f"x{k}") for k in range(3)]
    table = spark.range(3000).select(F.lit("R1").alias("retailer_id"), F.col("id").alias("transaction_id"), F.lit(7).cast("long").alias("item_id"), *noise)
    return table.withColumn("label", (F.col("x0") * F.col("x1") > 0.3).cast("int")).cache()


def _nodes(model):
    return sorted(tuple(r) for r in model.nodes.select("treeID", "nodeData.*").collect())


def test_nodes_split_among_tasks_give_the_same_trees(spark, rows, monkeypatch):
    fit = lambda: training.fit_forest(rows, ["x0", "x1", "x2"], trees=4, depth=9)
    at_once = _nodes(fit())
    monkeypatch.setattr(tree_growth, "ROWS_IN_TASK", 300)
    monkeypatch.setattr(tree_growth, "NODES_TOGETHER", 4)
    assert _nodes(fit()) == at_once and len(at_once) > 100


def test_a_forest_is_grown_without_passes_for_each_level(spark, rows):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("growing", "a deep forest")
    model = training.fit_forest(rows, ["x0", "x1", "x2"], trees=3, depth=30)
    jobs = len(tracker.getJobIdsForGroup("growing"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 25
    right = training._scored(model, rows).where("label = prediction").count()
    assert right > 2800
    # Spark ML reads the same trees, and finds the same importances.
    assert model.stages[-1].getNumTrees == 3
    assert model.importances == pytest.approx(model.stages[-1].featureImportances.toArray().tolist())


def test_cut_points_share_out_what_common_values_leave():
    assert tree_growth.cut_points(np.array([1.0, 2.0, 2.0, 5.0]), 32).tolist() == [1.5, 3.5]
    cuts = tree_growth.cut_points(np.concatenate([np.zeros(900), np.arange(1.0, 101.0)]), 5)
    assert len(cuts) == 4 and cuts[0] == 0.5 and cuts[1] == 25.5
