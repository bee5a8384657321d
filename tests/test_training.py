"""Trained models do not depend on how their rows were stored."""

import pytest
from pyspark.sql import functions as F

from returnrisk.operators import training
from returnrisk.operators.training import bounded_rows, train_boosted, train_forest


def test_a_seed_gives_the_same_scores_for_any_partitioning(spark):
    noise = [(F.xxhash64("id", F.lit(k)) % 1000 / 1000).alias(f"x{k}") for k in range(3)]
    rows = spark.range(400).select(
        F.lit("R1").alias("retailer_id"), F.col("id").alias("transaction_id"), F.lit(7).cast("long").alias("item_id"),
        F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"), *noise,
    )
    rows = rows.withColumn("label", (F.col("x0") + F.col("x1") / 2 > 0.2).cast("int")).cache()
    columns = ["x0", "x1", "x2"]
    for train, size in ((train_forest, {"trees": 5, "depth": 4}), (train_boosted, {"rounds": 2, "depth": 2})):
        one, other = (
            {r.transaction_id: r.probability for r in train(rows.repartition(n), columns, **size).collect()} for n in (1, 7)
        )
        assert len(one) == 80 and one == other


def test_rare_labels_are_the_last_to_leave_a_bounded_table(spark):
    rows = spark.range(20_000).select(
        F.lit("R1").alias("retailer_id"), F.col("id").alias("transaction_id"), F.lit(7).cast("long").alias("item_id"),
        (F.col("id") % 100 == 0).cast("int").alias("label"),
    )
    kept = lambda most: dict(bounded_rows(rows, most).groupBy("label").count().collect())
    assert kept(20_000) == {0: 19_800, 1: 200}
    some = kept(4_000)
    assert some[1] == 200 and abs(some[0] - 3_800) < 200
    few = kept(200)
    assert abs(few[1] - 100) < 40 and abs(few[0] - 100) < 40
    chosen = bounded_rows(rows, 500)
    assert chosen.exceptAll(bounded_rows(rows.repartition(9), 500)).count() == 0


def test_a_large_forest_is_grown_in_groups_and_every_tree_has_one_vote(spark, monkeypatch):
    rows = spark.range(600).select(
        F.lit("R1").alias("retailer_id"), F.col("id").alias("transaction_id"), F.lit(7).cast("long").alias("item_id"),
        F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"), (F.xxhash64("id") % 1000 / 1000).alias("x0"),
    )
    rows = rows.withColumn("label", (F.col("x0") + F.xxhash64("transaction_id", F.lit(1)) % 1000 / 2000 > 0.6).cast("int")).cache()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    rare = min(r["count"] for r in train.groupBy("label").count().collect())
    # Room for two trees, while seven are wanted.
    monkeypatch.setattr(training, "NODES_AT_ONCE", 2 * training.NODES_PER_RARE_ROW * rare)
    grown, fit = [], training.fit_forest

    def remember(*args, **options):
        grown.append((options["trees"], fit(*args, **options)))
        return grown[-1][1]

    monkeypatch.setattr(training, "fit_forest", remember)
    found = {r.transaction_id: r.probability for r in train_forest(rows, ["x0"], trees=7, depth=5).collect()}
    assert [trees for trees, _ in grown] == [2, 2, 2, 1] == [len(m.stages[-1].trees) for _, m in grown]
    parts = [{r.transaction_id: r.probability * trees for r in training._scored(m, test).collect()} for trees, m in grown]
    assert found == pytest.approx({k: sum(p[k] for p in parts) / 7 for k in parts[0]}) and len(found) == 120
