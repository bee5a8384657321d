"""Order statistics and ranks computed without a single-task sort."""

import random

from pyspark.sql import functions as F

from returnrisk.operators.order_stats import kth_smallest
from returnrisk.operators.preparation import stratified_folds, stratified_split
from returnrisk.operators.ranking import hashed_rank, running_totals, sorted_positions


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(7)
    # Long-tailed values with heavy ties, made up for the test.
    values = [round(rng.paretovariate(1.5), 2) for _ in range(3000)] + [5.0] * 800 + [None] * 50
    df = spark.createDataFrame([("x", v) for v in values], "target string, value double")
    clean = sorted(v for v in values if v is not None)
    ranks = [1, 2, 500, 1500, 2000, 3799, len(clean)]
    other = df.selectExpr("'y' as target", "-value as value")
    got = kth_smallest(df.unionByName(other), {"x": ranks, "y": [1, 2]})
    for k in ranks:
        assert got[("x", k)] == clean[k - 1]
    assert (got[("y", 1)], got[("y", 2)]) == (-clean[-1], -clean[-2])


def test_running_totals_match_cumulative_sum(spark):
    rows = [(float(i % 97) / 7.0, i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "s double, v long").groupBy("s").agg(F.sum("v").alias("v"))
    got = {r.s: r.cum_v for r in running_totals(df, "s", ["v"]).collect()}
    acc, exp = 0, {}
    for s, v in sorted((r.s, r.v) for r in df.collect()):
        acc += v
        exp[s] = acc
    assert got == exp


def test_hashed_rank_is_a_permutation(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 2).alias("g"), F.xxhash64("id").alias("h"))
    ranked = hashed_rank(df, ["g"], "h", ["id"]).collect()
    for g in (0, 1):
        ranks = sorted(r["rank"] for r in ranked if r.g == g)
        assert ranks == list(range(1, 2501))


def test_sorted_positions_follow_the_order(spark):
    df = spark.range(3000).select((F.col("id") * 7919 % 3001).alias("v"), F.col("id"))
    got = [(r.position, r.v) for r in sorted_positions(df, [F.desc("v"), "id"]).collect()]
    got.sort()
    assert [p for p, _ in got] == list(range(1, 3001))
    assert [v for _, v in got] == sorted((v for _, v in got), reverse=True)


def _inputs(spark, n0=997, n1=23, copies=3):
    rows = [("R1", i, 7, 0) for i in range(n0)] + [("R2", i, 8, 1) for i in range(n1)]
    rows += [("R1", 0, 7, 0)] * copies  # exact repeats
    return spark.createDataFrame(rows, "retailer_id string, transaction_id bigint, item_id bigint, label int")


def test_split_takes_ceiling_fifth_per_class(spark):
    inputs = _inputs(spark)
    s = stratified_split(inputs)
    counts = {(r.label, r.split): r["count"] for r in s.groupBy("label", "split").count().collect()}
    assert counts[(0, "test")] == (1000 + 4) // 5 and counts[(1, "test")] == (23 + 4) // 5
    again = sorted(tuple(r) for r in stratified_split(inputs.repartition(5)).collect())
    assert again == sorted(tuple(r) for r in s.collect())


def test_folds_are_balanced(spark):
    f = stratified_folds(_inputs(spark))
    for label in (0, 1):
        sizes = [r["count"] for r in f.where(F.col("label") == label).groupBy("fold").count().collect()]
        assert max(sizes) - min(sizes) <= 1 and len(sizes) == 5
