"""Walk-forward test of the forest: each year is judged by a model of the years before it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import KEY, MODEL_INPUTS
from returnrisk.operators.evaluation import metrics_by_group
from returnrisk.operators.features import high_value_flag, high_value_threshold
from returnrisk.operators.preparation import fit_medians, impute, model_inputs
from returnrisk.operators.training import forest_scores

METRICS = ("precision", "recall", "f1", "roc_auc")


def dated_features(features: DataFrame, returns: DataFrame) -> DataFrame:
    """Feature rows with the calendar ``year`` of their return; rows without a date are left out."""
    years = returns.groupBy(*KEY).agg(F.year(F.max("return_time")).alias("year")).where("year is not null")
    return features.join(years, list(KEY))


def scores_of_year(dated: DataFrame, year: int, **forest_options) -> DataFrame | None:
    """The year's rows that have an incumbent score, scored by a forest of all earlier years.

    Medians, class weights and the cutoff of high values come from the earlier years alone.
    None when these lack a label value or every value of a feature.
    """
    past, now = dated.where(F.col("year") < year), dated.where((F.col("year") == year) & F.col("model_pred").isNotNull())
    _, cutoff = high_value_threshold(past)
    inputs = lambda rows: model_inputs(rows.withColumn("high_value_return_flag", high_value_flag(F.col("amount"), cutoff)))
    train = inputs(past).checkpoint()
    present = train.agg(F.count_distinct("label").alias("label"), *[F.count(c).alias(c) for c in MODEL_INPUTS]).first()
    if present["label"] < 2 or not all(present[c] for c in MODEL_INPUTS):
        return None
    medians = fit_medians(train)
    scored = forest_scores(impute(train, medians), impute(inputs(now), medians), **forest_options)
    return scored.select("label", F.col("probability").alias("score"))


def walk_forward_backtest(dated: DataFrame, parallelism: int = 2, **forest_options) -> DataFrame:
    """One row per year but the first: sizes, and the quality of the incumbent and the forest on the same rows.

    ``dated`` comes from :func:`dated_features` and should be stored, as every year reads it.
    Years are independent jobs and run ``parallelism`` at a time.
    """
    counts = dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("model_pred").alias("test_rows"),
        F.sum((F.col("model_pred").isNotNull() & (F.col("return_fraud") == 1)).cast("bigint")).alias("test_frauds"),
    )
    by_year = sorted(counts.collect(), key=lambda r: r.year)

    def scored(row) -> DataFrame | None:
        rows = scores_of_year(dated, row.year, **forest_options) if row.test_rows else None
        return rows and rows.select(F.lit(row.year).alias("year"), F.lit("forest").alias("model"), "label", "score").checkpoint()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        forests = [rows for rows in pool.map(scored, by_year[1:]) if rows]
    both = dated.where("model_pred is not null").select(
        "year", F.lit("incumbent").alias("model"), F.col("return_fraud").alias("label"), F.col("model_pred").alias("score")
    )
    for rows in forests:
        both = both.unionByName(rows)
    quality = {(r.year, r.model): r for r in metrics_by_group(both, ["year", "model"]).collect()}
    table, before = [], 0
    for row in by_year:
        found = [quality.get((row.year, model)) for model in ("incumbent", "forest")]
        table.append((row.year, before, row.test_rows, row.test_frauds or 0, *(r and r[m] for r in found for m in METRICS)))
        before += row.rows
    names = ", ".join(f"{model}_{m} double" for model in ("incumbent", "forest") for m in METRICS)
    return dated.sparkSession.createDataFrame(table[1:], f"year int, train_rows bigint, test_rows bigint, test_frauds bigint, {names}")
