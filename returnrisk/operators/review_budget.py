"""The lowest decision threshold whose flagged returns a review team can handle every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.constants import KEY
from returnrisk.operators.evaluation import _threshold_index, scored_rows, threshold_sweep

STEPS = 100


def flagged_by_step(scored: DataFrame, steps: int = STEPS) -> DataFrame:
    """Per threshold step: the most returns flagged on any one day, and those flagged without a day.

    ``scored`` has one row per return with ``score`` and ``day``.  A return is counted
    once, at the highest step it passes, so at most ``steps + 1`` counts per day are added up.
    """
    at = scored.select("day", _threshold_index(F.col("score"), steps).alias("step")).where("step >= 0")
    counts = at.groupBy("day", "step").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("day").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    dated = counts.where("day is not null").withColumn("n", F.sum("n").over(higher)).groupBy("step").agg(F.max("n").alias("most"))
    undated = counts.where("day is null").select("step", F.col("n").alias("undated"))
    grid = scored.sparkSession.range(steps + 1).select(F.col("id").cast("int").alias("step"))
    # One row per step.  A day's total at a step is that of its next higher step with returns.
    upward = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(dated, "step", "left").join(undated, "step", "left").select(
        "step",
        F.coalesce(F.max("most").over(upward), F.lit(0)).alias("max_flagged"),
        F.coalesce(F.sum("undated").over(upward), F.lit(0)).alias("undated_flagged"),
    )


def threshold_for_budget(model_data: DataFrame, returns: DataFrame, budget: int) -> DataFrame:
    """The lowest step at which no day has more than ``budget`` flagged returns, with its quality.

    ``returns`` gives each item's ``return_time``.  Repeated rows are one return;
    returns without a time use up no budget.  If no step fits, all columns but ``budget`` are NULL.
    """
    once = model_data.where("model_pred is not null").groupBy(*KEY).agg(F.max("model_pred").alias("score"))
    days = returns.groupBy(*KEY).agg(F.max("return_time").cast("date").alias("day"))
    flagged = flagged_by_step(once.join(days, list(KEY), "left"))
    fits = flagged.where(F.col("max_flagged") <= budget).orderBy("step").limit(1)
    chosen = fits.join(threshold_sweep(scored_rows(model_data)), "step")
    budgets = model_data.sparkSession.range(1).select(F.lit(budget).cast("bigint").alias("budget"))
    return budgets.join(chosen, F.lit(True), "left").select(
        "budget", "step", "threshold", "max_flagged", "undated_flagged", "precision", "recall", "f1"
    )
