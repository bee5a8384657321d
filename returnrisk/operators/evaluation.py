"""Quality of fraud decisions and scores against labels.

Every function takes a table of labels and scores (or decisions) with
optional grouping columns (model, retailer, fold) and returns aggregates;
none sorts the whole table in one task.  Conventions: precision, recall and
F1 refer to the fraud class and are 0 on a zero denominator; ROC AUC counts
tied scores as one half and is NULL when a class is absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.constants import (
    COST_PER_FALSE_ALARM,
    DECISION_THRESHOLD,
    GAIN_PER_CATCH,
    MODEL_ORDER,
)
from returnrisk.functions.columns import count_where, ratio_or_null, ratio_or_zero
from returnrisk.operators.ranking import running_totals


def decide(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """1 when ``score >= threshold`` (equal counts as fraud), 0 below, NULL for NULL."""
    return F.when(score >= F.lit(float(threshold)), 1).when(score.isNotNull(), 0)


def baseline_predictions(model_data: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """The incumbent score as decisions at a fixed cut; the score travels on the row."""
    score = F.col("model_pred")
    return model_data.select(
        "retailer_id",
        "transaction_id",
        "item_id",
        F.col("return_fraud").alias("label"),
        score.alias("score"),
        decide(score, threshold).alias("prediction"),
    )


def scored_rows(model_data: DataFrame) -> DataFrame:
    """model_data rows with a score: (retailer_id, label, score)."""
    return model_data.where(F.col("model_pred").isNotNull()).select(
        "retailer_id", F.col("return_fraud").alias("label"), F.col("model_pred").alias("score")
    )


def confusion_counts(
    df: DataFrame, label: str = "label", prediction: str = "prediction", group_cols: Sequence[str] = ()
) -> DataFrame:
    """tp, fp, fn, tn per group; a single row (zeros) for empty ungrouped input."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    n, q = F.col(label) == 0, F.col(prediction) == 0
    aggs = [
        count_where(y & p).alias("tp"),
        count_where(n & p).alias("fp"),
        count_where(y & q).alias("fn"),
        count_where(n & q).alias("tn"),
    ]
    return df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)


def metric_columns() -> list[Column]:
    """accuracy, precision, recall, f1 from tp/fp/fn/tn columns."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return [
        ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def classification_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", group_cols: Sequence[str] = ()
) -> DataFrame:
    counts = confusion_counts(df, label, prediction, group_cols)
    return counts.select(*group_cols, *metric_columns())


def _score_counts(df: DataFrame, label: str, score: str, group_cols: Sequence[str]) -> DataFrame:
    """Positives and negatives per distinct score (map-side combined)."""
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*group_cols, F.col(score).cast("double").alias("score"))
        .agg(
            count_where(F.col(label) == 1).alias("pos"),
            count_where(F.col(label) == 0).alias("neg"),
        )
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: ``sum(pos * (neg_below + neg / 2)) / (P * N)``.

    Columns: group columns, roc_auc, positives, negatives.  Grouped input
    yields one row per group with at least one scored row.
    """
    group_cols = list(group_cols)
    per_score = running_totals(_score_counts(df, label, score, group_cols), "score", ["neg"], group_cols)
    parts = per_score.select(
        *group_cols,
        "pos",
        "neg",
        (F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("_u"),
    )
    aggs = [
        F.coalesce(F.sum("_u"), F.lit(0.0)).alias("_u"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
    ]
    total = parts.groupBy(*group_cols).agg(*aggs) if group_cols else parts.agg(*aggs)
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return total.select(*group_cols, auc.alias("roc_auc"), "positives", "negatives")


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One ROC point per distinct score, plus the origin at +Infinity."""
    per_score = running_totals(_score_counts(df, label, score, []), "score", ["pos", "neg"])
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    pos_total, neg_total = totals["P"] or 0, totals["N"] or 0

    def at_or_above(c: str, total: int) -> Column:
        return ratio_or_null(F.lit(total) - F.col(f"cum_{c}") + F.col(c), F.lit(total))

    curve = per_score.select(
        F.col("score").alias("threshold"),
        at_or_above("neg", neg_total).alias("fpr"),
        at_or_above("pos", pos_total).alias("tpr"),
    )
    spark = df.sparkSession
    origin = spark.createDataFrame(
        [(float("inf"), 0.0 if neg_total else None, 0.0 if pos_total else None)],
        "threshold double, fpr double, tpr double",
    )
    return origin.unionByName(curve)


def _threshold_index(score: Column, steps: int) -> Column:
    """Largest step i in [-1, steps] with ``score >= i * (1/steps)`` in doubles."""
    unit = 1.0 / steps
    i0 = F.least(F.greatest(F.floor(score * steps), F.lit(-1)), F.lit(steps)).cast("int")
    up = (i0 + 1 <= steps) & (score >= (i0 + 1) * unit)
    down = (i0 >= 0) & (score < i0 * unit)
    return F.when(up, i0 + 1).when(down, i0 - 1).otherwise(i0)


def sweep_counts(df: DataFrame, label: str = "label", score: str = "score", steps: int = 100) -> DataFrame:
    """tp, fp, fn, tn at thresholds ``i * 0.01`` for i = 0..steps (decision: score >= t).

    Each row is counted once, in the bucket of the highest threshold it
    passes; suffix sums over the ``steps + 2`` buckets give every threshold.
    """
    spark = df.sparkSession
    unit = 0.01 if steps == 100 else 1.0 / steps
    scored = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per = scored.groupBy(_threshold_index(F.col(score), steps).alias("step")).agg(
        count_where(F.col(label) == 1).alias("pos"), count_where(F.col(label) == 0).alias("neg")
    )
    grid = spark.range(-1, steps + 1).select(F.col("id").cast("int").alias("step"))
    # Bounded: steps + 2 grid rows, each gathering the buckets at or above it;
    # the row of step -1 gathers every scored row.
    from_top = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = grid.join(per, "step", "left").select(
        "step",
        F.sum(F.coalesce("pos", F.lit(0))).over(from_top).alias("tp"),
        F.sum(F.coalesce("neg", F.lit(0))).over(from_top).alias("fp"),
        F.sum(F.coalesce("pos", F.lit(0))).over(everything).alias("P"),
        F.sum(F.coalesce("neg", F.lit(0))).over(everything).alias("N"),
    )
    return flagged.where(F.col("step") >= 0).select(
        "step",
        (F.col("step") * F.lit(unit)).alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        (F.col("P") - F.col("tp")).cast("bigint").alias("fn"),
        (F.col("N") - F.col("fp")).cast("bigint").alias("tn"),
    )


def threshold_sweep(df: DataFrame, label: str = "label", score: str = "score", steps: int = 100) -> DataFrame:
    """Precision, recall and F1 at each of ``steps + 1`` thresholds."""
    m = sweep_counts(df, label, score, steps).select("step", "threshold", *metric_columns())
    return m.select("step", "threshold", "precision", "recall", "f1").orderBy("step")


def net_benefit_by_threshold(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    gain: float = GAIN_PER_CATCH,
    cost: float = COST_PER_FALSE_ALARM,
    steps: int = 100,
) -> DataFrame:
    """Dollars saved at each threshold: gain per caught fraud minus cost per false alarm."""
    c = sweep_counts(df, label, score, steps)
    return c.select(
        "step",
        "threshold",
        "tp",
        "fp",
        (F.col("tp") * F.lit(float(gain)) - F.col("fp") * F.lit(float(cost))).alias("net"),
    ).orderBy("step")


def metrics_by_group(df: DataFrame, group_cols: Sequence[str], threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Per group: rows, positives, accuracy/precision/recall/f1 at the threshold, roc_auc."""
    group_cols = list(group_cols)
    decided = df.withColumn("prediction", decide(F.col("score"), threshold))
    counts = confusion_counts(decided, group_cols=group_cols).select(
        *group_cols,
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
        (F.col("tp") + F.col("fn")).alias("positives"),
        *metric_columns(),
    )
    auc = roc_auc(df, group_cols=group_cols).select(*group_cols, "roc_auc")
    return counts.join(auc, group_cols, "left")


def model_metrics(
    df: DataFrame,
    group_cols: Sequence[str] = ("model",),
    label: str = "label",
    prediction: str = "prediction",
    score: str = "score",
) -> DataFrame:
    """accuracy, precision, recall, f1 of decisions and roc_auc of scores per model."""
    group_cols = list(group_cols)
    m = classification_metrics(df, label, prediction, group_cols)
    auc = roc_auc(df, label, score, group_cols).select(*group_cols, "roc_auc")
    return m.join(auc, group_cols, "left")


def best_model(metrics: DataFrame, order: Sequence[str] = MODEL_ORDER) -> DataFrame:
    """The model with the highest f1; ties go to the earlier model in ``order``."""
    rank = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    return metrics.orderBy(F.desc("f1"), rank).limit(1).select("model", "f1")
