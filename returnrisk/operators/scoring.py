"""Scoring with a saved bundle, decisions, and views of a scored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import DECISION_THRESHOLD, FEATURE_BOUNDS, FEATURES, KEY
from returnrisk.functions.columns import count_where
from returnrisk.operators.evaluation import decide
from returnrisk.operators.preparation import check_columns
from returnrisk.operators.ranking import sorted_positions
from returnrisk.sources.bundle import Bundle


def score(df: DataFrame, bundle: Bundle) -> DataFrame:
    """Append ``fraud_probability``; original (unfilled) columns are kept.

    A row-wise transform with no shuffle: filling, assembling and tree
    evaluation all run inside each partition.
    """
    check_columns(df.columns, FEATURES)
    return bundle.scored(df)


def apply_threshold(df: DataFrame, threshold: float = DECISION_THRESHOLD, probability: str = "fraud_probability"):
    """Add ``fraud_prediction`` (1 at or above the threshold) and ``decision``."""
    pred = decide(F.col(probability), threshold)
    return df.select(
        "*",
        pred.alias("fraud_prediction"),
        F.when(pred == 1, "fraud").when(pred == 0, "legitimate").alias("decision"),
    )


def prediction_overview(df: DataFrame, threshold: float = DECISION_THRESHOLD, probability: str = "fraud_probability"):
    """total, flagged, flagged_percent (0 when empty) and mean probability."""
    p = F.col(probability)
    agg = df.agg(
        F.count(F.lit(1)).alias("total"),
        count_where(p >= F.lit(float(threshold))).alias("flagged"),
        F.avg(p).alias("mean_probability"),
    )
    pct = F.when(F.col("total") > 0, 100.0 * F.col("flagged") / F.col("total")).otherwise(F.lit(0.0))
    return agg.select("total", "flagged", pct.alias("flagged_percent"), "mean_probability")


def _bin_index(p: Column, bins: int) -> Column:
    """Bin b in 1..bins with (b-1)/bins <= p < b/bins; p = 1 goes to the last bin."""
    i0 = F.floor(p * bins).cast("int")
    up = p >= (i0 + 1) / F.lit(float(bins))
    down = p < i0 / F.lit(float(bins))
    i = F.when(up, i0 + 1).when(down, i0 - 1).otherwise(i0)
    return F.least(i + 1, F.lit(bins))


def score_histogram(df: DataFrame, bins: int = 50, probability: str = "fraud_probability") -> DataFrame:
    """Counts of scores in ``bins`` equal bins on [0, 1]; every bin listed."""
    p = F.col(probability)
    counted = (
        df.where(p.isNotNull() & (p >= 0) & (p <= 1))
        .groupBy(_bin_index(p, bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counted, "bin", "left")
        .select(
            "bin",
            ((F.col("bin") - 1) / F.lit(float(bins))).alias("lo"),
            (F.col("bin") / F.lit(float(bins))).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )


QUEUE_FEATURES = ("return_rate", "num_pur", "num_ret", "amt_ret", "amount")


def high_risk_queue(
    df: DataFrame,
    min_prob: float = DECISION_THRESHOLD,
    only_flagged: bool = True,
    threshold: float = DECISION_THRESHOLD,
    columns=("return_fraud",),
    features=QUEUE_FEATURES,
    probability: str = "fraud_probability",
) -> DataFrame:
    """Rows at or above ``min_prob`` (and flagged, if asked), highest first.

    Ties break on the item key.  ``position`` numbers the rows in that order
    without a single-task sort (see ``sorted_positions``).
    """
    p = F.col(probability)
    keep = p >= F.lit(float(min_prob))
    if only_flagged:
        keep = keep & (p >= F.lit(float(threshold)))
    rows = df.where(keep).select(
        *KEY, *columns, p.alias("fraud_probability"), decide(p, threshold).alias("fraud_prediction"), *features
    )
    return sorted_positions(rows, [F.desc("fraud_probability"), *[F.asc(k) for k in KEY]])


def feature_values(df: DataFrame, features=FEATURES) -> DataFrame:
    """One row per (row, feature): key, feature name, position 1..12, value."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"), F.col(c).cast("double").alias("value"))
            for i, c in enumerate(features)
        ]
    )
    return df.select(*KEY, F.inline(pairs))


def feature_range_violations(df: DataFrame, bounds=FEATURE_BOUNDS, features=FEATURES) -> DataFrame:
    """Per feature, in model order: bounds, non-NULL values checked, values outside."""
    aggs = []
    for c in features:
        lo, hi = bounds[c]
        v = F.col(c)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (v < lo)
        if hi is not None:
            bad = bad | (v > hi)
        if c == "high_value_return_flag":
            bad = ~v.isin(0.0, 1.0)
        aggs += [F.count(v).alias(f"c_{c}"), count_where(v.isNotNull() & bad).alias(f"v_{c}")]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(i + 1).alias("position"),
                F.lit(bounds[c][0]).cast("double").alias("lower"),
                F.lit(bounds[c][1]).cast("double").alias("upper"),
                F.col(f"c_{c}").alias("checked"),
                F.col(f"v_{c}").alias("violations"),
            )
            for i, c in enumerate(features)
        ]
    )
    return counts.select(F.inline(rows))
