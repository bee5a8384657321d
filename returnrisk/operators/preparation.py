"""Model preparation: the model matrix, medians, splits, folds, scaling, weights."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import FEATURES, KEY, LABEL, MODEL_INPUTS, N_FOLDS, SEED, TEST_SHARE
from returnrisk.operators.order_stats import kth_smallest
from returnrisk.operators.ranking import hashed_rank


def require_columns(columns: Sequence[str], wanted: Sequence[str] = FEATURES) -> tuple[list[str], bool]:
    """(missing model features in model order, whether a label column exists).

    Names match exactly and case-sensitively.  Reads no data.
    """
    present = set(columns)
    return [c for c in wanted if c not in present], LABEL in present


def check_columns(columns: Sequence[str], wanted: Sequence[str] = FEATURES) -> None:
    """Stop with the names of missing features."""
    missing, _ = require_columns(columns, wanted)
    if missing:
        raise ValueError(f"missing model features: {', '.join(missing)}")


def load_columns(features: DataFrame, target: str = LABEL, columns: Sequence[str] = FEATURES) -> DataFrame:
    """The target, then the requested columns in order, unchanged."""
    wanted = [target, *columns]
    missing = [c for c in wanted if c not in features.columns]
    if missing:
        raise ValueError(f"columns not in the feature table: {', '.join(missing)}")
    return features.select(*wanted)


def model_inputs(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Key, label, the 12 features as doubles and the no-history flag.

    ``is_first_return`` is 1 when days_since_last_return is NULL, taken
    before any filling.  The incumbent score is not a feature; ``keep``
    carries extra columns (such as it) along after the inputs.
    """
    return features.select(
        *KEY,
        F.col(LABEL).alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.col("days_since_last_return").isNull().cast("double").alias("is_first_return"),
        *keep,
    )


def is_first_return(features: DataFrame) -> DataFrame:
    return features.select(
        *KEY,
        "days_since_last_return",
        F.col("days_since_last_return").isNull().cast("int").alias("is_first_return"),
    )


def _long(inputs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return inputs.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("target"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.target", "kv.value")


def fit_medians(
    inputs: DataFrame, columns: Sequence[str] = MODEL_INPUTS, approximate: bool = False, accuracy: int = 10_000
) -> dict[str, float]:
    """Median of each column's non-NULL values (mean of the two middle ones
    when their count is even).  A column with no value stops the job.

    Exact medians come from range-sorted value counts, so no task
    collects a whole column; ``approximate`` uses a quantile sketch with
    rank error at most ``m / accuracy``.
    """
    counts = inputs.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    empty = [c for c in columns if counts[c] == 0]
    if empty:
        raise ValueError(f"no values to take a median of: {', '.join(empty)}")
    if approximate:
        row = inputs.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in columns]).first()
        return {c: float(row[c]) for c in columns}
    ranks = {}
    for c in columns:
        m = counts[c]
        ranks[c] = [(m + 1) // 2] if m % 2 else [m // 2, m // 2 + 1]
    got = kth_smallest(_long(inputs, columns), ranks)
    return {c: sum(got[(c, k)] for k in ranks[c]) / len(ranks[c]) for c in columns}


def medians_table(spark, medians: dict[str, float], columns: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    return spark.createDataFrame(
        [(c, i + 1, float(medians[c])) for i, c in enumerate(columns)],
        "feature string, position int, median double",
    )


def impute(inputs: DataFrame, medians: dict[str, float], columns: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Replace NULL features by the stored medians; other columns unchanged."""
    return inputs.select(
        *[
            F.coalesce(F.col(c), F.lit(float(medians[c]))).alias(c) if c in medians and c in columns else F.col(c)
            for c in inputs.columns
        ]
    )


def _row_hash(salt: str, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) for k in KEY])


def stratified_split(inputs: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``split``: exactly ceil(test_share * n_c) rows of each label are 'test'.

    Rows are ranked within their label by a seeded hash of the key (ties,
    i.e. repeated rows, in any order); the lowest ranks go to test.  The
    ranking is bucketed, so the majority class is not ranked in one task.
    """
    ranked = hashed_rank(inputs.withColumn("_h", _row_hash("split", seed)), ["label"], "_h", list(KEY))
    share = float(test_share)
    n_test = F.ceil(F.col("partition_rows") * F.lit(share))
    if math.isclose(share, 0.2):
        n_test = F.expr("(partition_rows + 4) div 5")
    return ranked.withColumn("split", F.when(F.col("rank") <= n_test, "test").otherwise("train")).drop(
        "_h", "rank", "partition_rows"
    )


def stratified_folds(inputs: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in 0..n_folds-1; per label the fold sizes differ by at most one."""
    ranked = hashed_rank(inputs.withColumn("_h", _row_hash("fold", seed)), ["label"], "_h", list(KEY))
    return ranked.withColumn("fold", ((F.col("rank") - 1) % n_folds).cast("int")).drop(
        "_h", "rank", "partition_rows"
    )


def class_weights(train: DataFrame) -> dict[int, float]:
    """Balanced weights n / (k * n_c) over the label values present."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    return {c: n / (k * nc) for c, nc in counts.items()}


def balanced_weights_table(train: DataFrame) -> DataFrame:
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("train_rows"))
    w = class_weights(train)
    weight = F.lit(None).cast("double")
    for c, v in w.items():
        weight = F.when(F.col("label") == c, F.lit(v)).otherwise(weight)
    return counts.select("label", "train_rows", weight.alias("weight")).orderBy("label")


def positive_class_weight(train: DataFrame) -> tuple[int, int, float | None]:
    """(negatives, positives, negatives / positives or None)."""
    r = train.agg(
        F.sum((F.col("label") == 0).cast("long")).alias("neg"), F.sum((F.col("label") == 1).cast("long")).alias("pos")
    ).first()
    neg, pos = r["neg"] or 0, r["pos"] or 0
    return neg, pos, (neg / pos if pos else None)


def weight_column(weights: dict[int, float], default: float = 1.0) -> F.Column:
    c = F.lit(float(default))
    for label, w in weights.items():
        c = F.when(F.col("label") == label, F.lit(float(w))).otherwise(c)
    return c


def scaling_stats(train: DataFrame, columns: Sequence[str] = MODEL_INPUTS) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column over ``train``."""
    r = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
    ).first()
    return {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in columns}


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """z = (x - mean) / std, or x - mean when std is 0."""
    out = []
    for c in df.columns:
        if c in stats:
            mean, std = stats[c]
            z = F.col(c) - F.lit(mean)
            if std and std > 0:
                z = z / F.lit(std)
            out.append(z.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
