"""Profiles of the feature table and its inputs: one aggregate pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.constants import KEY, LABEL
from returnrisk.functions.columns import count_where, side_by_side

SUMMARY_FEATURES = (
    "num_true_ret",
    "return_to_purchase_ratio",
    "days_since_last_return",
    "item_repeat_return_ratio",
    "return_acceleration",
    "avg_return_amount",
)

PREVIEW_COLUMNS = (
    "num_ret",
    "num_true_ret",
    "return_to_purchase_ratio",
    "days_since_last_return",
    "item_repeat_return_ratio",
    "return_acceleration",
    "avg_return_amount",
    "high_value_return_flag",
)


def feature_checks(features: DataFrame) -> DataFrame:
    """Row count and number of rows lacking num_true_ret (should be 0)."""
    return features.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col("num_true_ret").isNull()).alias("null_num_true_ret"),
    )


def void_impact(features: DataFrame, voids: DataFrame) -> DataFrame:
    """How much dropping quick voids lowers return counts, and the void share.

    ``voids`` is the per-return table with ``is_true_return``.
    """
    means = features.agg(
        F.avg("num_ret").alias("avg_num_ret"),
        F.avg("num_true_ret").alias("avg_num_true_ret"),
        F.avg(F.col("num_ret") - F.col("num_true_ret")).alias("avg_difference"),
    )
    share = voids.where(F.col("is_true_return").isNotNull()).agg(
        F.avg((~F.col("is_true_return")).cast("double")).alias("void_share")
    )
    return side_by_side(means, share)


def feature_summary(features: DataFrame) -> DataFrame:
    """Row count, NULL-skipping mean of each engineered feature, high-value count."""
    return features.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.avg(c).alias(f"avg_{c}") for c in SUMMARY_FEATURES],
        F.coalesce(F.sum("high_value_return_flag"), F.lit(0)).cast("bigint").alias("high_value_returns"),
    )


def null_profile(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """Missing values (NULL, or NaN for doubles) and type of every column, in order."""
    fields = df.schema.fields

    def missing(f):
        c = F.col(f.name)
        cond = c.isNull() | F.isnan(c) if f.dataType.typeName() in ("double", "float") else c.isNull()
        return count_where(cond).alias(f"m{len(f.name)}_{f.name}")

    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(f) for f in fields])
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"m{len(f.name)}_{f.name}").alias("missing"),
                F.col("_rows").alias("rows"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = counts.select(F.inline(rows))
    if only_missing:
        out = out.where(F.col("missing") > 0)
    return out.orderBy("_pos").drop("_pos")


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per label value, so the whole-table window is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.col("rows") / total).alias("share")).orderBy(label)


def split_summary(split: DataFrame, label: str = "label") -> DataFrame:
    """Rows, frauds and fraud rate of the train and test splits."""
    spark = split.sparkSession
    per = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), count_where(F.col(label) == 1).alias("frauds")
    )
    names = spark.createDataFrame([("train", 1), ("test", 2)], "split string, _o int")
    return (
        names.join(per, "split", "left")
        .fillna(0, ["rows", "frauds"])
        .select(
            "split",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("frauds").cast("bigint").alias("frauds"),
            F.try_divide(F.col("frauds").cast("double"), F.when(F.col("rows") > 0, F.col("rows"))).alias("fraud_rate"),
            "_o",
        )
        .orderBy("_o")
        .drop("_o")
    )


def feature_preview(features: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by key, numbered; a top-k, not a full sort."""
    top = features.orderBy(*KEY).limit(n).select(*KEY, *PREVIEW_COLUMNS)
    # At most n rows here.
    w = Window.orderBy(*KEY)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *KEY, *PREVIEW_COLUMNS)


def model_data_coverage(model_data: DataFrame, ledger_returns: DataFrame) -> DataFrame:
    """How model_data keys and ledger return keys cover each other."""
    keys = list(KEY)
    model_counts = model_data.groupBy(*model_data.columns).agg(F.count(F.lit(1)).alias("_c"))
    m = model_counts.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("model_rows"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    mk = model_data.select(*keys).distinct().withColumn("_m", F.lit(1))
    lk = ledger_returns.select(*keys).distinct().withColumn("_l", F.lit(1))
    both = mk.join(lk, keys, "full_outer").agg(
        count_where(F.col("_m") == 1).alias("model_keys"),
        count_where(F.col("_l") == 1).alias("ledger_keys"),
        count_where((F.col("_m") == 1) & (F.col("_l") == 1)).alias("matched_keys"),
    )
    return side_by_side(m, both).select(
        "model_rows",
        (F.col("model_rows") - F.col("_distinct")).alias("repeated_model_rows"),
        "model_keys",
        "ledger_keys",
        "matched_keys",
        (F.col("model_keys") - F.col("matched_keys")).alias("model_only"),
        (F.col("ledger_keys") - F.col("matched_keys")).alias("ledger_only"),
    )
