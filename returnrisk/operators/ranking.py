"""Running totals and ranks over a whole table without a single-task window.

A window with no partition (or partitioned by a two-valued label) sorts the
whole table in one task.  These helpers split the order into buckets whose
running offsets come from a table with one row per bucket, then finish the
ranking inside each bucket:

* ``running_totals`` buckets by a quantile sketch of the sort key, for keys
  whose distribution is unknown (scores, amounts);
* ``hashed_rank`` buckets by the high bits of a 64-bit hash, which are
  uniform, for pseudo-random orders (splits, folds).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group whose
    ``order_col`` is at or below this row's, ascending.

    Rows should be distinct in ``(group_cols, order_col)`` (aggregate first);
    ties would get arbitrary but consistent partial totals.  There are as many
    buckets as shuffle partitions, so that setting bounds the size of a task.
    """
    group_cols = list(group_cols)
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = [i / buckets for i in range(1, buckets)] or [1.0]
    cuts = df.agg(F.percentile_approx(order_col, splits, max(accuracy, 10 * buckets))).first()[0] or []
    cuts = sorted(set(c for c in cuts if c is not None))
    cut_arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    keyed = df.withColumn(
        "_bucket", F.size(F.filter(cut_arr, lambda c: c < F.col(order_col).cast("double")))
    )
    cell = [*group_cols, "_bucket"]
    totals = keyed.groupBy(*cell).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier = (
        Window.partitionBy(*group_cols).orderBy("_bucket")
        if group_cols
        else Window.orderBy("_bucket")
    ).rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, bucket).
    offsets = totals.select(
        *cell, *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    inside = Window.partitionBy(*cell).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        keyed.join(offsets, cell, "inner")
        .select(
            *df.columns,
            *[(F.col(f"_o_{v}") + F.sum(v).over(inside)).alias(f"cum_{v}") for v in value_cols],
        )
    )


def hashed_rank(
    df: DataFrame,
    partition_cols: Sequence[str],
    hash_col: str,
    tiebreak: Sequence[str] = (),
    bucket_bits: int = 10,
) -> DataFrame:
    """Add ``rank`` (1..n) within each partition, ordered by ``hash_col``.

    ``hash_col`` must be a uniform 64-bit hash; its top ``bucket_bits`` bits
    choose a bucket, counts per (partition, bucket) give each bucket's
    offset, and a window inside each bucket numbers its rows.  Also adds
    ``partition_rows``, the partition's row count.
    """
    partition_cols = list(partition_cols)
    keyed = df.withColumn("_bucket", F.shiftright(F.col(hash_col), 64 - bucket_bits))
    cell = [*partition_cols, "_bucket"]
    counts = keyed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*partition_cols)
    # At most 2**bucket_bits rows per partition value.
    offsets = counts.select(
        *cell,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("partition_rows"),
    )
    inside = Window.partitionBy(*cell).orderBy(hash_col, *tiebreak)
    return keyed.join(offsets, cell, "inner").select(
        *df.columns,
        (F.col("_offset") + F.row_number().over(inside)).alias("rank"),
        "partition_rows",
    )


def sorted_positions(df: DataFrame, order: Sequence) -> DataFrame:
    """Add ``position`` (1, 2, ...) in the given order, as the first column.

    The sort is Spark's range-partitioned sort; each row then takes its
    partition's offset (from a table with one row per partition) plus its
    index inside the partition.  The sorted rows are checkpointed so that
    the partition layout the offsets describe is the one that is read back.
    """
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    # One row per partition of the sorted data.
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + within + 1).cast("bigint").alias("position"), *df.columns
    )
