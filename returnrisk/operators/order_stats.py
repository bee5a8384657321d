"""Exact order statistics without a single-task merge.

Spark's exact ``median``/``percentile`` aggregates merge every distinct value
into one task.  ``kth_smallest`` counts the distinct values, sorts the counts
over all tasks by range, and looks for each rank only in the range that holds it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(
    values: DataFrame, ranks: Mapping[str, Sequence[int]], target: str = "target", value: str = "value"
) -> dict[tuple[str, int], float]:
    """The k-th smallest non-NULL ``value`` of each ``target``.

    ``values`` is a long table of (target, value) rows; ``ranks`` maps a
    target to the 1-based ranks wanted.  Ranks must lie within 1..m, where
    m is the target's non-NULL count.  Returns {(target, k): value}.
    """
    counts = (
        values.select(F.col(target).cast("string").alias("_target"), F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy("_target", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # The checkpoint fixes which range each value is in.
    ranges = counts.orderBy("_target", "_v").withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    # One row per target and range, then one per wanted rank.
    earlier = Window.partitionBy("_target").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_target", "_range").agg(F.sum("_c").alias("_n"))
    starts = totals.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    wanted = values.sparkSession.createDataFrame([(t, int(k)) for t, ks in ranks.items() for k in ks], "_target string, _k long")
    holders = starts.join(F.broadcast(wanted), "_target").where("_k > _before and _k <= _before + _n")

    upto = Window.partitionBy("_target", "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = ranges.join(F.broadcast(holders.drop("_n")), ["_target", "_range"])
    placed = inside.withColumn("_last", F.col("_before") + F.sum("_c").over(upto))
    found = placed.where("_k <= _last and _k > _last - _c").select("_target", "_k", "_v")
    return {(r["_target"], r["_k"]): r["_v"] for r in found.collect()}
