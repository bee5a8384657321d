"""Cumulative lookups over each group's event timeline, split by time bucket.

Trailing-window features ("true returns in the previous 365 days") are
differences of cumulative counts taken at probe points: the count over
``(lo, hi]`` is ``C(hi) - C(lo)``, where ``C(x)`` sums the group's events at
or before ``x``.  ``cumulative_at`` answers many such probes at once without
putting a whole group into one task:

1. events and probes are unioned and partitioned by ``(group, time bucket)``,
   so a customer holding a large share of the ledger is spread over as many
   tasks as its timeline has buckets;
2. a window inside each bucket gives the running total up to the probe
   (events sort before probes at the same instant, so ``C`` is inclusive);
3. per-bucket totals, a table no larger than the number of non-empty
   ``(group, bucket)`` cells, are turned into running offsets over each
   group's buckets and joined back.

Running maxima work the same way and give "latest event at or before x";
calling it on negated time gives "earliest event at or after x".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.constants import MICROS_PER_DAY

DEFAULT_BUCKET_MICROS = 7 * MICROS_PER_DAY


def cumulative_at(
    events: DataFrame,
    probes: DataFrame,
    group_cols: Sequence[str],
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
    ts: str = "ts",
    bucket_micros: int | None = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """For each probe, totals over its group's events with ``ts`` <= the probe's.

    ``events`` holds ``group_cols``, ``ts`` (integer microseconds) and the
    numeric columns named in ``sums`` and ``maxes``.  ``probes`` holds
    ``group_cols``, ``ts`` and any payload columns, which are passed
    through.  The result has one row per probe: its payload, each ``sums``
    column as a total (0 when no event qualifies) and each ``maxes`` column
    as a maximum (NULL when no event qualifies).

    With ``bucket_micros`` None each group is one bucket: one shuffle instead of
    four, for groups that all fit in a task.
    """
    group_cols = list(group_cols)
    values = list(dict.fromkeys([*sums, *maxes]))
    payload = [c for c in probes.columns if c not in group_cols and c != ts]
    clash = set(payload) & set(values)
    if clash:
        raise ValueError(f"probe columns clash with event values: {sorted(clash)}")

    bucket = F.lit(0) if bucket_micros is None else F.floor(F.col(ts) / F.lit(bucket_micros)).cast("long")
    bucket = bucket.alias("_bucket")
    ev = events.select(
        *group_cols,
        F.col(ts).alias("_ts"),
        bucket,
        F.lit(0).alias("_kind"),
        *[F.col(v) for v in values],
        *[F.lit(None).cast(probes.schema[p].dataType).alias(p) for p in payload],
    )
    pr = probes.select(
        *group_cols,
        F.col(ts).alias("_ts"),
        bucket,
        F.lit(1).alias("_kind"),
        *[F.lit(None).cast(events.schema[v].dataType).alias(v) for v in values],
        *payload,
    )
    both = ev.unionByName(pr)

    cells = group_cols if bucket_micros is None else [*group_cols, "_bucket"]
    running = Window.partitionBy(*cells).orderBy("_ts", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = both.select(
        *cells,
        "_kind",
        *payload,
        *[F.sum(v).over(running).alias(f"_ls_{v}") for v in sums],
        *[F.max(v).over(running).alias(f"_lm_{v}") for v in maxes],
    ).where(F.col("_kind") == 1)

    if bucket_micros is None:
        return local.select(
            *group_cols, *payload,
            *[F.coalesce(F.col(f"_ls_{v}"), F.lit(0)).alias(v) for v in sums], *[F.col(f"_lm_{v}").alias(v) for v in maxes],
        )

    # Offsets from earlier buckets; probe-only buckets are kept so that every
    # probe finds its cell.
    per_cell = both.groupBy(*cells).agg(
        *[F.sum(v).alias(f"_t_{v}") for v in sums],
        *[F.max(v).alias(f"_m_{v}") for v in maxes],
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_cell.select(
        *cells,
        *[F.sum(f"_t_{v}").over(earlier).alias(f"_os_{v}") for v in sums],
        *[F.max(f"_m_{v}").over(earlier).alias(f"_om_{v}") for v in maxes],
    )

    joined = local.join(offsets, cells, "inner")
    return joined.select(
        *group_cols,
        *payload,
        *[
            (F.coalesce(F.col(f"_os_{v}"), F.lit(0)) + F.coalesce(F.col(f"_ls_{v}"), F.lit(0))).alias(v)
            for v in sums
        ],
        *[F.greatest(F.col(f"_om_{v}"), F.col(f"_lm_{v}")).alias(v) for v in maxes],
    )
