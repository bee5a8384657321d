"""Scalar column helpers.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN carries no value here; treat it exactly like NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def as_micros(ts: Column | str) -> Column:
    """Zone-less timestamp as integer microseconds since the epoch.

    Integer arithmetic keeps boundaries such as "exactly 300 s" or
    "exactly 365 days" exact.
    """
    return F.timestamp_diff("MICROSECOND", _epoch(), col_of(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    num, den = col_of(num), col_of(den)
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den``, or 0 when the denominator is 0 (metric convention)."""
    return F.coalesce(ratio_or_null(num, den), F.lit(0.0))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0, never NULL, on empty input."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def cents(amount: Column | str) -> Column:
    """Dollar amount as integer cents, so sums are exact to the cent."""
    return F.round(col_of(amount) * 100).cast("bigint")


def side_by_side(*one_row_frames):
    """Place the columns of several single-row aggregates in one row.

    Stacks the rows and keeps each column's non-NULL value, which avoids
    joining aggregates to each other.
    """
    stacked = one_row_frames[0]
    for df in one_row_frames[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    cols = [c for df in one_row_frames for c in df.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in dict.fromkeys(cols)])
