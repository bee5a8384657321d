"""Column expressions used across the jobs (all JVM-side built-ins)."""

from returnrisk.functions.columns import (
    as_micros,
    nan_to_null,
    ratio_or_null,
    ratio_or_zero,
    seconds_between,
)

__all__ = ["as_micros", "nan_to_null", "ratio_or_null", "ratio_or_zero", "seconds_between"]
