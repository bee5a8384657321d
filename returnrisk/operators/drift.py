"""How far values have moved: scores between two populations, features between two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import KEY
from returnrisk.functions.columns import count_where
from returnrisk.operators.scoring import _bin_index

LEAST_SHARE = 0.0001
SAME_WITHIN = 0.005
UPSTREAM = ("return_rate", "num_pur", "num_ret", "amt_ret")


def score_drift(expected: DataFrame, actual: DataFrame, group: str = "retailer_id", bins: int = 50) -> DataFrame:
    """Per group: how both populations' ``fraud_probability`` falls into equal bins, and the population stability index.

    The index adds ``(a - e) * ln(a / e)`` over the bins' shares; a share below
    ``LEAST_SHARE`` counts as that.  It is 0 for equal shares and NULL when
    either side has no rows.
    """
    side = lambda df, offset: df.where("fraud_probability is not null").select(
        group, (_bin_index(F.col("fraud_probability"), bins) + offset).alias("place")
    )
    counts = side(expected, 0).unionByName(side(actual, bins)).groupBy(group, "place").agg(F.count(F.lit(1)).alias("n"))
    # At most two counts per bin are gathered for a group.
    places = counts.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("_n"))
    filled = lambda low: F.transform(F.sequence(F.lit(low + 1), F.lit(low + bins)), lambda p: F.coalesce(F.try_element_at("_n", p), F.lit(0).cast("bigint")))
    total = lambda c: F.aggregate(c, F.lit(0).cast("bigint"), lambda a, n: a + n)
    both = places.select(group, filled(0).alias("expected_bins"), filled(bins).alias("actual_bins"))
    both = both.withColumns({"expected_rows": total("expected_bins"), "actual_rows": total("actual_bins")})
    share = lambda n, rows: F.greatest(n / F.col(rows), F.lit(LEAST_SHARE))
    terms = F.zip_with(
        "expected_bins", "actual_bins",
        lambda e, a: (share(a, "actual_rows") - share(e, "expected_rows")) * F.ln(share(a, "actual_rows") / share(e, "expected_rows")),
    )
    index = F.when((F.col("expected_rows") > 0) & (F.col("actual_rows") > 0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x))
    return both.select(group, "expected_rows", "actual_rows", "expected_bins", "actual_bins", index.alias("psi"))


def reconcile_features(upstream: DataFrame, ledger: DataFrame, columns=UPSTREAM) -> DataFrame:
    """Per column: how far the values of two sources agree on the same returned items.

    Repeated rows of ``upstream`` count once; rows without a partner play no part.
    """
    # An item's repeated rows are copies, so any of them will do.
    one = upstream.groupBy(*KEY).agg(*[F.max(c).alias(f"u_{c}") for c in columns])
    met = one.join(ledger.select(*KEY, *[F.col(c).cast("double").alias(f"l_{c}") for c in columns]), list(KEY))
    wanted = []
    for c in columns:
        u, v = F.col(f"u_{c}"), F.col(f"l_{c}")
        both = u.isNotNull() & v.isNotNull()
        apart = F.abs(u - v)
        wanted += [
            count_where(both).alias(f"compared_{c}"),
            count_where(u.isNotNull() & v.isNull()).alias(f"only_upstream_{c}"),
            count_where(u.isNull() & v.isNotNull()).alias(f"only_ledger_{c}"),
            count_where(both & (apart <= SAME_WITHIN)).alias(f"agree_{c}"),
            F.avg(F.when(both, u)).alias(f"mean_upstream_{c}"),
            F.avg(F.when(both, v)).alias(f"mean_ledger_{c}"),
            F.avg(apart).alias(f"mean_abs_difference_{c}"),
        ]
    names = ("compared", "only_upstream", "only_ledger", "agree", "mean_upstream", "mean_ledger", "mean_abs_difference")
    row = lambda c: F.struct(F.lit(c).alias("feature"), F.col("matched"), *[F.col(f"{n}_{c}").alias(n) for n in names])
    return met.agg(F.count(F.lit(1)).alias("matched"), *wanted).select(F.inline(F.array(*map(row, columns))))
