"""The return feature table: model_data plus seven history and derived features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import HIGH_VALUE_SHARE, KEY
from returnrisk.operators.history import history_features
from returnrisk.operators.order_stats import kth_smallest


def high_value_threshold(
    model_data: DataFrame,
    by_magnitude: bool = False,
    share: float = HIGH_VALUE_SHARE,
    approximate: bool = False,
    accuracy: int = 10_000,
) -> tuple[int, float | None]:
    """The amount at 0-based position ``floor(share * n)`` in descending order.

    NULL amounts sort last and count in ``n``; the value is taken as it is,
    with no interpolation.  Returns ``(n, cutoff)``: cutoff is 0 when the
    table is empty and None when that position falls among the NULLs.
    With ``by_magnitude`` the absolute amount is ranked instead of the signed
    one.  With ``approximate`` a quantile sketch of the given accuracy
    answers instead, within ``n / accuracy`` positions.
    """
    amount = F.abs(F.col("amount")) if by_magnitude else F.col("amount")
    counts = model_data.agg(F.count(F.lit(1)).alias("n"), F.count(amount).alias("m")).first()
    n, m = counts["n"], counts["m"]
    if n == 0:
        return 0, 0.0
    p = n // 10 if share == HIGH_VALUE_SHARE else int(n * share)
    if p >= m:
        return n, None
    k = m - p  # rank of that amount in ascending order among non-NULLs
    if approximate:
        q = model_data.agg(F.percentile_approx(amount, k / m, accuracy)).first()[0]
        return n, q
    values = model_data.select(F.lit("amount").alias("target"), amount.alias("value"))
    return n, kth_smallest(values, {"amount": [k]})[("amount", k)]


def high_value_flag(amount: Column, cutoff: float | None) -> Column:
    """1 when ``amount >= cutoff`` (ties included), else 0, also for NULLs."""
    if cutoff is None:
        return F.lit(0)
    return F.when(amount >= F.lit(float(cutoff)), 1).otherwise(0)


def return_to_purchase_ratio(num_true_ret: Column, num_pur: Column) -> Column:
    """True returns per item bought in the past year; NULL unless num_pur > 0."""
    return F.when(num_pur > 0, num_true_ret.cast("double") / num_pur)


def avg_return_amount(amt_ret: Column, num_true_ret: Column) -> Column:
    """Dollars returned per true returned item; NULL unless num_true_ret > 0."""
    return F.when(num_true_ret > 0, amt_ret / num_true_ret.cast("double"))


def feature_table(
    transactions: DataFrame,
    customers: DataFrame,
    model_data: DataFrame,
    cutoff: float | None = None,
    **history_options,
) -> DataFrame:
    """Every model_data row, repeats kept, plus the seven engineered columns.

    ``cutoff`` defaults to :func:`high_value_threshold` over ``model_data``.
    A left join on the item key attaches history; rows without a matching
    ledger return get 0 true returns and NULL history.
    """
    if cutoff is None:
        cutoff = high_value_threshold(model_data)[1]
    return attach_history(model_data, history_features(transactions, customers, **history_options), cutoff)


def attach_history(model_data: DataFrame, history: DataFrame, cutoff: float | None) -> DataFrame:
    """model_data rows with the history columns of their return and the columns derived from both."""
    joined = model_data.join(history.drop("days_since_latest_return"), list(KEY), "left")
    ntr = F.coalesce(F.col("num_true_ret"), F.lit(0).cast("long"))
    return joined.select(
        *model_data.columns,
        ntr.alias("num_true_ret"),
        "days_since_last_return",
        "item_repeat_return_ratio",
        "return_acceleration",
        return_to_purchase_ratio(ntr, F.col("num_pur")).alias("return_to_purchase_ratio"),
        avg_return_amount(F.col("amt_ret"), ntr).alias("avg_return_amount"),
        high_value_flag(F.col("amount"), cutoff).alias("high_value_return_flag"),
    )
