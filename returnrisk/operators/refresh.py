"""Upkeep of the feature table after new ledger rows, without rebuilding it.

A new return adds to the history of the same customer's returns in the year after
it.  A new purchase row can turn a return that names it from true into a quick
void or back, which changes the same later returns.  So only returns of touched
customers, from their first touched return to a year after the last, need new
features, and one more year of returns before these holds their whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import ENGINEERED, HISTORY_DAYS, KEY, MICROS_PER_DAY
from returnrisk.functions.columns import as_micros
from returnrisk.operators.features import attach_history
from returnrisk.operators.history import GROUP, history_within
from returnrisk.operators.ledger import (
    ROW_KEY,
    TXN,
    purchase_times,
    return_purchase_links,
    return_rows,
    transaction_customers,
    true_return_flag,
)


def _linked(transactions: DataFrame) -> DataFrame:
    """Retailer and number of purchase transactions, under the names that returns call them by."""
    return transactions.where("sale = 'Y'").select("retailer_id", F.col("transaction_id").alias("orig_transaction_id")).distinct()


def touched_spans(ledger: DataFrame, customers: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per customer whose returns a delivery touches, the first and last of these (``since`` and ``until``, in microseconds)."""
    returns = return_rows(ledger)
    new = returns.join(delivery.where("sale = 'N'").select(*ROW_KEY).distinct(), ROW_KEY, "left_semi")
    relinked = returns.join(_linked(delivery), ["retailer_id", "orig_transaction_id"], "left_semi").select(*returns.columns)
    touched = new.unionByName(relinked).join(transaction_customers(customers), TXN)
    time = as_micros("return_time")
    return touched.where("return_time is not null").groupBy(*GROUP).agg(F.min(time).alias("since"), F.max(time).alias("until"))


def touched_history(ledger: DataFrame, customers: DataFrame, delivery: DataFrame) -> DataFrame:
    """History features of every return that a delivery can have changed."""
    year = HISTORY_DAYS * MICROS_PER_DAY
    spans = touched_spans(ledger, customers, delivery).checkpoint()
    time = as_micros("return_time")
    near = return_rows(ledger).join(transaction_customers(customers), TXN).join(spans, GROUP)
    near = near.where((time >= F.col("since") - year) & (time <= F.col("until") + year)).checkpoint()
    named = ledger.withColumn("orig_transaction_id", F.col("transaction_id")).join(
        near.select("retailer_id", "orig_transaction_id").distinct(), ["retailer_id", "orig_transaction_id"], "left_semi"
    )
    judged = return_purchase_links(near, purchase_times(named)).withColumn("is_true_return", true_return_flag())
    changeable = near.where(time >= F.col("since")).select(*ROW_KEY)
    history = history_within(judged.select(*GROUP, "transaction_id", "item_id", "return_time", "is_true_return"))
    return history.join(changeable, ROW_KEY, "left_semi")


def refreshed_features(
    old: DataFrame, ledger: DataFrame, customers: DataFrame, model_data: DataFrame, delivery: DataFrame, cutoff: float | None
) -> DataFrame:
    """The feature table over a ledger that now includes ``delivery``, from the one before.

    ``old`` must have been built from the same ``customers`` and ``model_data``.
    """
    history = touched_history(ledger, customers, delivery).checkpoint()
    keys = history.select(*KEY)
    anew = attach_history(model_data.join(keys, list(KEY), "left_semi").select(*model_data.columns), history, cutoff)
    return old.join(keys, list(KEY), "left_anti").select(*anew.columns).unionByName(anew)


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per item key whose added features differ between two feature tables, with the new values."""
    columns = [*KEY, *ENGINEERED]
    return new.select(*columns).subtract(old.select(*columns))
