"""Customers as returners: what each bought and returned, and how their returns were judged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import KEY
from returnrisk.functions.columns import cents, count_where, ratio_or_null
from returnrisk.operators.history import GROUP
from returnrisk.operators.ledger import ROW_KEY, quick_voids, with_customer


def return_labels(model_data: DataFrame) -> DataFrame:
    """Label and highest incumbent score of each item key, repeated rows once."""
    return model_data.groupBy(*KEY).agg(F.max("return_fraud").alias("return_fraud"), F.max("model_pred").alias("model_pred"))


def customer_return_profile(transactions: DataFrame, customers: DataFrame, model_data: DataFrame) -> DataFrame:
    """One row per customer with a returned item, over the whole ledger; exact repeats count once.

    ``repeat_items`` counts items with true returns in two or more transactions.
    Rows are first added up per customer and item inside the tasks that read them,
    so a shared account with a large part of the ledger is never gathered in one task.
    """
    ledger = with_customer(transactions.distinct(), customers)
    judged = quick_voids(transactions).select(*ROW_KEY, "is_true_return").distinct()
    returned = ledger.where("sale = 'N'").join(judged, ROW_KEY, "left").join(return_labels(model_data), ROW_KEY, "left")
    true = F.col("is_true_return")
    # A returned item occurs once per transaction, so its true returns count its transactions.
    by_item = returned.groupBy(*GROUP, "item_id").agg(
        F.count(F.lit(1)).alias("num_ret"),
        count_where(~true).alias("num_voids"),
        count_where(true).alias("num_true_ret"),
        F.sum(cents("amount")).alias("c_ret"),
        F.max("transaction_time").alias("last_return"),
        count_where(F.col("return_fraud") == 1).alias("frauds"),
        F.max("model_pred").alias("max_score"),
    )
    total = lambda c: F.sum(c).alias(c)
    returns = by_item.groupBy(*GROUP).agg(
        total("num_ret"), total("num_voids"), total("num_true_ret"),
        count_where(F.col("num_true_ret") >= 2).alias("repeat_items"),
        total("c_ret"), F.max("last_return").alias("last_return"), total("frauds"), F.max("max_score").alias("max_score"),
    )
    bought = ledger.where("sale = 'Y'").groupBy(*GROUP).agg(F.count(F.lit(1)).alias("num_pur"), F.sum(cents("amount")).alias("c_pur"))
    none = F.lit(0).cast("bigint")
    dollars = lambda c: F.coalesce(F.col(c), none) / 100.0
    return returns.join(bought, GROUP, "left").select(
        *GROUP,
        F.coalesce("num_pur", none).alias("num_pur"),
        "num_ret", "num_voids", "num_true_ret", "repeat_items",
        dollars("c_pur").alias("amt_pur"),
        dollars("c_ret").alias("amt_ret"),
        ratio_or_null(F.coalesce("c_ret", none), F.coalesce("c_pur", none)).alias("return_rate"),
        "last_return", "frauds", "max_score",
    )
