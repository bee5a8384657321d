"""Finds the purchase behind returns made without a receipt.

Per customer and item, each return takes the latest earlier purchase that no
earlier return took.  That pairs them like brackets: a purchase opens, a return
closes the one opened last.  With purchases counted up and returns down, a return
closes the last purchase that rose from the height it falls to, so pairs
are neighbours among the rows of one height.  Counts and neighbours are found in
spans of time first and carried from span to span, so a shared account buying one
item all the time is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.constants import MICROS_PER_DAY, QUICK_VOID_SECONDS
from returnrisk.functions.columns import as_micros, seconds_between
from returnrisk.operators.history import GROUP
from returnrisk.operators.ledger import ROW_KEY, return_rows, with_customer

SPAN_MICROS = 30 * MICROS_PER_DAY
ORDER = ["ts", "kind", "transaction_id"]


def _events(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Receiptless returns (kind 0) and purchases that no return names (kind 1), in time order with returns first."""
    returns = return_rows(transactions)
    named = returns.select("retailer_id", F.col("orig_transaction_id").alias("transaction_id"), "item_id").where("transaction_id is not null")
    bought = transactions.where("sale = 'Y'").select(*ROW_KEY, F.col("transaction_time").alias("at")).distinct()
    bought = bought.join(named.distinct(), ROW_KEY, "left_anti").withColumn("kind", F.lit(1))
    back = returns.where("orig_transaction_id is null").select(*ROW_KEY, F.col("return_time").alias("at"), F.lit(0).alias("kind"))
    both = with_customer(back.unionByName(bought).where("at is not null"), customers)
    ts = as_micros("at")
    return both.withColumns({"ts": ts, "span": F.floor(ts / SPAN_MICROS)})


def match_receiptless_returns(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per receiptless return with a time and a customer, with the purchase it is matched to, if any."""
    owner = [*GROUP, "item_id"]
    events = _events(transactions, customers).checkpoint()

    step = F.when(F.col("kind") == 1, 1).otherwise(-1)
    spans = events.groupBy(*owner, "span").agg(F.sum(step).alias("rise"))
    earlier = Window.partitionBy(*owner).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select(*owner, "span", F.coalesce(F.sum("rise").over(earlier), F.lit(0)).alias("start"))
    so_far = Window.partitionBy(*owner, "span").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    height = F.col("start") + F.sum(step).over(so_far) + (F.col("kind") == 0).cast("int")
    levelled = events.join(starts, [*owner, "span"]).withColumn("height", height)

    # Among the rows of one height, purchases and returns alternate.
    level = [*owner, "height"]
    purchase = F.when(F.col("kind") == 1, F.struct("transaction_id", "at"))
    last = levelled.groupBy(*level, "span").agg(F.max_by(purchase, F.struct(*ORDER)).alias("last"))
    carried = last.select(*level, "span", F.lag("last").over(Window.partitionBy(*level).orderBy("span")).alias("carried"))
    within = Window.partitionBy(*level, "span").orderBy(*ORDER)
    paired = levelled.join(carried, [*level, "span"]).select(
        *ROW_KEY, "customer_id", "kind", F.col("at").alias("return_time"),
        F.when(F.row_number().over(within) == 1, F.col("carried")).otherwise(F.lag(purchase).over(within)).alias("bought"),
    )
    gap = seconds_between("purchase_time", "return_time")
    return paired.where("kind = 0").select(
        *ROW_KEY, "customer_id", "return_time",
        F.col("bought.transaction_id").alias("purchase_transaction_id"), F.col("bought.at").alias("purchase_time"),
    ).select("*", gap.alias("gap_seconds"), F.coalesce(gap < QUICK_VOID_SECONDS, F.lit(False)).alias("is_quick_void"))
