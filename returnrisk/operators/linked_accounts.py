"""Customer accounts that belong together because they share transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import KEY
from returnrisk.functions.columns import count_where
from returnrisk.operators.customers import return_labels
from returnrisk.operators.history import GROUP
from returnrisk.operators.ledger import TXN, quick_voids

EDGE = ["retailer_id", "account", "group_id"]


def account_groups(customers: DataFrame) -> DataFrame:
    """``account`` and ``group_id``, the smallest account of its group, for every account linked to another.

    Each account is tied to a smaller one of its group.  Ties to larger and to smaller
    neighbours move to the smallest in turn until none changes, which takes few steps
    even for long chains; each step is stored in the checkpoint folder.
    """
    known = customers.where("customer_id is not null")
    shared = known.groupBy(*TXN).agg(F.min("customer_id").alias("group_id"), F.max("customer_id").alias("most")).where("group_id < most")
    ties = known.join(shared.drop("most"), TXN).select("retailer_id", F.col("customer_id").alias("account"), "group_id")
    ties, before = ties.where("account > group_id").distinct().checkpoint(), None
    turned = lambda df: df.select("retailer_id", F.col("group_id").alias("account"), F.col("account").alias("group_id"))
    while True:
        now = ties.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*EDGE), F.lit(1 << 40)))).first()
        if now == before or not now[0]:
            break
        before = now
        around = ties.unionByName(turned(ties))
        least = around.groupBy("retailer_id", "account").agg(F.least(F.min("group_id"), F.col("account")).alias("least"))
        larger = around.where("group_id > account").join(least, ["retailer_id", "account"])
        larger = larger.select("retailer_id", F.col("group_id").alias("account"), F.col("least").alias("group_id")).distinct()
        least = larger.groupBy("retailer_id", "account").agg(F.min("group_id").alias("least"))
        smaller = larger.join(least, ["retailer_id", "account"]).select("retailer_id", F.col("group_id").alias("account"), F.col("least").alias("group_id"))
        own = least.withColumnRenamed("least", "group_id")
        ties = smaller.unionByName(own).where("account > group_id").distinct().checkpoint()
    heads = ties.select("retailer_id", F.col("group_id").alias("account"), "group_id").distinct()
    return ties.unionByName(heads)


def linked_customers(transactions: DataFrame, customers: DataFrame, model_data: DataFrame) -> DataFrame:
    """One row per linked account: its group, the group's size, and the group's returns, true returns and frauds."""
    groups = account_groups(customers).withColumnRenamed("account", "customer_id").checkpoint()
    sizes = groups.groupBy("retailer_id", "group_id").agg(F.count(F.lit(1)).alias("accounts"))
    # All accounts of a transaction are in one group, so any of them names it.
    owners = customers.join(groups, GROUP).groupBy(*TXN).agg(F.min("group_id").alias("group_id"))
    returned = quick_voids(transactions).join(owners, TXN).join(return_labels(model_data), list(KEY), "left")
    totals = returned.groupBy("retailer_id", "group_id").agg(
        F.count(F.lit(1)).alias("num_ret"),
        count_where(F.col("is_true_return")).alias("num_true_ret"),
        count_where(F.col("return_fraud") == 1).alias("frauds"),
    )
    both = groups.join(sizes, ["retailer_id", "group_id"]).join(totals, ["retailer_id", "group_id"], "left")
    none = F.lit(0).cast("bigint")
    return both.select(*GROUP, "group_id", "accounts", *[F.coalesce(c, none).alias(c) for c in ("num_ret", "num_true_ret", "frauds")])
