"""The purchase/return ledger: returns, purchase times, voids and customers.

Every operator here is a projection, a partial aggregate or an equi-join on
``(retailer_id, transaction_id)``; none shuffles by customer, so the shared
house account and the gift-card item do not create hot tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import MICROS_PER_SECOND, QUICK_VOID_SECONDS
from returnrisk.functions.columns import as_micros, count_where, seconds_between

TXN = ["retailer_id", "transaction_id"]
ROW_KEY = ["retailer_id", "transaction_id", "item_id"]


def return_rows(transactions: DataFrame) -> DataFrame:
    """Every returned item (``sale = 'N'``), exact repeats once.

    Columns: retailer_id, transaction_id, item_id, return_time,
    orig_transaction_id.  NULL times and links are kept.
    """
    return (
        transactions.where(F.col("sale") == "N")
        .select(
            *ROW_KEY,
            F.col("transaction_time").alias("return_time"),
            "orig_transaction_id",
        )
        .distinct()
    )


def purchase_times(transactions: DataFrame) -> DataFrame:
    """One purchase time per purchase transaction.

    The earliest time among its ``sale = 'Y'`` rows, NULL when any of them
    has no time.  A partial aggregate, so repeats and item rows are combined
    map-side before the shuffle.
    """
    t = F.col("transaction_time")
    return (
        transactions.where(F.col("sale") == "Y")
        .groupBy(*TXN)
        .agg(
            F.min(t).alias("_earliest"),
            F.max(F.when(t.isNull(), 1).otherwise(0)).alias("_has_null"),
        )
        .select(*TXN, F.when(F.col("_has_null") == 0, F.col("_earliest")).alias("purchase_time"))
    )


def return_purchase_links(returns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Link each return row to the purchase its ``orig_transaction_id`` names.

    Joins on retailer and transaction only (neither item nor customer), and
    against one row per purchase transaction, so there is no fan-out.  Returns
    without a link match nothing; their own transaction number spreads them
    over the tasks.
    """
    p = purchases.select(
        F.col("retailer_id").alias("_p_retailer"),
        F.col("transaction_id").alias("_p_txn"),
        "purchase_time",
        F.lit(True).alias("_found"),
    )
    link = F.col("orig_transaction_id")
    joined = returns.join(
        p,
        (F.col("retailer_id") == F.col("_p_retailer"))
        & (F.coalesce(link, F.col("transaction_id")) == F.col("_p_txn"))
        & link.isNotNull(),
        "left",
    )
    return joined.select(
        *returns.columns,
        F.coalesce(F.col("_found"), F.lit(False)).alias("purchase_found"),
        "purchase_time",
    )


def true_return_flag(return_time: str = "return_time", purchase_time: str = "purchase_time"):
    """True return unless made less than five minutes after its purchase.

    No purchase time (no receipt, unmatched link, unknown time) makes it a
    true return; a return before its purchase is a void.  Compared in integer
    microseconds, so exactly 300 s is a true return.
    """
    gap = as_micros(return_time) - as_micros(purchase_time)
    return F.when(F.col(purchase_time).isNull(), F.lit(True)).otherwise(
        gap >= QUICK_VOID_SECONDS * MICROS_PER_SECOND
    )


def quick_voids(transactions: DataFrame) -> DataFrame:
    """Each returned item with its purchase time, gap and true/void flag."""
    links = return_purchase_links(return_rows(transactions), purchase_times(transactions))
    return links.select(
        *ROW_KEY,
        "return_time",
        "purchase_time",
        seconds_between("purchase_time", "return_time").alias("gap_seconds"),
        true_return_flag().alias("is_true_return"),
    )


def transaction_customers(customers: DataFrame) -> DataFrame:
    """The customer of each bridged transaction.

    A transaction has a customer when exactly one distinct non-NULL
    ``customer_id`` is bridged to it; min == max tests that without a
    distinct count.  Repeats collapse in the partial aggregate.
    """
    cid = F.col("customer_id")
    return (
        customers.where(cid.isNotNull())
        .groupBy(*TXN)
        .agg(F.min(cid).alias("_lo"), F.max(cid).alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select(*TXN, F.col("_lo").alias("customer_id"))
    )


def with_customer(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join ledger rows to their transaction's customer."""
    return rows.join(transaction_customers(customers), TXN, "inner")


def returns_with_customer(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Returned items whose transaction has a customer."""
    return with_customer(return_rows(transactions), customers).select(
        *ROW_KEY, "return_time", "customer_id"
    )


def classified_returns(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return rows with their customer and true/void flag, as history input.

    Columns: retailer_id, customer_id, transaction_id, item_id, return_time,
    is_true_return.  Rows without a customer are left out.
    """
    return with_customer(quick_voids(transactions), customers).select(
        "retailer_id", "customer_id", "transaction_id", "item_id", "return_time", "is_true_return"
    )


def ledger_integrity_checks(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count rows that break the assumptions the history features rest on.

    One row per check, zero counts included: repeated_rows, key_conflicts,
    null_time, mixed_times, no_customer, several_customers, dangling_links,
    negative_gaps.  Each check is one aggregate; Spark's driver only receives the
    eight counts.
    """
    n = F.count(F.lit(1))
    copies = transactions.groupBy(*transactions.columns).agg(n.alias("_copies"))
    distinct_rows = copies.drop("_copies")
    row_checks = _checks(
        copies.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("n"),
            n.alias("d"),
            count_where(F.col("transaction_time").isNull()).alias("t"),
            F.count_distinct(*ROW_KEY, "sale").alias("k"),
        ),
        ("repeated_rows", F.col("n") - F.col("d"), F.col("n")),
        ("key_conflicts", F.col("d") - F.col("k"), F.col("d")),
        ("null_time", F.col("t"), F.col("d")),
    )

    per_txn = distinct_rows.groupBy(*TXN).agg(F.countDistinct("transaction_time").alias("_times"))
    cid = F.col("customer_id")
    bridge = (
        customers.where(cid.isNotNull())
        .groupBy(*TXN)
        .agg(F.min(cid).alias("_lo"), F.max(cid).alias("_hi"))
    )
    txn_checks = _checks(
        per_txn.join(bridge, TXN, "left").agg(
            n.alias("txns"),
            count_where(F.col("_times") >= 2).alias("mixed"),
            count_where(F.col("_lo").isNull()).alias("none"),
            count_where(F.col("_lo") != F.col("_hi")).alias("several"),
        ),
        ("mixed_times", F.col("mixed"), F.col("txns")),
        ("no_customer", F.col("none"), F.col("txns")),
        ("several_customers", F.col("several"), F.col("txns")),
    )

    links = return_purchase_links(return_rows(transactions), purchase_times(transactions))
    link_checks = _checks(
        links.agg(
            n.alias("returns"),
            count_where(
                F.col("orig_transaction_id").isNotNull() & ~F.col("purchase_found")
            ).alias("dangling"),
            count_where(seconds_between("purchase_time", "return_time") < 0).alias("negative"),
        ),
        ("dangling_links", F.col("dangling"), F.col("returns")),
        ("negative_gaps", F.col("negative"), F.col("returns")),
    )
    order = ["repeated_rows", "key_conflicts", "null_time", "mixed_times", "no_customer",
             "several_customers", "dangling_links", "negative_gaps"]
    out = row_checks.unionByName(txn_checks).unionByName(link_checks)
    return out.select(
        "check", "violations", "checked"
    ).orderBy(F.array_position(F.array(*[F.lit(o) for o in order]), F.col("check")))


def _checks(one_row: DataFrame, *specs) -> DataFrame:
    """Unpack a one-row aggregate into (check, violations, checked) rows."""
    return one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check"),
                        v.cast("bigint").alias("violations"),
                        c.cast("bigint").alias("checked"),
                    )
                    for name, v, c in specs
                ]
            )
        )
    )
