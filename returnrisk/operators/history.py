"""Customer-history features of each returned item.

History of a return made at ``t``: the same retailer and customer's true
(non-void) returned items made at ``s`` with ``0 < t - s <= 365 days``.
Rows without a customer or time have empty history.  From it:

* ``num_true_ret``: returned items in history;
* ``days_since_last_return``: age of the *oldest* return in history (the
  project's definition), ``days_since_latest_return``: age of the newest;
* ``item_repeat_return_ratio``: history transactions holding this item over
  all history transactions;
* ``return_acceleration``: history transactions aged at most 90 days over
  those aged 90 to 365 days, minus one.

All are differences of cumulative counts along the customer's timeline,
computed by :func:`returnrisk.operators.trailing.cumulative_at` without any
self-join or pair listing.  Distinct transactions are counted as
"transactions whose first true item is at or before hi" minus "transactions
whose last true item is before lo".  That also counts a transaction with items
on both sides of the band and none in it; such gaps between two successive
items go into the timeline as corrections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.constants import HISTORY_DAYS, MICROS_PER_DAY, RECENT_DAYS
from returnrisk.functions.columns import as_micros, cents
from returnrisk.operators.ledger import (
    ROW_KEY,
    TXN,
    classified_returns,
    quick_voids,
    transaction_customers,
)
from returnrisk.operators.trailing import cumulative_at

GROUP = ["retailer_id", "customer_id"]
#: Customers with at most this many returned items have their timeline in one task; those of others are split by time.
ITEMS_IN_TASK = 50_000
HISTORY_COLUMNS = (
    "num_true_ret",
    "days_since_last_return",
    "days_since_latest_return",
    "item_repeat_return_ratio",
    "return_acceleration",
)


def _timed(returns: DataFrame) -> DataFrame:
    return returns.withColumn("ts", as_micros("return_time")).where(F.col("ts").isNotNull())


def history_features(
    transactions: DataFrame,
    customers: DataFrame,
    bucket_micros: int = MICROS_PER_DAY,
    history_days: int = HISTORY_DAYS,
    recent_days: int = RECENT_DAYS,
    columns: Sequence[str] = HISTORY_COLUMNS,
) -> DataFrame:
    """History features for every returned item that has a customer and a time.

    Columns: retailer_id, transaction_id, item_id and those of
    :data:`HISTORY_COLUMNS` named in ``columns``; only the timelines and
    probes that these need are built.  Returned items missing here have empty
    history (0 and NULLs).
    """
    returns = classified_returns(transactions, customers)
    return history_within(returns, bucket_micros, history_days, recent_days, columns)


def history_within(
    returns: DataFrame,
    bucket_micros: int = MICROS_PER_DAY,
    history_days: int = HISTORY_DAYS,
    recent_days: int = RECENT_DAYS,
    columns: Sequence[str] = HISTORY_COLUMNS,
) -> DataFrame:
    """As :func:`history_features`, with history taken from the given rows of ``classified_returns`` alone."""
    # Written once to the checkpoint folder: every lane and probe
    # reads these rows, and the checkpoint keeps them from being re-derived.
    rows = _timed(returns).checkpoint(eager=True)
    large = rows.groupBy(*GROUP).count().where(F.col("count") > ITEMS_IN_TASK).select(*GROUP).checkpoint(eager=True)
    if large.isEmpty():
        return _timeline_features(rows, None, history_days, recent_days, columns)
    few = _timeline_features(rows.join(F.broadcast(large), GROUP, "left_anti"), None, history_days, recent_days, columns)
    many = rows.join(F.broadcast(large), GROUP, "left_semi")
    return few.unionByName(_timeline_features(many, bucket_micros, history_days, recent_days, columns))


def _timeline_features(
    rows: DataFrame, bucket_micros: int | None, history_days: int, recent_days: int, columns: Sequence[str]
) -> DataFrame:
    """History features of ``rows`` from the timelines of their customers, split into buckets unless that is None."""
    year = history_days * MICROS_PER_DAY
    recent = recent_days * MICROS_PER_DAY

    # One marker for the first and one for the last true item of each return
    # transaction (by time, then item), found inside the transaction's own
    # small partition.
    txn = Window.partitionBy(*TXN)
    order_key = F.struct("ts", "item_id")
    marked = rows.where(F.col("is_true_return")).select(
        *GROUP,
        "item_id",
        "ts",
        (order_key == F.min(order_key).over(txn)).cast("long").alias("n_first"),
        (order_key == F.max(order_key).over(txn)).cast("long").alias("n_last"),
        F.lead("ts").over(txn.orderBy("ts", "item_id")).alias("next_ts"),
    )

    # All lookups run in one pass over one timeline table.  Timelines are
    # keyed by (retailer, customer, kind, item): kind 0 is the customer's
    # true returns, kind 1 the same returns on negated time (for "earliest at
    # or after"), and kind 2 the customer's true returns of one item.
    one, zero, none = F.lit(1).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("long")
    t = F.col("ts")

    # Bands of history by age: (name, oldest, newest).  A gap between two items
    # of a transaction spans a band from the time that the earlier item leaves
    # it until the later one enters; the lookup just before t reads the sum.
    bands = [("gap_all", year, 1), ("gap_recent", recent, 1), ("gap_older", year, recent + 1)]
    oldest = "days_since_last_return" in columns
    repeats = "item_repeat_return_ratio" in columns
    by_age = "return_acceleration" in columns

    def lane(kind, item, ts, **values):
        sums = ["n_item", "n_first", "n_last", "n_same", *(name for name, _, _ in bands)]
        return F.struct(
            F.lit(kind).alias("lane_kind"), item.alias("lane_item"), ts.alias("ts"),
            *(values.get(c, zero).alias(c) for c in sums),
            *(values.get(c, none).alias(c) for c in ("latest", "neg_ts")),
        )

    lanes = [lane(0, zero, t, n_item=one, n_first=F.col("n_first"), n_last=F.col("n_last"), latest=t)]
    if oldest:
        lanes.append(lane(1, zero, -t, neg_ts=-t))
    if repeats:
        lanes.append(lane(2, F.col("item_id"), t, n_same=one))
    gaps = []
    for name, old, new in bands:
        leaves, enters = t + old, F.col("next_ts") + new - 1
        gaps += [lane(0, zero, F.when(leaves < enters, at), **{name: n}) for at, n in ((leaves, one), (enters, -one))]
    spanning = F.filter(F.array(*gaps), lambda e: e["ts"].isNotNull())
    timeline = marked.select(*GROUP, F.explode(F.concat(F.array(*lanes), spanning)).alias("e")).select(*GROUP, "e.*")

    def probe(kind, item, at, tag):
        return F.struct(
            F.lit(kind).alias("lane_kind"), item.alias("lane_item"), at.alias("ts"), F.lit(tag).alias("probe")
        )

    item = F.col("item_id")
    lookups = [probe(0, zero, t - 1, 1), probe(0, zero, t - year - 1, 3)]
    if by_age:
        lookups.append(probe(0, zero, t - recent - 1, 2))
    if oldest:
        lookups.append(probe(1, zero, -(t - year), 4))
    if repeats:
        lookups += [probe(2, item, t - 1, 5), probe(2, item, t - year - 1, 6)]
    probes = rows.select(
        *GROUP,
        "transaction_id",
        "item_id",
        F.col("ts").alias("_t0"),
        F.explode(F.array(*lookups)).alias("p"),
    ).select(*GROUP, "p.lane_kind", "p.lane_item", "p.ts", "transaction_id", "item_id", "_t0", "p.probe")
    got = cumulative_at(
        timeline,
        probes,
        [*GROUP, "lane_kind", "lane_item"],
        sums=["n_item", "n_first", "n_last", "n_same", *(name for name, _, _ in bands)],
        maxes=["latest", "neg_ts"],
        bucket_micros=bucket_micros,
    )

    def at(probe_no: int, column: str):
        return F.max(F.when(F.col("probe") == probe_no, F.col(column)))

    wide = got.groupBy(*ROW_KEY).agg(
        F.max("_t0").alias("ts"),
        (at(1, "n_item") - at(3, "n_item")).alias("num_true_ret"),
        (at(1, "n_first") - at(3, "n_last") - at(1, "gap_all")).alias("_txns"),
        (at(1, "n_first") - at(2, "n_last") - at(1, "gap_recent")).alias("_recent"),
        (at(2, "n_first") - at(3, "n_last") - at(1, "gap_older")).alias("_older"),
        (at(5, "n_same") - at(6, "n_same")).alias("_same_item"),
        at(1, "latest").alias("_latest"),
        (-at(4, "neg_ts")).alias("_earliest"),
    )
    days = F.lit(float(MICROS_PER_DAY))
    has_history = F.col("num_true_ret") > 0
    return wide.select(
        *ROW_KEY,
        F.col("num_true_ret").cast("long").alias("num_true_ret"),
        F.when(has_history, (F.col("ts") - F.col("_earliest")) / days).alias("days_since_last_return"),
        F.when(has_history, (F.col("ts") - F.col("_latest")) / days).alias("days_since_latest_return"),
        F.try_divide(
            F.col("_same_item").cast("double"), F.when(F.col("_txns") > 0, F.col("_txns")).cast("double")
        ).alias("item_repeat_return_ratio"),
        (
            F.try_divide(F.col("_recent").cast("double"), F.when(F.col("_older") > 0, F.col("_older")).cast("double"))
            - 1
        ).alias("return_acceleration"),
    ).select(*ROW_KEY, *columns)


def history_for_all_returns(
    transactions: DataFrame, customers: DataFrame, columns: Sequence[str] = HISTORY_COLUMNS, **kw
) -> DataFrame:
    """History features, those named in ``columns``, for every returned item in the ledger.

    Items without a customer or time get 0 and NULLs.
    """
    from returnrisk.operators.ledger import return_rows

    feats = history_features(transactions, customers, columns=columns, **kw)
    keys = return_rows(transactions).select(*ROW_KEY)
    return keys.join(feats, ROW_KEY, "left").select(
        *ROW_KEY,
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) if c == "num_true_ret" else F.col(c) for c in columns),
    )


def _ledger_with_customer(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct ledger rows with a customer and a time, as timeline events."""
    rows = transactions.select(*TXN, "item_id", "sale", "transaction_time", "amount").distinct()
    return (
        rows.join(transaction_customers(customers), TXN, "inner")
        .withColumn("ts", as_micros("transaction_time"))
        .where(F.col("ts").isNotNull())
        .checkpoint(eager=True)
    )


def _window_probes(rows: DataFrame, payload, year: int) -> DataFrame:
    """Two probes per row: at t (inclusive end) and just before t - year."""
    t = F.col("ts")
    p = F.explode(
        F.array(
            F.struct(t.alias("ts"), F.lit(1).alias("probe")),
            F.struct((t - year - 1).alias("ts"), F.lit(2).alias("probe")),
        )
    )
    return rows.select(*GROUP, *payload, p.alias("p")).select(*GROUP, "p.ts", *payload, "p.probe")


def num_true_ret_inclusive(
    transactions: DataFrame,
    customers: DataFrame,
    bucket_micros: int = MICROS_PER_DAY,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """True returned items in ``[t - 365 days, t]``, on every ledger row.

    The documented variant: a true return counts itself and same-instant
    true returns; purchases and voids count only others.
    """
    year = history_days * MICROS_PER_DAY
    ledger = _ledger_with_customer(transactions, customers)
    truth = quick_voids(transactions).where(F.col("is_true_return")).select(*ROW_KEY)
    events = (
        ledger.where(F.col("sale") == "N")
        .join(truth, ROW_KEY, "left_semi")
        .select(*GROUP, "ts", F.lit(1).cast("long").alias("n_true"))
    )
    payload = [*TXN[1:], "item_id", "sale"]
    probes = _window_probes(ledger, payload, year)
    got = cumulative_at(events, probes, GROUP, sums=["n_true"], bucket_micros=bucket_micros)
    return got.groupBy("retailer_id", "transaction_id", "item_id", "sale", "customer_id").agg(
        (
            F.max(F.when(F.col("probe") == 1, F.col("n_true")))
            - F.max(F.when(F.col("probe") == 2, F.col("n_true")))
        )
        .cast("long")
        .alias("num_true_ret")
    )


def trailing_base_features(
    transactions: DataFrame,
    customers: DataFrame,
    bucket_micros: int = MICROS_PER_DAY,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Recompute the four upstream 365-day features from the ledger.

    For each returned item with a customer and time, over the customer's
    distinct ledger rows in ``[t - 365 days, t]``: items bought, items
    returned (voids included), dollars returned and dollars returned over
    dollars bought.  Money is summed in integer cents.
    """
    year = history_days * MICROS_PER_DAY
    ledger = _ledger_with_customer(transactions, customers)
    is_pur = F.col("sale") == "Y"
    is_ret = F.col("sale") == "N"
    events = ledger.select(
        *GROUP,
        "ts",
        is_pur.cast("long").alias("n_pur"),
        is_ret.cast("long").alias("n_ret"),
        F.when(is_ret, cents("amount")).alias("c_ret"),
        F.when(is_pur, cents("amount")).alias("c_pur"),
    )
    returns = ledger.where(is_ret)
    payload = ["transaction_id", "item_id"]
    got = cumulative_at(
        events, _window_probes(returns, payload, year), GROUP, sums=["n_pur", "n_ret", "c_ret", "c_pur"],
        bucket_micros=bucket_micros,
    )

    def window_total(c):
        return F.max(F.when(F.col("probe") == 1, F.col(c))) - F.max(F.when(F.col("probe") == 2, F.col(c)))

    agg = got.groupBy(*ROW_KEY).agg(
        window_total("n_pur").alias("num_pur"),
        window_total("n_ret").alias("num_ret"),
        window_total("c_ret").alias("_c_ret"),
        window_total("c_pur").alias("_c_pur"),
    )
    return agg.select(
        *ROW_KEY,
        F.col("num_pur").cast("long").alias("num_pur"),
        F.col("num_ret").cast("long").alias("num_ret"),
        (F.col("_c_ret") / 100.0).alias("amt_ret"),
        F.try_divide(F.col("_c_ret").cast("double"), F.when(F.col("_c_pur") != 0, F.col("_c_pur")).cast("double")).alias(
            "return_rate"
        ),
    )
