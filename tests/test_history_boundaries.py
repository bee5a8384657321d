"""History features on a hand-made ledger that sits on every boundary."""

import datetime as dt

import pytest

from returnrisk.operators import history
from returnrisk.operators.history import history_features, num_true_ret_inclusive
from returnrisk.sources.schemas import CUSTOMERS, TRANSACTIONS


def ts(s):
    return dt.datetime.fromisoformat(s)


PURCHASES = [
    ("A", 1, "2021-01-01 10:00:00", 10),
    ("A", 1, "2021-01-01 10:00:00", 11),
    ("A", 1, "2021-01-01 10:00:00", 12),
    ("A", 2, "2021-06-01 09:00:00", 10),
]
# (retailer, txn, time, item, orig)
RETURNS = [
    ("A", 101, "2021-01-01 10:04:59", 12, 1),
    ("A", 102, "2021-01-01 10:05:00", 10, 1),
    ("A", 102, "2021-01-01 10:05:00", 11, 1),
    ("A", 103, "2021-04-01 10:05:00", 13, None),
    ("A", 104, "2021-05-31 10:05:00", 10, 2),
    ("A", 105, "2022-01-01 10:05:00", 10, 999),
    ("A", 106, "2022-01-01 10:05:01", 10, None),
    ("B", 105, "2022-01-01 10:06:00", 10, None),
]
# key -> (F1, F2, F3, F4, F5, F6)
EXPECTED = {
    ("A", 101, 12): (0, None, None, None, 0, None),
    ("A", 102, 10): (0, None, None, None, 2, None),
    ("A", 102, 11): (0, None, None, None, 2, None),
    ("A", 103, 13): (2, 90.0, 0.0, None, 3, 90.0),
    ("A", 104, 10): (3, 150.0, 0.5, 0.0, 3, 60.0),
    ("A", 105, 10): (3, 365.0, 0.5, -1.0, 4, 275.0),
    ("A", 106, 10): (2, 275 + 1 / 86400, 0.5, 0.0, 3, 1 / 86400),
    ("B", 105, 10): (0, None, None, None, 1, None),
}


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(r, t, ts(s), i, "Y", None, 10.0) for r, t, s, i in PURCHASES]
    rows += [(r, t, ts(s), i, "N", o, 5.0) for r, t, s, i, o in RETURNS]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    txns = {(r[0], r[1]) for r in rows}
    cu = spark.createDataFrame([(r, t, 1) for r, t in sorted(txns)], CUSTOMERS)
    return tx, cu


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_history_features_on_boundaries(ledger):
    tx, cu = ledger
    got = {
        (r.retailer_id, r.transaction_id, r.item_id): r
        for r in history_features(tx, cu).collect()
    }
    assert set(got) == set(EXPECTED)
    for key, (f1, f2, f3, f4, _, f6) in EXPECTED.items():
        r = got[key]
        assert r.num_true_ret == f1, key
        assert close(r.days_since_last_return, f2), key
        assert close(r.item_repeat_return_ratio, f3), key
        assert close(r.return_acceleration, f4), key
        assert close(r.days_since_latest_return, f6), key


def test_inclusive_count_counts_itself(ledger):
    tx, cu = ledger
    got = {
        (r.retailer_id, r.transaction_id, r.item_id): r.num_true_ret
        for r in num_true_ret_inclusive(tx, cu).where("sale = 'N'").collect()
    }
    for key, exp in EXPECTED.items():
        assert got[key] == exp[4], key


def test_bucket_width_does_not_change_results(ledger):
    tx, cu = ledger
    day = 86_400_000_000
    cols = ["retailer_id", "transaction_id", "item_id", "num_true_ret", "days_since_last_return",
            "item_repeat_return_ratio", "return_acceleration", "days_since_latest_return"]
    base = sorted(tuple(r) for r in history_features(tx, cu).select(*cols).collect())
    for width in (1_000_000, 30 * day, 4000 * day):
        other = sorted(tuple(r) for r in history_features(tx, cu, bucket_micros=width).select(*cols).collect())
        assert other == base


def test_later_returns_never_change_earlier_rows(ledger, spark):
    tx, cu = ledger
    cut = ts("2021-05-01 00:00:00")
    early = history_features(tx.where(tx.transaction_time < cut), cu).collect()
    full = {(r.retailer_id, r.transaction_id, r.item_id): r for r in history_features(tx, cu).collect()}
    for r in early:
        assert tuple(r) == tuple(full[(r.retailer_id, r.transaction_id, r.item_id)])


def test_transaction_with_items_on_both_sides_of_the_window(spark):
    """Such a transaction has nothing in the window, so it is not history there."""
    day0 = ts("2020-01-01 12:00:00")
    rows = [("A", txn, day0 + dt.timedelta(days=d), item, "N", None, 5.0) for txn, d, item in [(1, 0, 10), (1, 400, 11), (2, 380, 12)]]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    cu = spark.createDataFrame([("A", 1, 1), ("A", 2, 1)], CUSTOMERS)
    got = {r.item_id: r for r in history_features(tx, cu).collect()}
    assert (got[12].num_true_ret, got[12].item_repeat_return_ratio, got[12].return_acceleration) == (0, None, None)
    assert (got[11].num_true_ret, got[11].item_repeat_return_ratio, got[11].return_acceleration) == (1, 0.0, None)


@pytest.mark.parametrize("in_task, split", [(0, True), (1, True), (1000, False)])
def test_only_timelines_of_large_customers_are_split_by_time(ledger, monkeypatch, in_task, split):
    tx, cu = ledger
    base = sorted(map(str, history_features(tx, cu).collect()))
    widths = []
    whole = history.cumulative_at

    def remember(*args, **options):
        widths.append(options["bucket_micros"])
        return whole(*args, **options)

    monkeypatch.setattr(history, "cumulative_at", remember)
    monkeypatch.setattr(history, "ITEMS_IN_TASK", in_task)
    assert sorted(map(str, history_features(tx, cu, bucket_micros=1_000_000).collect())) == base
    assert widths == ([None, 1_000_000] if split else [None])
