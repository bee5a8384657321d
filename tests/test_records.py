"""Prediction records: unrecorded fields, the decision that counts, and rates, on made-up rows."""

import pytest

from returnrisk.operators.records import conform_prediction_records, is_correct, true_return_rate

SCHEMA = """retailer_id string, transaction_id bigint, item_id bigint, return_fraud boolean, model_pred boolean,
    new_pred boolean, num_pur double, num_true_ret double"""


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        ("R03", 1, 51, None, None, None, None, None),
        ("R03", 2, 52, True, None, None, -4.0, 2.0),
        ("R03", 3, 53, None, True, False, 8.0, 6.0),
        ("R07", 3, 53, False, None, True, 4.0, 7.0),
        ("R07", 3, 53, False, None, True, 4.0, 7.0),
    ]
    return conform_prediction_records(spark.createDataFrame(rows, SCHEMA))


def by_item(df, column):
    return sorted((r.retailer_id, r.transaction_id, r[column]) for r in df.collect())


def test_the_newer_decision_counts_where_there_is_one(records):
    assert by_item(is_correct(records), "is_correct") == [
        ("R03", 1, True), ("R03", 2, False), ("R03", 3, True), ("R07", 3, False), ("R07", 3, False),
    ]


def test_rate_needs_purchases_and_may_exceed_one(records):
    got = {(r.retailer_id, r.transaction_id): r.true_return_rate for r in true_return_rate(records).collect()}
    assert got[("R03", 1)] is None
    assert (got[("R03", 3)], got[("R07", 3)]) == (0.75, 1.75)


def test_columns_that_the_log_lacks_read_as_nothing_recorded(records):
    assert {(r.return_rate, r.num_ret, r.amt_ret, r.amount) for r in records.collect()} == {(0.0,) * 4}


def test_a_record_without_its_item_is_refused(spark):
    with pytest.raises(ValueError, match="item_id"):
        conform_prediction_records(spark.sql("select 'R03' as retailer_id, 9L as transaction_id"))
