"""Receiptless returns take purchases as a plain walk through each customer's events does."""

import datetime
import random

from returnrisk.operators import receiptless
from returnrisk.sources.schemas import CUSTOMERS, TRANSACTIONS

START = datetime.datetime(2021, 1, 1)


def _plain(rows, owners):
    """Each return in turn looks through all purchases for the latest that is left."""
    named = {(r[0], r[5], r[3]) for r in rows if r[4] == "N" and r[5] is not None}
    back = {r[:4] for r in rows if r[4] == "N" and r[5] is None and r[2] and owners.get(r[:2])}
    left = {r[:4] for r in rows if r[4] == "Y" and r[2] and owners.get(r[:2]) and (r[0], r[1], r[3]) not in named}
    found = {}
    for row in sorted(back, key=lambda r: (r[2], r[1])):
        able = [p for p in left if p[0] == row[0] and p[3] == row[3] and owners[p[:2]] == owners[row[:2]] and p[2] < row[2]]
        best = max(able, key=lambda p: (p[2], p[1]), default=None)
        left.discard(best)
        gap = best and int((row[2] - best[2]).total_seconds())
        found[row[0], row[1], row[3]] = (best and best[1], best and best[2], gap, best is not None and gap < 300)
    return found


def test_matches_equal_a_plain_walk(spark):
    draw = random.Random(4)
    rows, owners = [], {}
    for txn in range(1500):
        shop, day = draw.choice(["R1", "R2"]), draw.choice([0.001, 1, 40])
        at = START + datetime.timedelta(days=day * draw.randrange(30)) if draw.random() > 0.03 else None
        sale = draw.choice("YYN")
        named = draw.randrange(txn + 1) if sale == "N" and draw.random() < 0.2 else None
        rows += [(shop, txn, at, draw.randrange(3), sale, named, 1.0)] * draw.choice([1, 1, 2])
        owners[shop, txn] = draw.choice([None, 1, 1, 1, 2, 3])
    ledger = spark.createDataFrame(rows, TRANSACTIONS).repartition(5)
    bridge = spark.createDataFrame([(*k, c) for k, c in owners.items()], CUSTOMERS)
    found = receiptless.match_receiptless_returns(ledger, bridge).collect()
    expected = _plain(rows, owners)
    assert len(found) == len(expected) and sum(r.purchase_time is not None for r in found) > 100
    assert {tuple(r)[:3]: tuple(r)[5:] for r in found} == expected
