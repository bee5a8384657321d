"""Accounts joined by chains of shared transactions form one group."""

import random

from returnrisk.operators.linked_accounts import account_groups
from returnrisk.sources.schemas import CUSTOMERS


def test_groups_follow_long_chains_and_stay_within_a_retailer(spark):
    draw = random.Random(8)
    # A chain of 60 accounts in mixed order, a hub with 50 partners, and accounts that stay alone.
    chain = draw.sample(range(1000, 2000), 60)
    pairs = [*zip(chain, chain[1:]), *((5000, 5001 + k) for k in range(50)), (7000, 7000), (7001, None)]
    rows = [(shop, txn, account) for shop in ("R1", "R2") for txn, pair in enumerate(pairs) for account in pair if shop == "R1" or txn % 2]
    found = {(r.retailer_id, r.account): r.group_id for r in account_groups(spark.createDataFrame(rows, CUSTOMERS)).collect()}
    expected = {("R1", a): min(chain) for a in chain} | {("R1", 5000 + k): 5000 for k in range(51)}
    for txn, pair in enumerate(pairs[:-2]):
        if txn % 2:
            low = 5000 if pair[0] == 5000 else min(pair)
            expected |= {("R2", a): low for a in pair}
    assert found == expected
