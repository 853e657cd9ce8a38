"""Payment accounts and late settlements against a walk through every order's events."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from keyline.plans import orders

MINUTE = dt.timedelta(seconds=60)


@pytest.fixture(scope="module")
def walked(spark, sf0001):
    """(side, event_id) to the account of every stored event, from a walk in time order."""
    deliveries, events, accounts = Counter(), defaultdict(set), {}
    for side, name in enumerate(("order_feed", "payment_feed")):
        for r in spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).collect():
            deliveries[side, r.event_id] += 1
            if r.order_id is None or r.event_ts is None:
                accounts[side, r.event_id] = (r.order_id, r.event_ts, "rejected", None, None)
            else:
                events[r.order_id].add((r.event_ts, side, r.event_id))
    for order, rows in events.items():
        waiting = None

        def end(fate, partner, at):
            accounts[waiting[1], waiting[2]] = (order, waiting[0], fate, partner, at)

        for row in sorted(rows):
            if waiting and row[0] >= waiting[0] + MINUTE:
                end("timeout", None, waiting[0] + MINUTE)
                waiting = None
            if waiting and waiting[1] != row[1]:
                end("matched", row[2], row[0])
                accounts[row[1], row[2]] = (order, row[0], "matched", waiting[2], row[0])
                waiting = None
            else:
                if waiting:
                    end("replaced", row[2], row[0])
                waiting = row
        if waiting:
            end("timeout", None, waiting[0] + MINUTE)
    return accounts, deliveries


def test_accounts(spark, sf0001, walked):
    accounts, deliveries = walked
    got = {(r.side != "order", r.event_id): r for r in orders.order_payment_accounting(spark, sf0001).collect()}
    assert {k: tuple(r)[2:4] + tuple(r)[5:] for k, r in got.items()} == accounts
    assert all(r.deliveries == deliveries[k] for k, r in got.items())
    assert {a[2] for a in accounts.values()} == {"rejected", "matched", "replaced", "timeout"}


def test_settlements(spark, sf0001, walked):
    accounts, _ = walked
    want = {event: [a[0], event, a[1], a[4], None, None] for (side, event), a in accounts.items() if side == 0 and a[2] == "timeout"}
    alerts = defaultdict(list)
    for row in want.values():
        alerts[row[0]].append((row[3], row[1]))
    for (side, event), a in sorted(accounts.items(), key=lambda x: (str(x[1][1]), x[0])):
        if side == 1 and a[2] in ("timeout", "replaced"):
            before = [x for x in alerts[a[0]] if x[0] <= a[1]]
            if before and want[max(before)[1]][4] is None:
                want[max(before)[1]][4:] = [event, a[1]]
    for rows_per_chunk in (2_000_000, 25):
        table = spark.read.parquet(os.path.join(sf0001, "payment_feed.parquet"))
        got = orders.late_settlements(orders.order_payment_accounting(spark, sf0001), table, rows_per_chunk).drop("payment_id").collect()
        assert sorted(map(list, got)) == sorted(want.values())
    assert any(row[4] for row in want.values())
