"""Streaming jobs equal their batch jobs on made-up feeds stored out of event order.

The feeds below are invented for the test: orders and payments for a few order ids, one of
them busy, written in arrival order with rows up to two days late and some rows delivered
twice.  Each stream job replays them in several micro-batches, is stopped, gets the
end-of-input signal and is restarted from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from keyline.plans import comments, orders
from keyline.sources.feeds import read_table
from keyline.sources.schemas import ORDER_FEED, PAYMENT_FEED, SHIPMENT_FEED
from keyline.streaming import jobs
from keyline.streaming.replay import LateDataError, stored_slices

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _feeds(seed=7):
    rnd = random.Random(seed)
    keys = ["ORD-HOT"] * 6 + [f"ORD-{i:03d}" for i in range(25)]
    o, p, s = [], [], []
    eid = 0
    for n in range(400):
        k = rnd.choice(keys)
        t = T0 + dt.timedelta(seconds=rnd.randrange(0, 20 * 86400))
        if rnd.random() < 0.02:
            k = None
        kind = rnd.random()
        eid += 1
        late = dt.timedelta(seconds=rnd.choice([1, 5, 30, 3600, 2 * 86400]))
        arrival = t + late
        if kind < 0.4:
            o.append((arrival, (eid, k, None, "created", "web", 10.0, "EUR", t, arrival, None)))
        elif kind < 0.75:
            # Payments 0-90 s after an order time, so many fall inside or just outside 60 s.
            p.append((arrival, (eid, k, f"PAY-{eid}", "card", 10.0, "EUR", t, arrival)))
        else:
            s.append((arrival, (eid, k, f"SHP-{eid}", "dhl", "w1", 1, t, arrival)))
    # Some orders get a payment at exactly 60 s or at the same instant.
    for arrival, row in list(o)[:40]:
        eid += 1
        gap = dt.timedelta(seconds=rnd.choice([0, 59, 60]))
        p.append((arrival + gap, (eid, row[1], f"PAY-{eid}", "card", 1.0, "EUR", row[7] + gap, arrival + gap)))
    out = []
    for rows in (o, p, s):
        rows.sort(key=lambda x: x[0])
        dup = [r for r in rows[::13]]
        rows = sorted(rows + dup, key=lambda x: x[0])
        out.append([r for _, r in rows])
    return out


def _store(spark, rows, schema, path):
    """Write ``rows`` in order as four files of unequal size, the largest last."""
    cuts = [0, len(rows) // 20, len(rows) // 3, len(rows) // 2, len(rows)]
    files = [spark.createDataFrame(rows[a:b], schema).coalesce(1) for a, b in zip(cuts, cuts[1:])]
    reduce(DataFrame.union, files).write.parquet(path)


def _write(spark, base, o, p, s):
    for name, rows, schema in (("order_feed", o, ORDER_FEED), ("payment_feed", p, PAYMENT_FEED),
                               ("shipment_feed", s, SHIPMENT_FEED)):
        _store(spark, rows, schema, os.path.join(base, f"{name}.parquet"))
    return base


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    return _write(spark, str(tmp_path_factory.mktemp("feeds")), *_feeds())


@pytest.fixture(scope="module")
def late_feed_dir(spark, tmp_path_factory):
    """The same feeds plus one order of the busy key that arrives 18 days after its time."""
    o, p, s = _feeds()
    t = T0 + dt.timedelta(days=1)
    o = o + [(99_999, "ORD-HOT", None, "created", "web", 1.0, "EUR", t, t + dt.timedelta(days=18), None)]
    return _write(spark, str(tmp_path_factory.mktemp("late_feeds")), o, p, s)


def _same(a, b):
    ra = sorted(map(tuple, a.collect()), key=repr)
    rb = sorted(map(tuple, b.select(*a.columns).collect()), key=repr)
    return ra == rb and len(ra) > 0


def test_payment_stream_equals_batch(spark, feed_dir):
    assert _same(jobs.order_payment_matching_stream(spark, feed_dir),
                 orders.order_payment_matching(spark, feed_dir))


def test_shipment_stream_equals_batch(spark, feed_dir):
    assert _same(jobs.order_shipment_matching_stream(spark, feed_dir),
                 orders.order_shipment_matching(spark, feed_dir))


def test_rows_beyond_the_lateness_bound_fail_loudly(spark, late_feed_dir):
    # With a one-hour bound the very late order comes after its key's later rows were released.
    with pytest.raises(LateDataError):
        jobs.order_payment_matching_stream(spark, late_feed_dir, lateness="1 hour")


@pytest.mark.parametrize("rows,slices", [(100, 1), (100, 3), (100, 7), (2, 5), (0, 2)])
def test_slices_follow_the_stored_order(spark, tmp_path, rows, slices):
    path = str(tmp_path / "numbers.parquet")
    _store(spark, [(n,) for n in range(rows)], "n long", path)
    parts = [sorted(r.n for r in part.collect()) for part in stored_slices(spark.read.parquet(path), slices)]
    assert len(parts) == slices
    assert sum(parts, []) == list(range(rows))
    assert max(map(len, parts)) <= rows // slices + 1


def test_replayed_table_equals_the_stored_one(spark, sf0001):
    assert _same(jobs.table_replay_roundtrip(spark, sf0001), read_table(spark, sf0001, "order_feed"))


@pytest.mark.parametrize("stream, taken", [
    (jobs.order_shipment_matching_stream, ["shipment_pair_rows", "waiting_for_shipment"]),
    (jobs.order_payment_matching_stream, ["payment_outcome_rows"]),
    (jobs.order_shipment_handover, ["shipment_pair_rows", "waiting_for_shipment"]),
], ids=["shipments", "payments", "handover"])
def test_events_are_matched_once(spark, sf0001, monkeypatch, stream, taken):
    kept, before = [], len(spark.sparkContext._jsc.getPersistentRDDs())
    for name in taken:
        def watched(annotated, *rest, take=getattr(orders, name)):
            kept.append("InMemoryRelation" in annotated._jdf.queryExecution().withCachedData().toString())
            return take(annotated, *rest)
        monkeypatch.setattr(orders, name, watched)
    stream(spark, sf0001)
    assert kept and all(kept)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before


def test_differences_of_waiting_events(spark):
    # Made up for the test: one event on both sides, one with another time, one without a time.
    schema, day = "order_id string, side string, event_id long, event_ts timestamp", dt.datetime(2026, 1, 1)
    held = spark.createDataFrame([("a", "order", 1, day), ("b", "order", 2, day), ("c", "shipment", 3, None)], schema)
    left = spark.createDataFrame([("a", "order", 1, day), ("b", "order", 2, day + dt.timedelta(1)), ("c", "shipment", 3, None)], schema)
    found = jobs.waiting_differences(held, left)
    assert {(r.order_id, r.event_ts, r.found) for r in found.collect()} == {("b", day, "only in state"), ("b", day + dt.timedelta(1), "only in batch")}
    assert not jobs.waiting_differences(held, held).count()
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2
