"""Replays in arrival order, their late rows, and the handover from a batch run to a stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keyline.plans import orders
from keyline.streaming import arrival, jobs

FEEDS = ["order_feed", "payment_feed", "shipment_feed"]


@pytest.fixture(scope="module")
def scattered(spark, sf0001, tmp_path_factory):
    """The stored feeds in several files of unequal size, with rows in any order."""
    base = str(tmp_path_factory.mktemp("scattered"))
    for name in FEEDS:
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).orderBy(F.xxhash64("event_id"))
        rows.repartition(5, F.expr("pmod(event_id, 11) % 5")).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_positions_survive_a_restart(spark, scattered, scratch):
    want = []
    for nth, name in enumerate(FEEDS):
        for r in spark.read.parquet(os.path.join(scattered, f"{name}.parquet")).select("ingest_ts", "event_id", "order_id", "event_ts").collect():
            want.append((r.ingest_ts, nth, r.event_id, name, r.order_id, r.event_ts))
    want.sort(key=lambda r: r[:3])
    span = dt.timedelta(days=7)
    part = arrival.arrival_order_replay(spark, scattered, span, scratch, spans=2)
    assert 0 < part.count() < len(want)
    got = arrival.arrival_order_replay(spark, scattered, span, scratch).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, len(want) + 1))
    assert [(r.ingest_ts, r.feed, r.event_id, r.order_id, r.event_ts) for r in got] == [(t, f, e, o, ts) for t, _, e, f, o, ts in want]


def test_late_rows(spark, scattered, scratch):
    want, late = [], 0
    bound = dt.timedelta(hours=3)
    for name in FEEDS:
        days = {}
        for r in spark.read.parquet(os.path.join(scattered, f"{name}.parquet")).where("event_ts is not null").collect():
            days.setdefault(r.ingest_ts.date(), {})[r.event_id] = r.event_ts
        newest = None
        for day, events in sorted(days.items()):
            times = list(events.values())
            mark = newest and newest - bound
            behind = sum(t < mark for t in times) if mark else 0
            late += behind
            want.append((name, day, len(times), mark, behind, max(0.0, (newest - min(times)).total_seconds()) if newest else 0.0))
            newest = max([*times, newest] if newest else times)
    arrival.stream_late_row_report(spark, scattered, bound, scratch, spans=9)
    got = arrival.stream_late_row_report(spark, scattered, bound, scratch)
    assert sorted(map(tuple, got.collect())) == sorted(want, key=lambda r: r[:2])
    assert late and spark.read.parquet(os.path.join(scratch, "late")).count() == late


@pytest.mark.parametrize("cutover", [dt.datetime(2026, 3, 15), dt.datetime(2025, 1, 1), dt.datetime(2027, 1, 1)])
def test_handover_changes_no_pair(spark, sf0001, cutover):
    cutover = cutover.replace(tzinfo=dt.timezone.utc)
    got = jobs.order_shipment_handover(spark, sf0001, cutover=cutover).collect()
    want = orders.order_shipment_matching(spark, sf0001).collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted(map(tuple, want))
    before = cutover.replace(tzinfo=None)
    assert all((r.phase == "history") == (r.matched_at < before) for r in got)


def test_stored_state_equals_the_batch_backlog(spark, sf0001):
    held = jobs.waiting_state_audit(spark, sf0001).collect()
    last = orders.shipping_backlog_daily(spark, sf0001).orderBy(F.desc("day")).first()
    assert len({r.order_id for r in held}) == len(held)
    assert [sum(r.side == side for r in held) for side in ("order", "shipment")] == [last.waiting_orders, last.waiting_shipments]
