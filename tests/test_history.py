"""Validity periods, backlog and outdated secrets against plain models."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keyline.operators.periods import validity_periods
from keyline.plans.credentials import outdated_uses
from keyline.plans.orders import backlog_by_day, match_shipments

START = dt.datetime(2026, 3, 1)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


@pytest.mark.parametrize("rows_per_chunk", [2_000_000, 4])
def test_periods(spark, rows_per_chunk):
    # Made-up profile versions with ties, copies and returning states.
    draw = random.Random(rows_per_chunk)
    rows = [(draw.choice([1, 2, None]), at(draw.randint(0, 40)), k, draw.choice(["a", "A", None]), draw.choice([1, None])) for k in range(160)]
    rows += rows[:20]
    want = []
    for user in (1, 2, None):
        last = {}
        for row in sorted((r for r in rows if r[0] == user), key=lambda r: r[1:3]):
            last[row[1]] = row[3:]
        starts = []
        for t, state in last.items():
            if not starts or starts[-1][1] != state:
                starts.append((t, state))
        for (t, state), following in zip(starts, [*starts[1:], (None,)]):
            want.append((user, t, following[0], *state))
    df = spark.createDataFrame(rows, "user_id long, event_ts timestamp, event_id long, name string, age int")
    if rows_per_chunk < 100:
        df, want = df.where("user_id is not null"), [w for w in want if w[0] is not None]
    got = validity_periods(df, ["user_id"], "event_ts", ["event_id"], ["name", "age"], rows_per_chunk).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_backlog_without_events(spark):
    orders = spark.createDataFrame([], "order_id string, event_ts timestamp, event_id long, channel string")
    shipments = spark.createDataFrame([], "order_id string, event_ts timestamp, event_id long, shipment_id string")
    assert backlog_by_day(match_shipments(orders, shipments)).collect() == []


@pytest.mark.parametrize("rows_per_chunk", [2_000_000, 10])
def test_outdated_secrets(spark, rows_per_chunk):
    # Made-up services whose secrets rotate, some before their first log line and some at one instant.
    draw = random.Random(9)
    versions = [(k, draw.choice("abc"), at(draw.choice([-5, 3, 20, 30, 30, 47, 61.5])), draw.choice(["x", None])) for k in range(14)]
    log = [(k, draw.choice("abcd"), at(draw.randint(0, 800) / 10)) for k in range(150)]
    want = []
    for service in "abcd":
        own = sorted((v[2], v[0]) for v in versions if v[1] == service)
        until = None
        for log_id, _, t in sorted((r for r in log if r[1] == service), key=lambda r: (r[2], r[0])):
            current = max((v for v in own if v[0] <= t), default=(None, None))[1]
            if until is None or t >= until:
                start, until, used = t, t + dt.timedelta(hours=24), current
            newer = [v[0] for v in own if start < v[0] <= t]
            if newer:
                want.append((log_id, service, t, used, current, (t - min(newer)).total_seconds()))
    got = outdated_uses(
        spark.createDataFrame(log, "log_id long, service_key string, received_at timestamp"),
        spark.createDataFrame(versions, "version_id long, service_key string, valid_from timestamp, secret_token string"),
        rows_per_chunk=rows_per_chunk,
    ).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)
