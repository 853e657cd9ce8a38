"""The expiring lookup equals a sequential model of the cache rule."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from models import ttl_periods
from pyspark.sql import functions as F

from keyline.operators.expiring import _period_scan, expiring_lookup
from keyline.plans import events as event_jobs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_expiring_lookup_matches_model(spark):
    rnd = random.Random(3)
    # Made-up events and versions for three services, one of them busy.
    events, versions = [], []
    for i in range(600):
        key = rnd.choice(["svc-a"] * 4 + ["svc-b", "svc-c"])
        events.append((i, key, T0 + dt.timedelta(minutes=rnd.randrange(0, 20 * 24 * 60))))
    for j in range(30):
        key = rnd.choice(["svc-a", "svc-b"])
        token = None if j % 7 == 0 else f"tok-{j}"
        versions.append((j, key, T0 + dt.timedelta(hours=rnd.randrange(-48, 20 * 24)), token))
    # Two versions of one service at the same instant: the greater version id wins.
    versions += [(100, "svc-a", T0 + dt.timedelta(days=5), "tok-100"),
                 (101, "svc-a", T0 + dt.timedelta(days=5), "tok-101")]
    ev = spark.createDataFrame(events, "log_id long, service_key string, received_at timestamp")
    vt = spark.createDataFrame(versions, "version_id long, service_key string, valid_from timestamp, secret_token string")
    ttl = dt.timedelta(hours=24)
    for rows_per_chunk in (2_000_000, 25):
        out = expiring_lookup(ev, vt, "service_key", "received_at", ["log_id"], "valid_from",
                              ["version_id"], "secret_token", ttl.total_seconds(), rows_per_chunk)
        got = {r["log_id"]: (r["looked_up"], r["refreshed"], r["expires_at"]) for r in out.collect()}
        for key in {"svc-a", "svc-b", "svc-c"}:
            mine = sorted((e for e in events if e[1] == key), key=lambda e: (e[2], e[0]))
            periods = ttl_periods([e[2] for e in mine], ttl)
            held = None
            for e, (refreshed, expires) in zip(mine, periods):
                if refreshed:
                    cands = [v for v in versions if v[1] == key and v[2] <= e[2]]
                    held = max(cands, key=lambda v: (v[2], v[0]))[3] if cands else None
                value, flag, exp = got[e[0]]
                assert (value, flag) == (held, refreshed)
                assert exp == expires.astimezone(dt.timezone.utc).replace(tzinfo=None) or exp == expires


def test_periods_run_on_over_batches():
    rnd = random.Random(5)
    # Made-up times, many of them equal or exactly one TTL (10) apart; keys b and d have no value.
    rows = sorted((key, rnd.randrange(120)) for key in "abcde" for _ in range(rnd.randrange(1, 60)))
    want, key, expires, held = [], None, 0, None
    for n, (k, t) in enumerate(rows):
        fresh = k != key or t >= expires
        if fresh:
            key, expires, held = k, t + 10, None if k in "bd" else n
        want.append((fresh, expires, held))
    table = pd.DataFrame({"_key": [k for k, _ in rows], "_us": [t for _, t in rows], "_cur": range(len(rows)),
                          "_cur_null": [k in "bd" for k, _ in rows]})
    for size in (1, 2, 7, 50, len(rows)):
        out = pd.concat(_period_scan(10)(table[at:at + size] for at in range(0, len(rows), size)))
        got = zip(out["_refreshed"], out["_exp_us"], out["_val"], out["_val_null"])
        assert [(f, e, None if null else v) for f, e, v, null in got] == want


def test_refreshes_of_the_stored_events(spark, sf001):
    assert event_jobs.event_ttl_lookup(spark, sf001).where("refreshed").count() == 3128


def test_outcomes_of_the_stored_clicks(spark, sf001):
    got = event_jobs.click_purchase_matching(spark, sf001).groupBy("outcome").agg(F.count("*")).collect()
    assert dict(map(tuple, got)) == {"matched": 891, "timeout": 661}
