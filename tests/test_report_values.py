"""Reports and comment maps against plain Python folds over the stored feeds."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import defaultdict

import pytest

from keyline.plans import comments, credentials, orders, quality
from keyline.sources.feeds import read_table


def stored(spark, base_dir, feed):
    """A feed's rows, each event once."""
    return list({r["event_id"]: r for r in read_table(spark, base_dir, feed).collect()}.values())


def utc_day(time):
    return time.astimezone(dt.timezone.utc).date()


def by_key(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def within_one_percent(values, share, quantile):
    """Whether ``quantile`` is one of the sorted values, at a rank within 1% of the exact one."""
    exact, slack = math.ceil(share * len(values)), max(1, 0.01 * len(values))
    first, last = bisect.bisect_left(values, quantile - 1e-9) + 1, bisect.bisect_right(values, quantile + 1e-9)
    return first <= last and first - slack <= exact <= last + slack


def profile_of(row):
    return (None, None, None) if row is None else (row["event_id"], row["name"], row["age"])


@pytest.fixture(scope="module")
def timelines(spark, sf0001):
    users = defaultdict(list)
    for side, feed in enumerate(("profile_feed", "comment_feed")):
        for r in stored(spark, sf0001, feed):
            if r["user_id"] is not None and r["event_ts"] is not None:
                users[r["user_id"]].append((r["event_ts"], side, r["event_id"], r))
    return {user: sorted(rows, key=lambda x: x[:3]) for user, rows in users.items()}


def test_comment_maps_and_profiles(spark, sf0001, timelines):
    running, final = {}, {}
    for user, rows in timelines.items():
        maps, profile = defaultdict(dict), None
        for _, side, event_id, r in rows:
            if side:
                if r["sequence_num"] is not None:
                    maps[r["comment_code"]][r["sequence_num"]] = event_id
                running[event_id,] = ("comment", user, dict(maps[r["comment_code"]]), profile_of(profile))
            else:
                profile = r
                running[event_id,] = ("profile", user, {}, profile_of(profile))
        for code, entries in maps.items():
            final[user, code] = (entries, len(entries), profile_of(profile))
    profile_cols = ("profile_event_id", "profile_name", "profile_age")
    got = by_key(comments.comment_profile_join(spark, sf0001), "event_id")
    assert {k: (r["kind"], r["user_id"], r["comments"], tuple(r[c] for c in profile_cols)) for k, r in got.items()} == running
    got = by_key(comments.comment_thread_snapshot(spark, sf0001), "user_id", "comment_code")
    assert {k: (r["comments"], r["entries"], tuple(r[c] for c in profile_cols)) for k, r in got.items()} == final


def test_fulfilment_counts_matches_and_timeouts(spark, sf0001):
    want = {}
    for r in stored(spark, sf0001, "order_feed"):
        if r["order_id"] is not None and r["event_ts"] is not None:
            want.setdefault((r["order_id"],), [[], 0, 0, 0])[0].append(r["event_ts"])
    for r in orders.order_payment_matching(spark, sf0001).collect():
        want[r["order_id"],][1 if r["outcome"] == "matched" else 2] += 1
    for r in orders.order_shipment_matching(spark, sf0001).collect():
        want[r["order_id"],][3] += 1
    got = by_key(orders.order_fulfilment_status(spark, sf0001), "order_id")
    assert {k: tuple(r)[1:] for k, r in got.items()} == {
        k: (len(t), min(t), max(t), paid, late, sent, paid > 0, sent > 0) for k, (t, paid, late, sent) in want.items()
    }


def test_refreshes_per_service_and_day(spark, sf0001):
    want = defaultdict(lambda: [0, 0, 0])
    for r in credentials.credential_cache_enrichment(spark, sf0001).collect():
        row = want[r["service_key"], utc_day(r["received_at"])]
        row[0] += 1
        row[1] += r["refreshed"]
        row[2] += r["secret_token"] is None
    got = by_key(credentials.credential_refresh_daily(spark, sf0001), "service_key", "day")
    assert {k: list(r)[2:] for k, r in got.items()} == dict(want)


def test_distinct_customers_are_close(spark, sf001):
    days = defaultdict(list)
    for r in stored(spark, sf001, "order_feed"):
        if r["event_ts"] is not None:
            days[utc_day(r["event_ts"]),].append(r["customer_id"])
    got = by_key(quality.distinct_customers_daily_approx(spark, sf001), "day")
    assert set(got) == set(days)
    for day, customers in days.items():
        exact = len(set(customers) - {None})
        assert got[day]["events"] == len(customers)
        assert abs(got[day]["est_customers"] - exact) <= 0.05 * exact


def test_delay_quantiles(spark, sf001):
    got = by_key(quality.arrival_delay_quantiles_approx(spark, sf001), "feed")
    for feed in quality.ARRIVAL_FEEDS:
        rows = [r for r in stored(spark, sf001, feed) if r["event_ts"] is not None]
        delays = sorted((r["ingest_ts"] - r["event_ts"]).total_seconds() for r in rows)
        assert got[feed,]["events"] == len(delays)
        assert all(within_one_percent(delays, int(q[1:]) / 100, got[feed,][q]) for q in ("p50", "p95", "p99"))
    channel = {r["event_id"]: r["channel"] for r in stored(spark, sf001, "order_feed")}
    delays = defaultdict(list)
    for r in orders.order_payment_matching(spark, sf001).where("outcome = 'matched'").collect():
        delays[channel[r["order_event_id"]],].append((r["payment_ts"] - r["order_ts"]).total_seconds())
    got = by_key(orders.payment_delay_quantiles_approx(spark, sf001), "channel")
    assert set(got) == set(delays)
    for key, values in delays.items():
        values.sort()
        assert got[key]["pairs"] == len(values)
        assert all(within_one_percent(values, int(q[1:]) / 100, got[key][q]) for q in ("p50", "p90", "p99"))
