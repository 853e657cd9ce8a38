from __future__ import annotations

import datetime as dt
import itertools

import pytest
from models import group_sorted, match_sequence
from pyspark.sql import functions as F

from keyline.operators.matching import annotate_matches, expired_left_rows, matched_pairs
from keyline.operators.timeline import merge_feeds
from keyline.plans import orders as orders_jobs

T0 = dt.datetime(2026, 3, 1)


def _feeds(spark, rows):
    """rows: (key, side, seconds, id). Side 0 rows go to the first feed, side 1 to the second."""
    schema = "k string, event_id long, event_ts timestamp"
    left = spark.createDataFrame(
        [(k, i, T0 + dt.timedelta(seconds=s)) for k, side, s, i in rows if side == 0], schema)
    right = spark.createDataFrame(
        [(k, i, T0 + dt.timedelta(seconds=s)) for k, side, s, i in rows if side == 1], schema)
    return merge_feeds(left, right, ["k"], "event_ts", "event_ts", ["event_id"], ["event_id"])


def _spark_result(spark, rows, timeout, rows_per_chunk):
    ann = annotate_matches(_feeds(spark, rows), ["k"], timeout, rows_per_chunk).cache()
    pairs = {(r["left"]["event_id"], r["right"]["event_id"])
             for r in matched_pairs(ann).collect()}
    expired = {r["left"]["event_id"] for r in expired_left_rows(ann).collect()}
    ann.unpersist()
    return pairs, expired


def _model_result(rows, timeout):
    pairs, expired = set(), set()
    by_key = group_sorted([dict(k=k, side=s, t=t, id=i) for k, s, t, i in rows],
                          lambda r: r["k"], lambda r: (r["t"], r["side"], r["id"]))
    for g in by_key.values():
        p, e = match_sequence([(r["t"], r["side"], r["id"]) for r in g], timeout)
        pairs |= {(a, b) for a, b, *_ in p}
        expired |= {a for a, _ in e}
    return pairs, expired


def _all_sequences(max_len):
    """Every sequence of sides and gaps (0, 59, 60 s) up to max_len, one key each."""
    rows, key, ident = [], 0, 0
    for n in range(1, max_len + 1):
        for sides in itertools.product((0, 1), repeat=n):
            for gaps in itertools.product((0, 59, 60), repeat=n - 1):
                key += 1
                t = 0
                for j, side in enumerate(sides):
                    if j:
                        t += gaps[j - 1]
                    ident += 1
                    rows.append((f"k{key}", side, t, ident))
    return rows


@pytest.mark.parametrize("timeout", [None, 60])
@pytest.mark.parametrize("rows_per_chunk", [2_000_000, 1])
def test_matching_equals_sequential_model(spark, timeout, rows_per_chunk):
    rows = _all_sequences(4)
    assert _spark_result(spark, rows, timeout, rows_per_chunk) == _model_result(rows, timeout)


def test_hot_key_split_equals_unsplit(spark):
    # One long key with a mix of sides and gaps; splitting it into chunks must not matter.
    rows, t = [], 0
    for i in range(400):
        side = (i * 7 + i // 3) % 2
        t += (i * 13) % 70
        rows.append(("hot", side, t, i))
    rows += [("cold", 0, 5, 1000), ("cold", 1, 6, 1001)]
    for timeout in (None, 60):
        want = _model_result(rows, timeout)
        assert _spark_result(spark, rows, timeout, 2_000_000) == want
        assert _spark_result(spark, rows, timeout, 17) == want


def test_examples_from_the_rules(spark):
    # O1 S1 | S1 O1 | O1 O2 S1 | O1 S1 S2 | O1 S1 S2 O2 | O1
    rows = [
        ("a", 0, 0, 1), ("a", 1, 1, 2),
        ("b", 1, 0, 3), ("b", 0, 1, 4),
        ("c", 0, 0, 5), ("c", 0, 1, 6), ("c", 1, 2, 7),
        ("d", 0, 0, 8), ("d", 1, 1, 9), ("d", 1, 2, 10),
        ("e", 0, 0, 11), ("e", 1, 1, 12), ("e", 1, 2, 13), ("e", 0, 3, 14),
        ("f", 0, 0, 15),
    ]
    pairs, _ = _spark_result(spark, rows, None, 2_000_000)
    assert pairs == {(1, 2), (4, 3), (6, 7), (8, 9), (11, 12), (14, 13)}


def test_timeouts_from_the_rules(spark):
    # O@0 P@59 | O@0 P@60 | P@0 O@30 | P@0 | O@0 O@40 | O@0 P@10 O@50 P@70
    rows = [
        ("a", 0, 0, 1), ("a", 1, 59, 2),
        ("b", 0, 0, 3), ("b", 1, 60, 4),
        ("c", 1, 0, 5), ("c", 0, 30, 6),
        ("d", 1, 0, 7),
        ("e", 0, 0, 8), ("e", 0, 40, 9),
        ("f", 0, 0, 10), ("f", 1, 10, 11), ("f", 0, 50, 12), ("f", 1, 70, 13),
    ]
    pairs, expired = _spark_result(spark, rows, 60, 2_000_000)
    assert pairs == {(1, 2), (6, 5), (10, 11), (12, 13)}
    assert expired == {3, 9}


def test_order_jobs_on_tables(spark, sf001):
    """The jobs agree with the sequential model on the stored feeds."""
    orders = orders_jobs.clean_orders(spark, sf001)
    pays = orders_jobs.clean_orders(spark, sf001, "payment_feed")
    ships = orders_jobs.clean_orders(spark, sf001, "shipment_feed")

    def timeline(df, side, extra):
        return [dict(k=r["order_id"], t=r["event_ts"], side=side, id=r["event_id"], x=r[extra])
                for r in df.select("order_id", "event_ts", "event_id", extra).collect()]

    o = timeline(orders, 0, "event_id")
    for other, feed, timeout, job in [
        (ships, "shipment_id", None, orders_jobs.order_shipment_matching),
        (pays, "payment_id", dt.timedelta(seconds=60), orders_jobs.order_payment_matching),
    ]:
        g = group_sorted(o + timeline(other, 1, feed), lambda r: r["k"],
                         lambda r: (r["t"], r["side"], r["id"]))
        want_pairs, want_exp = set(), set()
        for rows in g.values():
            p, e = match_sequence([(r["t"], r["side"], r["id"]) for r in rows], timeout)
            want_pairs |= {(a, b) for a, b, *_ in p}
            want_exp |= {a for a, _ in e}
        out = job(spark, sf001)
        if timeout is None:
            got = {(r[0], r[1]) for r in out.select("order_event_id", "shipment_event_id").collect()}
            assert got == want_pairs
        else:
            got = {(r[0], r[1]) for r in out.where(F.col("outcome") == "matched")
                   .select("order_event_id", "payment_event_id").collect()}
            assert got == want_pairs
            exp = {r[0] for r in out.where(F.col("outcome") == "timeout")
                   .select("order_event_id").collect()}
            assert exp == want_exp
