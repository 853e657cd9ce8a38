from __future__ import annotations

import datetime as dt

from keyline.operators.timers import stale_timer_matches
from keyline.plans import risk

EPOCH = dt.datetime(1970, 1, 1)


def at(seconds):
    """The arrival clock in these rows counts seconds from the epoch."""
    return EPOCH + dt.timedelta(seconds=seconds)


def _arrivals(spark, rows):
    # rows: (key, seconds, side, event id); payments carry a made-up reference
    data = [(k, int(s * 1_000_000), side, i, f"PAY-{i}" if side == 1 else None) for k, s, side, i in rows]
    return spark.createDataFrame(data, "k string, us long, side int, eid long, ref string")


def test_stale_timers_follow_the_original_behaviour(spark):
    rows = [
        ("a", 0, 0, 1), ("a", 59, 1, 2),          # matched
        ("b", 0, 0, 3), ("b", 60, 1, 4),          # the timer at 60 fires first: alert, payment waits
        ("c", 0, 0, 5), ("c", 40, 0, 6),          # the first order's timer expires the second at 60
        ("d", 0, 1, 7), ("d", 30, 0, 8),          # payment first, then matched
        ("e", 0, 1, 9),                           # orphan payment expires silently
    ]
    out = {(r["key"], r["outcome"], r["left_id"], r["right_id"], r["at"].replace(tzinfo=None))
           for r in stale_timer_matches(_arrivals(spark, rows)).collect()}
    assert ("a", "matched", 1, 2, at(59)) in out
    assert ("b", "timeout", 3, None, at(60)) in out
    assert ("c", "timeout", 6, None, at(60)) in out
    assert ("d", "matched", 8, 7, at(30)) in out
    assert len(out) == 4


def test_classifier_scores_every_order_and_reports_held_out_accuracy(spark, sf001):
    scored = risk.unpaid_order_classifier(spark, sf001).cache()
    orders = risk.clean_orders(spark, sf001).count()
    assert scored.count() == orders
    metrics = risk.held_out_metrics(scored)
    majority = max(metrics["positive_rate"], 1 - metrics["positive_rate"])
    assert metrics["accuracy"] >= majority - 0.02
    assert 0.0 <= metrics["auc"] <= 1.0
    scored.unpersist()
