"""Streams handle rows in event order, in whatever order the tables are stored."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyline.plans import comments, orders
from keyline.streaming import jobs

TABLES = ["order_feed", "payment_feed", "shipment_feed", "profile_feed", "comment_feed", "kv_feed", "student_feed", "school_feed", "device_log",
          "credential_versions"]


@pytest.fixture(scope="module")
def shuffled(spark, sf0001, tmp_path_factory):
    """Stored feeds with their rows in any order, up to four weeks behind the newest."""
    base = str(tmp_path_factory.mktemp("shuffled"))
    for name in TABLES:
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        rows.orderBy(F.xxhash64(rows.columns[0])).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_handover_in_any_stored_order(spark, shuffled):
    want = orders.order_shipment_matching(spark, shuffled)
    got = jobs.order_shipment_handover(spark, shuffled).select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_waiting_events_in_any_stored_order(spark, shuffled):
    last = orders.shipping_backlog_daily(spark, shuffled).orderBy(F.desc("day")).first()
    assert jobs.waiting_state_audit(spark, shuffled).count() == last.waiting_orders + last.waiting_shipments
