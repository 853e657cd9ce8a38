"""Archiving of idle keys against a plain model."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from keyline.sources.schemas import SCHEMAS
from keyline.streaming import idle as jobs
from keyline.streaming.idle import answers, idle_key_archiving


def test_odd_rows_and_how_often_they_are_read(spark, scratch, monkeypatch):
    # Made up for the test: a copy, a null key, a null entry name, a put without a value, an entry removed again.
    day = [dt.datetime(2026, 1, d) for d in range(1, 12)]
    changes = [(1, "a", "x", "put", day[0]), (1, "a", "x", "put", day[0]), (2, None, "x", "put", day[0]), (3, "a", None, "put", day[2]),
               (4, "b", "y", "put", day[1]), (5, "b", "y", "remove", day[1]), (6, "a", "x", "get", day[9])]
    named = [dict(zip(["event_id", "rec_key", "map_key", "op", "event_ts"], c)) for c in changes]
    schema = SCHEMAS["kv_feed"]
    spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in named], schema).write.parquet(os.path.join(scratch, "kv_feed.parquet"))
    kept = []

    def watched(rows, *rest, scan=jobs.running_scan):
        read = rows._jdf.queryExecution().withCachedData().collectLeaves()
        kept.append([read.apply(i).nodeName() for i in range(read.size())])
        return scan(rows, *rest)

    monkeypatch.setattr(jobs, "running_scan", watched)
    root = os.path.join(scratch, "run")
    assert [tuple(r) for r in idle_key_archiving(spark, scratch, root=root).collect()] == [("a", day[0], day[1], 1, day[9])]
    assert [tuple(r) for r in answers(spark, root).collect()] == [(6, "a", "x", True, None, None)]
    # The span's rows and the stored entries come from what was computed before.
    assert kept == [["InMemoryRelation"] * 2] * 2
