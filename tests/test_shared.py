"""Gets answered from own entries or the shared config, against a walk through the change log."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from keyline.sources.schemas import SCHEMAS
from keyline.streaming.shared import shared_config_lookup


def test_earlier_days_are_merged(spark, scratch):
    day = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    # Day 3 has no rows.
    rows = [(n, "k", "old" if n == 0 else "new", day + dt.timedelta(days=n), "put", f"v{n}") for n in (0, 1, 2, 4)]
    rows += [(10 + n, "k", name, day + dt.timedelta(days=5), "get", None) for n, name in enumerate(("old", "new"))]
    feed = spark.createDataFrame(rows, "event_id long, rec_key string, map_key string, event_ts timestamp, op string, rec_value string")
    feed.select(*[(F.col(f.name) if f.name in feed.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["kv_feed"].fields]).write.parquet(
        os.path.join(scratch, "kv_feed.parquet"))
    answers = shared_config_lookup(spark, scratch, root=os.path.join(scratch, "run"))
    assert {(r.map_key, r.value) for r in answers.collect()} == {("old", "v0"), ("new", "v4")}
    merged = spark.read.parquet(os.path.join(scratch, "run", "entries", "batch=3"))
    assert {(r.map_key, r.rec_value) for r in merged.collect()} == {("old", "v0"), ("new", "v4")}
