"""Jobs give identical results when their hot keys are split into chunks.

Forcing a tiny chunk size sends the busy keys of the stored feeds (a monitoring order, a
shared config key, busy users and classes) through the chunked path with carries.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyline.operators.skew import split_hot
from keyline.plans import comments

SMALL = 40


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_chunks_hold_about_equal_rows_despite_a_stray_time(spark):
    # 10,000 rows within a second, one row decades earlier, and a key of middling size.
    rows = spark.range(10_000).select(F.lit("busy").alias("k"), (F.col("id") * 100 + 10**15).alias("us"))
    rows = rows.unionByName(spark.createDataFrame([("busy", 0), ("calm", 5)], "k string, us long"))
    rows = rows.unionByName(spark.range(2_500).select(F.lit("middling").alias("k"), F.col("id").alias("us")))
    cold, hot = split_hot(rows, ["k"], "us", rows_per_chunk=1_000)
    assert [tuple(r) for r in cold.collect()] == [("calm", 5)]
    chunks = hot.groupBy("k", "_chunk").agg(F.count("*").alias("n"), F.min("us").alias("lo"), F.max("us").alias("hi")).orderBy("k", "_chunk").collect()
    assert sum(c.n for c in chunks) == 12_501
    assert max(c.n for c in chunks) <= 1_200
    assert all(a.hi < b.lo for a, b in zip(chunks, chunks[1:]) if a.k == b.k)


def test_profiles_of_one_user_do_not_share_a_map(spark, sf0001):
    """The comment map of every row equals a plain dictionary kept per user and code."""
    cm, pf = comments.comments(spark, sf0001), comments.profiles(spark, sf0001)
    got = {(r.kind, r.event_id): r.comments for r in comments.comment_maps(cm, pf).collect()}
    want, maps = {("profile", r.event_id): {} for r in pf.collect()}, {}
    for r in sorted(cm.collect(), key=lambda r: (r.event_ts, r.event_id)):
        kept = maps.setdefault((r.user_id, r.comment_code), {})
        kept[r.sequence_num] = r.event_id
        want["comment", r.event_id] = dict(kept)
    assert got == want
