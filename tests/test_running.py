"""Running scans, lists and maps give the same rows whether or not hot keys are split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType

from keyline.operators.running import running_list, running_map, running_scan

T0 = dt.datetime(2026, 3, 1)


def _rows(spark):
    # One long key (made-up values with repeats and nulls) and two short ones.
    data = []
    for i in range(300):
        v = None if i % 17 == 0 else (i * 7) % 11
        data.append(("hot", T0 + dt.timedelta(seconds=(i * 37) % 1000), i, v, (i * 5) % 6))
    data += [("a", T0, 1000, 5, 1), ("a", T0, 1001, None, 1), ("b", T0, 1002, 3, 2)]
    return spark.createDataFrame(data, "k string, ts timestamp, id long, v int, m int")


def _collect(df, cols):
    return sorted(tuple(r[c] if not isinstance(r[c], dict) else tuple(sorted(r[c].items())) for c in cols)
                  for r in df.collect())


def test_running_scan_split_equals_plain(spark):
    df = _rows(spark)
    aggs = {
        "s": ("sum", F.col("v")),
        "c": ("count", F.col("v")),
        "l": ("last", F.col("v")),
        "mx": ("max", F.col("v")),
        "mb": ("max_before", F.col("v")),
    }
    cols = ["id", "s", "c", "l", "mx", "mb"]
    plain = running_scan(df, ["k"], ["ts", "id"], "ts", aggs)
    split = running_scan(df, ["k"], ["ts", "id"], "ts", aggs, rows_per_chunk=7)
    assert _collect(plain, cols) == _collect(split, cols)


def test_running_scan_against_a_loop(spark):
    df = _rows(spark)
    out = running_scan(df, ["k"], ["ts", "id"], "ts",
                       {"s": ("sum", F.col("v")), "l": ("last", F.col("v"))}, rows_per_chunk=5)
    got = {r["id"]: (r["s"], r["l"]) for r in out.collect()}
    rows = sorted(df.collect(), key=lambda r: (r["k"], r["ts"], r["id"]))
    state = {}
    for r in rows:
        s, last = state.get(r["k"], (None, None))
        if r["v"] is not None:
            s = r["v"] if s is None else s + r["v"]
            last = r["v"]
        state[r["k"]] = (s, last)
        assert got[r["id"]] == (s, last)


def test_running_list_split_equals_plain(spark):
    df = _rows(spark)
    value = F.coalesce(F.col("v").cast("string"), F.lit("null"))
    for newest in (True, False):
        plain = running_list(df, ["k"], ["ts", "id"], "ts", value, "out", newest)
        split = running_list(df, ["k"], ["ts", "id"], "ts", value, "out", newest, rows_per_chunk=9)
        assert _collect(plain, ["id", "out"]) == _collect(split, ["id", "out"])


def test_running_map_split_equals_plain_and_loop(spark):
    df = _rows(spark)
    mtype = MapType(IntegerType(), LongType())
    plain = running_map(df, ["k"], ["ts", "id"], "ts", F.col("m"), F.col("id"), "out", mtype,
                        rows_per_chunk=10_000)
    split = running_map(df, ["k"], ["ts", "id"], "ts", F.col("m"), F.col("id"), "out", mtype,
                        rows_per_chunk=13)
    assert _collect(plain, ["id", "out"]) == _collect(split, ["id", "out"])
    got = {r["id"]: r["out"] for r in split.collect()}
    maps = {}
    for r in sorted(df.collect(), key=lambda r: (r["k"], r["ts"], r["id"])):
        m = maps.setdefault(r["k"], {})
        m[r["m"]] = r["id"]
        assert got[r["id"]] == m


def test_dedup_inside_the_window_equals_dropping_copies_first(spark):
    df = _rows(spark)
    with_copies = df.unionByName(df.where(F.col("id") % 3 == 0))
    aggs = {"s": ("sum", F.col("v")), "l": ("last", F.col("v"))}
    want = _collect(running_scan(df, ["k"], ["ts", "id"], "ts", aggs), ["id", "s", "l"])
    for rows_per_chunk in (2_000_000, 11):
        got = running_scan(with_copies, ["k"], ["ts", "id"], "ts", aggs, rows_per_chunk, dedup=True)
        assert _collect(got, ["id", "s", "l"]) == want
    value = F.coalesce(F.col("v").cast("string"), F.lit("null"))
    want_list = _collect(running_list(df, ["k"], ["ts", "id"], "ts", value, "out", True), ["id", "out"])
    got_list = running_list(with_copies, ["k"], ["ts", "id"], "ts", value, "out", True,
                            rows_per_chunk=11, dedup=True)
    assert _collect(got_list, ["id", "out"]) == want_list


def test_running_map_of_a_busy_key(spark):
    """Maps of many rows are handed over in parts, and a null map key changes nothing."""
    n = 50_000
    df = spark.range(n).select(F.lit(1).alias("k"), F.timestamp_seconds("id").alias("ts"), "id",
                               F.when(F.col("id") % 7 > 0, F.col("id") % 40).alias("m"))
    out = running_map(df, ["k"], ["ts", "id"], "ts", F.col("m"), F.col("id"), "out", MapType(LongType(), LongType()))
    held, want = {}, {}
    for i in range(n):
        if i % 7:
            held[i % 40] = i
        if i % 4999 == 0:
            want[i] = dict(held)
    assert {r.id: r.out for r in out.where("id % 4999 = 0").collect()} == want
    assert out.count() == n
