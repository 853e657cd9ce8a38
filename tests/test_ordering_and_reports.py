from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from keyline.operators.ordering import positions
from keyline.plans import devices, quality
from keyline.sources.feeds import read_table


def test_positions_are_a_gapless_order(spark):
    # Made-up values with ties and nulls across many partitions.
    rows = [(i, None if i % 11 == 0 else (i * 7919) % 97) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(13)
    out = positions(df, [F.col("v").desc_nulls_last()], partitions=7).collect()
    pos = sorted(r["pos"] for r in out)
    assert pos == list(range(1, len(rows) + 1))
    ordered = [r["v"] for r in sorted(out, key=lambda r: r["pos"])]
    key = [(v is None, -(v or 0)) for v in ordered]
    assert key == sorted(key)


def test_time_sort_desc_positions(spark, sf001):
    rows = devices.time_sort_desc(spark, sf001).collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, len(rows) + 1))
    seq = [(r["iso_ts"] is None, r["iso_ts"], r["label"]) for r in sorted(rows, key=lambda r: r["pos"])]
    for (n1, t1, l1), (n2, t2, l2) in zip(seq, seq[1:]):
        assert n1 <= n2
        if not n1 and not n2:
            assert t1 >= t2
            if t1 == t2 and l1 is not None and l2 is not None:
                assert l1 >= l2


def test_hot_key_report_against_counts(spark, sf001):
    report = {(r["feed"], r["key_rank"]): r for r in quality.hot_key_report(spark, sf001).collect()}
    kv = read_table(spark, sf001, "kv_feed").dropDuplicates(["event_id"]).where(F.col("rec_key").isNotNull())
    counts = Counter({r["rec_key"]: r["n"] for r in kv.groupBy("rec_key").agg(F.count(F.lit(1)).alias("n")).collect()})
    total = sum(counts.values())
    top = sorted(counts.items(), key=lambda kv_: (-kv_[1], kv_[0]))[:10]
    for rank, (key, n) in enumerate(top, start=1):
        row = report[("kv_feed", rank)]
        assert (row["key_value"], row["events"]) == (key, n)
        assert abs(row["share"] - n / total) < 1e-12
    heavy = {r["key_value"]: r["est_events"] for r in quality.heavy_key_sketch_approx(spark, sf001).collect()
             if r["feed"] == "kv_feed"}
    assert heavy == {k: n for k, n in counts.items() if n >= 0.01 * total}
