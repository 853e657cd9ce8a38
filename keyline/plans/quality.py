"""Feed quality and skew reports: ingest validation, lateness, hot keys and sketches.

These size the streaming jobs: how late events arrive (the watermark delay), which keys are
hot (state and task skew) and how much each feed loses to duplicates and missing keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.plans.orders import utc_date
from keyline.sources.feeds import distinct_events, has_nulls, quarantine, read_table
from keyline.sources.schemas import FEED_KEYS

VALIDATED_FEEDS = ["order_feed", "payment_feed", "shipment_feed", "student_feed", "school_feed",
                   "comment_feed", "profile_feed", "kv_feed", "attribute_maps"]
ARRIVAL_FEEDS = ["order_feed", "payment_feed", "shipment_feed"]

# Key column of each feed for skew reports.
SKEW_KEYS = {
    "order_feed": "order_id",
    "payment_feed": "order_id",
    "shipment_feed": "order_id",
    "student_feed": "school_id",
    "comment_feed": "user_id",
    "kv_feed": "rec_key",
}

LATENESS_S = 600.0
QUANTILE_ACCURACY = 10_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def validation_counts(raw: DataFrame, feed: str) -> DataFrame:
    """One row of counts for a feed: read, duplicates, quarantined and clean events."""
    bad = has_nulls([*FEED_KEYS[feed], "event_ts"])
    return raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("event_id").alias("_distinct"),
        F.count_distinct(F.when(bad, F.col("event_id"))).alias("quarantined"),
    ).select(
        F.lit(feed).alias("feed"),
        "rows_read",
        (F.col("rows_read") - F.col("_distinct")).alias("duplicate_rows"),
        "quarantined",
        (F.col("_distinct") - F.col("quarantined")).alias("clean_rows"),
    )


def split_feed(raw: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, one per event id; quarantined rows with the failing column)."""
    once = distinct_events(raw)
    keys = FEED_KEYS[feed]
    return once.where(~has_nulls([*keys, "event_ts"])), quarantine(once, keys)


def feed_ingest_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: rows read, redelivered copies, quarantined events and clean events."""
    return _union([validation_counts(read_table(spark, base_dir, f), f) for f in VALIDATED_FEEDS])


def delay_seconds(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1e6)


def _arrivals(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    raw = distinct_events(read_table(spark, base_dir, feed)).where(F.col("event_ts").isNotNull())
    return raw.select(F.lit(feed).alias("feed"), "event_ts",
                      delay_seconds("ingest_ts", "event_ts").alias("delay_s"))


def late_arrival_profile(spark: SparkSession, base_dir: str, lateness_s: float = LATENESS_S) -> DataFrame:
    """Per feed and UTC day of event time: events, late events, worst delay, early events."""
    rows = _union([_arrivals(spark, base_dir, f) for f in ARRIVAL_FEEDS])
    return rows.groupBy("feed", utc_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("delay_s") > lateness_s, 1)).alias("late_events"),
        F.max("delay_s").alias("max_delay_s"),
        F.count(F.when(F.col("delay_s") < 0, 1)).alias("early_events"),
    )


def arrival_delay_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of arrival delay per feed (mergeable quantile sketch)."""
    rows = _union([_arrivals(spark, base_dir, f) for f in ARRIVAL_FEEDS])
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("feed").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "feed", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"))


def key_counts(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Events per key of a feed (each event once, null keys left out), keys as text."""
    key = SKEW_KEYS[feed]
    rows = distinct_events(read_table(spark, base_dir, feed)).where(F.col(key).isNotNull())
    return rows.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("events")).withColumn("feed", F.lit(feed))


def with_totals(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with ``_total``, the counted events of their feed (one row per feed is joined)."""
    return rows.join(counts.groupBy("feed").agg(F.sum("events").alias("_total")), "feed")


def hot_key_report(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` keys by event count in each keyed feed, with their share of the feed.

    Each feed's top list is a ``TakeOrderedAndProject`` (a bounded top-k per partition, then a
    merge), so no task ever holds a feed's whole key table.
    """
    counts = [key_counts(spark, base_dir, feed) for feed in SKEW_KEYS]
    tops = [c.orderBy(F.col("events").desc(), F.col("key_value").asc()).limit(top) for c in counts]
    ranked = with_totals(_union(tops), _union(counts))
    # At most ``top`` rows per feed remain, so this window is tiny.
    w = Window.partitionBy("feed").orderBy(F.col("events").desc(), F.col("key_value").asc())
    return ranked.select(
        "feed", F.row_number().over(w).alias("key_rank"), "key_value", "events",
        (F.col("events") / F.col("_total")).alias("share"))


def heavy_key_sketch_approx(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Every key holding at least ``share`` of a feed's events, with its count.

    The counts are exact (a map-side combined aggregate), which is within any error bound.
    """
    counts = _union([key_counts(spark, base_dir, feed) for feed in SKEW_KEYS])
    return with_totals(counts, counts).where(F.col("events") >= F.col("_total") * F.lit(share)).select(
        "feed", "key_value", F.col("events").alias("est_events"))


def distinct_customers_daily_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact event count and a HyperLogLog++ estimate of distinct customers."""
    rows = distinct_events(read_table(spark, base_dir, "order_feed")).where(F.col("event_ts").isNotNull())
    return rows.groupBy(utc_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("customer_id", rsd).alias("est_customers"),
    )


# Reference SQL (DuckDB dialect).

LATE_ARRIVAL_PROFILE_SQL = """
WITH f AS (
  SELECT 'order_feed' AS feed, * FROM (SELECT DISTINCT ON (event_id) event_id, event_ts, ingest_ts FROM order_feed)
  UNION ALL SELECT 'payment_feed', * FROM (SELECT DISTINCT ON (event_id) event_id, event_ts, ingest_ts FROM payment_feed)
  UNION ALL SELECT 'shipment_feed', * FROM (SELECT DISTINCT ON (event_id) event_id, event_ts, ingest_ts FROM shipment_feed)),
d AS (SELECT feed, CAST(timezone('UTC', event_ts) AS DATE) AS day,
             (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS delay_s
      FROM f WHERE event_ts IS NOT NULL)
SELECT feed, day, count(*) AS events, count(*) FILTER (WHERE delay_s > 600) AS late_events,
       max(delay_s) AS max_delay_s, count(*) FILTER (WHERE delay_s < 0) AS early_events
FROM d GROUP BY feed, day
"""

FEED_INGEST_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, count(*) AS rows_read, count(*) - count(DISTINCT event_id) AS duplicate_rows,
       count(DISTINCT CASE WHEN {" OR ".join(f"{k} IS NULL" for k in keys)} OR event_ts IS NULL THEN event_id END)
           AS quarantined,
       count(DISTINCT event_id) - count(DISTINCT CASE WHEN {" OR ".join(f"{k} IS NULL" for k in keys)}
                                                      OR event_ts IS NULL THEN event_id END) AS clean_rows
FROM {feed}"""
    for feed, keys in FEED_KEYS.items()
)
