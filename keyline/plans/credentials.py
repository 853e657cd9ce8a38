"""Credential cache jobs: each device log line gets its service's secret, fetched from the
versioned credential table at most once per 24-hour cache period per service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators.expiring import expiring_lookup
from keyline.operators.running import running_scan
from keyline.operators.skew import DEFAULT_ROWS_PER_CHUNK
from keyline.plans.orders import utc_date
from keyline.sources.feeds import read_table

CACHE_TTL_S = 24 * 3600.0


def cache_enrichment(log: DataFrame, creds: DataFrame, ttl_s: float = CACHE_TTL_S,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per service, events by arrival time then log id; the token current at each refresh."""
    ev = log.select("log_id", "service_key", "received_at")
    out = expiring_lookup(ev, creds, "service_key", "received_at", ["log_id"],
                          "valid_from", ["version_id"], "secret_token", ttl_s, rows_per_chunk)
    return out.select("log_id", "service_key", "received_at",
                      F.col("looked_up").alias("secret_token"), "refreshed", "expires_at")


def credential_cache_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each log line with its service's cached secret, refresh flag and cache expiry."""
    return cache_enrichment(read_table(spark, base_dir, "device_log"),
                            read_table(spark, base_dir, "credential_versions"))


def outdated_uses(log: DataFrame, creds: DataFrame, ttl_s: float = CACHE_TTL_S,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Log lines served from the cache after their service's secret had been rotated.

    Each version knows when the next one starts, so the version that a cache period fetched tells from
    when on the period is outdated; a period that found none is outdated from the service's first version.
    """
    versions = creds.select("service_key", "valid_from", "version_id", F.col("version_id").cast("string").alias("version"))
    lines = expiring_lookup(log.select("log_id", "service_key", "received_at"), versions, "service_key", "received_at",
                            ["log_id"], "valid_from", ["version_id"], "version", ttl_s, rows_per_chunk)
    of_service = Window.partitionBy("service_key").orderBy("valid_from")
    starts = versions.groupBy("service_key", "valid_from").agg(F.max("version_id").alias("fetched"))
    following = starts.select("service_key", "fetched", F.lead("valid_from").over(of_service).alias("rotated_at"))
    first = versions.groupBy("service_key").agg(F.min("valid_from").alias("rotated_at")).select(
        "service_key", F.lit(None).cast("long").alias("fetched"), "rotated_at")
    rotations = following.unionByName(first).withColumnRenamed("service_key", "service")
    used = F.col("looked_up").cast("long")
    outdated = lines.withColumn("used", used).join(
        rotations, (F.col("service_key") == F.col("service")) & F.col("used").eqNullSafe(F.col("fetched"))
    ).where(F.col("rotated_at") <= F.col("received_at"))

    # What a fetch would give now: the last version on the merged timeline of outdated lines and versions.
    rows = outdated.select("service_key", F.col("received_at").alias("t"), F.lit(1).alias("side"), F.col("log_id").alias("id"),
                           F.struct("received_at", "used", "rotated_at").alias("line"))
    marks = versions.select("service_key", F.col("valid_from").alias("t"), F.lit(0).alias("side"), F.col("version_id").alias("id"),
                            F.lit(None).cast(rows.schema["line"].dataType).alias("line"))
    both = running_scan(rows.unionByName(marks), ["service_key"], ["t", "side", "id"], "t",
                        {"current": ("last", F.when(F.col("side") == 0, F.col("id")))}, rows_per_chunk)
    late_s = (F.unix_micros("line.received_at") - F.unix_micros("line.rotated_at")) / F.lit(1e6)
    return both.where("side = 1").select(
        F.col("id").alias("log_id"), "service_key", "line.received_at", F.col("line.used").alias("used_version_id"),
        F.col("current").alias("current_version_id"), late_s.alias("outdated_s"))


def rotated_secret_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines that got a cached secret although a newer version was in force."""
    return outdated_uses(read_table(spark, base_dir, "device_log"), read_table(spark, base_dir, "credential_versions"))


def refresh_daily(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("service_key", utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("refreshed"), 1)).alias("refreshes"),
        F.count(F.when(F.col("secret_token").isNull(), 1)).alias("missing_token"),
    )


def credential_refresh_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service and UTC day: log lines, cache refreshes and lines without a secret."""
    return refresh_daily(credential_cache_enrichment(spark, base_dir))
