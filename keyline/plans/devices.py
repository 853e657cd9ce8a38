"""Device log clean-up jobs: normalized, trimmed and parsed device times, arrival labels,
rebuilt batch-clock times and time-ordered listings.

All are stateless column expressions from ``keyline.functions.timestamps``, so the whole
clean-up is one scan in one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.timestamps import (
    date_plus_millis as plus_millis,
    hour_minute_utc,
    normalize_timestamp,
    parse_iso_local,
    trim_fraction,
)
from keyline.operators.ordering import positions
from keyline.sources.feeds import read_table


def device_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_log")


def timestamp_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixed-format device time text as 'yyyy-MM-dd HH:mm:ss' (null when unrecognised)."""
    return device_log(spark, base_dir).select("log_id", normalize_timestamp(F.col("raw_time")).alias("normalized"))


def fraction_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device time text with fractional seconds cut off (null for other shapes)."""
    return device_log(spark, base_dir).select("log_id", trim_fraction(F.col("raw_time")).alias("trimmed"))


def iso_timestamp_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gateway ISO time text typed as zone-less timestamps; malformed text fails the job."""
    return device_log(spark, base_dir).select("log_id", parse_iso_local(F.col("iso_time")).alias("iso_ts"))


def hour_minute_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """24-hour 'HH:mm' label of each line's arrival time in UTC."""
    return device_log(spark, base_dir).select("log_id", hour_minute_utc(F.col("received_at")).alias("hhmm"))


def date_plus_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch-clock time: the log date's midnight plus the millisecond offset."""
    return device_log(spark, base_dir).select(
        "log_id", plus_millis(F.col("log_date"), F.col("offset_ms")).alias("device_ts"))


CLEAN_COLUMNS = ["log_id", "device_id", "service_key", "reading", "label", "normalized",
                 "trimmed", "iso_ts", "hhmm", "device_ts"]


def clean_log(log: DataFrame) -> DataFrame:
    """All clean-ups of one log line, row by row (also usable on a stream)."""
    return log.select(
        "log_id", "device_id", "service_key", "reading", "label",
        normalize_timestamp(F.col("raw_time")).alias("normalized"),
        trim_fraction(F.col("raw_time")).alias("trimmed"),
        parse_iso_local(F.col("iso_time")).alias("iso_ts"),
        hour_minute_utc(F.col("received_at")).alias("hhmm"),
        plus_millis(F.col("log_date"), F.col("offset_ms")).alias("device_ts"),
        F.col("raw_time").isNotNull().alias("_has_raw"),
    )


def device_log_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned device log (see ``unparseable_count`` for the rejected-time count)."""
    return clean_log(device_log(spark, base_dir)).select(*CLEAN_COLUMNS)


def unparseable_count(log: DataFrame) -> int:
    """Rows with device time text that no accepted format matches (one aggregate)."""
    cleaned = log.select(F.col("raw_time").isNotNull().alias("has"),
                         normalize_timestamp(F.col("raw_time")).alias("n"))
    return cleaned.where(F.col("has") & F.col("n").isNull()).count()


def _iso_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return device_log(spark, base_dir).select(
        "log_id", parse_iso_local(F.col("iso_time")).alias("iso_ts"), "label")


def time_sort_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows newest first by ISO time, then label descending, with their positions."""
    rows = _iso_rows(spark, base_dir)
    # The id spreads rows without a time, or with equal ones, over several partitions.
    order = [F.col("iso_ts").desc_nulls_last(), F.col("label").desc_nulls_last(), F.col("log_id")]
    return positions(rows, order).select("log_id", "iso_ts", "label", "pos")


def time_sort_asc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows in chronological ISO time order, with their positions."""
    rows = _iso_rows(spark, base_dir)
    return positions(rows, [F.col("iso_ts").asc_nulls_last(), F.col("log_id")]).select("log_id", "iso_ts", "pos")


# Reference SQL (DuckDB dialect) for the stateless device-log jobs.

HOUR_MINUTE_LABEL_SQL = """
SELECT log_id, strftime(timezone('UTC', received_at), '%H:%M') AS hhmm FROM device_log
"""

DATE_PLUS_MILLIS_SQL = """
SELECT log_id, CAST(log_date AS TIMESTAMP) + to_milliseconds(offset_ms) AS device_ts FROM device_log
"""

FRACTION_TRIM_SQL = r"""
SELECT log_id,
       CASE WHEN regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                 AND try_strptime(substr(raw_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN substr(raw_time, 1, 19) END AS trimmed
FROM device_log
"""

TIMESTAMP_NORMALIZATION_SQL = r"""
WITH parts AS (
  SELECT log_id,
    CASE
      WHEN regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN raw_time
      WHEN regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN raw_time || ':00'
      WHEN regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?(Z|[+-]\d{4})?')
        THEN substr(raw_time, 1, 10) || ' ' || substr(raw_time, 12, 8)
      WHEN regexp_full_match(raw_time, '\d{14}')
        THEN substr(raw_time, 1, 4) || '-' || substr(raw_time, 5, 2) || '-' || substr(raw_time, 7, 2) || ' '
             || substr(raw_time, 9, 2) || ':' || substr(raw_time, 11, 2) || ':' || substr(raw_time, 13, 2)
      WHEN regexp_full_match(raw_time, '\d{12}')
        THEN substr(raw_time, 1, 4) || '-' || substr(raw_time, 5, 2) || '-' || substr(raw_time, 7, 2) || ' '
             || substr(raw_time, 9, 2) || ':' || substr(raw_time, 11, 2) || ':00'
    END AS cand
  FROM device_log)
SELECT log_id,
       CASE WHEN try_strptime(cand, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN cand END AS normalized
FROM parts
"""
