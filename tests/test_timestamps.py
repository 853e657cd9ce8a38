"""Timestamp clean-up: accepted shapes, rejected text, and independence from the session zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyline.functions.timestamps import (
    date_plus_millis,
    hour_minute_utc,
    normalize_timestamp,
    parse_iso_local,
    trim_fraction,
)

NORMALIZE = [
    ("2022-01-04 12:30:45", "2022-01-04 12:30:45"),
    ("2022-01-04T12:30:45.123Z", "2022-01-04 12:30:45"),
    ("2022-01-04T12:30:45+0100", "2022-01-04 12:30:45"),
    ("2022-01-04T12:30:45-0500", "2022-01-04 12:30:45"),
    ("2022-01-04T12:30:45", "2022-01-04 12:30:45"),
    ("202201041230", "2022-01-04 12:30:00"),
    ("20220104123045", "2022-01-04 12:30:45"),
    ("2022-01-04 12:30", "2022-01-04 12:30:00"),
    ("junk", None),
    ("", None),
    (None, None),
    (" 2022-01-04 12:30:45", None),
    ("04/01/2022 12:30", None),
    ("2022-01-04 12:30:45.123", None),
    ("2022-02-30 10:00:00", None),
    ("2022-13-01 10:00:00", None),
    ("2022-01-04 24:00:00", None),
    ("2022-01-04T12:30:45.12Z", None),
    ("2024-02-29 23:59:59", "2024-02-29 23:59:59"),
]

TRIM = [
    ("2022-01-04 12:30:45.123", "2022-01-04 12:30:45"),
    ("2022-01-04 12:30:45", "2022-01-04 12:30:45"),
    ("2022-01-04 12:30:45.999", "2022-01-04 12:30:45"),
    ("2022-01-04 12:30:45.123456789", "2022-01-04 12:30:45"),
    ("2022-01-04 12:30:45.1234567890", None),
    ("2022-01-04T12:30:45", None),
    ("2022-01-04 12:30:45Z", None),
    ("2022-02-30 12:30:45", None),
    (" 2022-01-04 12:30:45", None),
    (None, None),
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize(spark):
    assert _apply(spark, [a for a, _ in NORMALIZE], normalize_timestamp) == [b for _, b in NORMALIZE]


def test_trim(spark):
    assert _apply(spark, [a for a, _ in TRIM], trim_fraction) == [b for _, b in TRIM]


def test_iso_parse_and_failure(spark):
    got = _apply(spark, ["2023-10-30T15:30:00", None], parse_iso_local)
    assert got == [dt.datetime(2023, 10, 30, 15, 30), None]
    with pytest.raises(Exception):
        _apply(spark, ["2023-10-30 15:30:00"], parse_iso_local)


def test_zone_independence(spark):
    """The same results under a zone with a daylight-saving jump on the test dates."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _apply(spark, ["2024-03-10 02:30"], normalize_timestamp) == ["2024-03-10 02:30:00"]
        df = spark.createDataFrame([(dt.date(2024, 3, 10), 9_000_000)], "d date, ms long")
        got = df.select(date_plus_millis(F.col("d"), F.col("ms")).alias("x")).first()["x"]
        assert got == dt.datetime(2024, 3, 10, 2, 30)
        ts = spark.sql("SELECT TIMESTAMP'2024-03-10 07:05:59 UTC' AS t")
        assert ts.select(hour_minute_utc(F.col("t"))).first()[0] == "07:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_date_plus_millis_carries(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 6), 86_400_000), (dt.date(2024, 6, 6), 5000),
                                (dt.date(2024, 6, 6), None)], "d date, ms long")
    got = [r[0] for r in df.select(date_plus_millis(F.col("d"), F.col("ms"))).collect()]
    assert got == [dt.datetime(2024, 6, 7), dt.datetime(2024, 6, 6, 0, 0, 5), None]


def test_a_trailing_newline_is_another_shape(spark):
    from pyspark.sql import functions as F

    from keyline.functions.timestamps import normalize_timestamp, trim_fraction

    df = spark.createDataFrame([("2022-01-04 12:30:45\n",)], "raw string")
    assert tuple(df.select(normalize_timestamp(F.col("raw")), trim_fraction(F.col("raw"))).first()) == (None, None)
