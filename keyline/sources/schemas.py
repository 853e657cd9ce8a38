"""Declared schemas of the platform's feeds and dimension tables.

Jobs read every table with these schemas rather than inferring them, so that an upstream
type change fails loudly instead of silently shifting results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PERSON = StructType([StructField("name", StringType()), StructField("age", IntegerType())])


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


ORDER_FEED = _s(
    ("event_id", LongType()), ("order_id", StringType()), ("customer_id", LongType()),
    ("status", StringType()), ("channel", StringType()), ("amount", DoubleType()),
    ("currency", StringType()), ("event_ts", TimestampType()), ("ingest_ts", TimestampType()),
    ("note", StringType()),
)
PAYMENT_FEED = _s(
    ("event_id", LongType()), ("order_id", StringType()), ("payment_id", StringType()),
    ("method", StringType()), ("amount", DoubleType()), ("currency", StringType()),
    ("event_ts", TimestampType()), ("ingest_ts", TimestampType()),
)
SHIPMENT_FEED = _s(
    ("event_id", LongType()), ("order_id", StringType()), ("shipment_id", StringType()),
    ("carrier", StringType()), ("warehouse", StringType()), ("parcels", IntegerType()),
    ("event_ts", TimestampType()), ("ingest_ts", TimestampType()),
)
STUDENT_FEED = _s(
    ("event_id", LongType()), ("school_id", StringType()), ("student_id", StringType()),
    ("seq", IntegerType()), ("mesg", StringType()), ("class_name", StringType()),
    ("section", StringType()), ("student_name", StringType()), ("event_ts", TimestampType()),
)
SCHOOL_FEED = _s(
    ("event_id", LongType()), ("school_id", StringType()), ("school_name", StringType()),
    ("address", StringType()), ("event_ts", TimestampType()),
)
COMMENT_FEED = _s(
    ("event_id", LongType()), ("user_id", LongType()), ("name", StringType()),
    ("age", IntegerType()), ("comment_code", IntegerType()), ("sequence_num", IntegerType()),
    ("body", StringType()), ("event_ts", TimestampType()),
)
PROFILE_FEED = _s(
    ("event_id", LongType()), ("user_id", LongType()), ("name", StringType()),
    ("age", IntegerType()), ("source", StringType()), ("event_ts", TimestampType()),
)
KV_FEED = _s(
    ("event_id", LongType()), ("rec_key", StringType()), ("op", StringType()),
    ("map_key", StringType()), ("rec_value", StringType()), ("amount", LongType()),
    ("event_ts", TimestampType()),
)
ATTRIBUTE_MAPS = _s(
    ("event_id", LongType()), ("rec_key", StringType()),
    ("attrs", MapType(StringType(), StringType())),
    ("members", MapType(StringType(), PERSON)),
    ("nested", MapType(IntegerType(), MapType(IntegerType(), PERSON))),
    ("event_ts", TimestampType()),
)
DEVICE_LOG = _s(
    ("log_id", LongType()), ("device_id", StringType()), ("service_key", StringType()),
    ("raw_time", StringType()), ("iso_time", StringType()), ("log_date", DateType()),
    ("offset_ms", LongType()), ("reading", DoubleType()), ("label", StringType()),
    ("received_at", TimestampType()),
)
CREDENTIAL_VERSIONS = _s(
    ("version_id", LongType()), ("service_key", StringType()), ("valid_from", TimestampType()),
    ("secret_token", StringType()), ("rotated_by", StringType()),
)
STAFF = _s(
    ("emp_id", LongType()), ("name", StringType()), ("lname", StringType()),
    ("salary", DoubleType()), ("bonus", IntegerType()), ("dept", StringType()),
)
EVENTS = _s(
    ("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()),
    ("event_type", StringType()), ("value", DoubleType()), ("props", StringType()),
)
ORDERS = _s(
    ("o_orderkey", LongType()), ("o_custkey", LongType()), ("o_orderstatus", StringType()),
    ("o_totalprice", DoubleType()), ("o_orderdate", TimestampNTZType()),
    ("o_orderpriority", StringType()),
)
LINEITEM = _s(
    ("l_orderkey", LongType()), ("l_partkey", LongType()), ("l_suppkey", LongType()),
    ("l_linenumber", IntegerType()), ("l_quantity", DoubleType()),
    ("l_extendedprice", DoubleType()), ("l_discount", DoubleType()), ("l_tax", DoubleType()),
    ("l_returnflag", StringType()), ("l_linestatus", StringType()),
    ("l_shipdate", TimestampNTZType()),
)

SCHEMAS: dict[str, StructType] = {
    "order_feed": ORDER_FEED,
    "payment_feed": PAYMENT_FEED,
    "shipment_feed": SHIPMENT_FEED,
    "student_feed": STUDENT_FEED,
    "school_feed": SCHOOL_FEED,
    "comment_feed": COMMENT_FEED,
    "profile_feed": PROFILE_FEED,
    "kv_feed": KV_FEED,
    "attribute_maps": ATTRIBUTE_MAPS,
    "device_log": DEVICE_LOG,
    "credential_versions": CREDENTIAL_VERSIONS,
    "staff": STAFF,
    "events": EVENTS,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}

# Key columns of each keyed feed: a row missing any of them (or its event time) cannot be
# placed on a per-key timeline and is set aside.
FEED_KEYS: dict[str, list[str]] = {
    "order_feed": ["order_id"],
    "payment_feed": ["order_id"],
    "shipment_feed": ["order_id"],
    "student_feed": ["school_id", "student_id"],
    "school_feed": ["school_id"],
    "comment_feed": ["user_id"],
    "profile_feed": ["user_id"],
    "kv_feed": ["rec_key"],
    "attribute_maps": ["rec_key"],
}

# Event-time column of each feed.
FEED_TIME: dict[str, str] = {name: "event_ts" for name in FEED_KEYS}

__all__ = ["SCHEMAS", "FEED_KEYS", "FEED_TIME", "PERSON"]
