"""Jobs over the shared ``events`` table and the order/line-item tables.

* clicks matched with purchases within a day (the timed one-to-one match),
* events enriched with the user's latest signup value under the one-day expiring lookup,
* each order paired with one of its line items (the untimed one-to-one match).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.expiring import expiring_lookup
from keyline.operators.matching import annotate_matches, matched_pairs, outcomes
from keyline.operators.skew import DEFAULT_ROWS_PER_CHUNK
from keyline.operators.timeline import merge_feeds
from keyline.sources.feeds import read_table

DAY_S = 86400.0
EVENT_TIEBREAK = ["event_id", "event_type", "value", "props"]


def keyed_events(spark: SparkSession, base_dir: str, once: bool = True) -> DataFrame:
    """Events with a user and a time; with ``once`` rows identical in every column count once."""
    ev = read_table(spark, base_dir, "events")
    ev = ev.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return ev.dropDuplicates() if once else ev


def click_purchase_outcomes(ev: DataFrame, timeout_s: float = DAY_S,
                            rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    clicks = ev.where(F.col("event_type") == "click")
    buys = ev.where(F.col("event_type") == "purchase")
    tl = merge_feeds(clicks, buys, ["user_id"], "ts", "ts", ["event_id"], ["event_id"],
                     EVENT_TIEBREAK, EVENT_TIEBREAK)
    ann = annotate_matches(tl, ["user_id"], timeout_s, rows_per_chunk, dedup=True)
    return outcomes(ann, timeout_s).select(
        "outcome", "user_id",
        F.col("left.event_id").alias("click_event_id"), F.col("left_t").alias("click_ts"),
        F.col("right.event_id").alias("purchase_event_id"), F.col("right_t").alias("purchase_ts"),
        "emitted_at",
    )


def click_purchase_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's clicks matched with purchases within one day; unmatched clicks time out."""
    return click_purchase_outcomes(keyed_events(spark, base_dir, once=False))


def signup_ttl_lookup(ev: DataFrame, ttl_s: float = DAY_S,
                      rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    signups = ev.where(F.col("event_type") == "signup").select(
        "user_id", "ts", "event_id", F.col("value").alias("signup_value"))
    out = expiring_lookup(ev, signups, "user_id", "ts", EVENT_TIEBREAK, "ts", ["event_id"],
                          "signup_value", ttl_s, rows_per_chunk, dedup=True)
    return out.select("event_id", "user_id", "ts", F.col("looked_up").alias("signup_value"),
                      "refreshed", "expires_at")


def event_ttl_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with its user's latest signup value, re-read at most once per day."""
    return signup_ttl_lookup(keyed_events(spark, base_dir, once=False))


LINE_TIEBREAK = ["l_linenumber", "l_partkey", "l_suppkey"]


def order_line_pairs(orders: DataFrame, lines: DataFrame,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    # An order precedes lines of the same date, so its tie-breakers stay null.
    o = orders.where(F.col("o_orderdate").isNotNull()).select(
        "o_orderkey", "o_orderdate", F.lit(None).cast("int").alias("l_linenumber"),
        F.lit(None).cast("long").alias("l_partkey"), F.lit(None).cast("long").alias("l_suppkey"))
    li = lines.where(F.col("l_shipdate").isNotNull()).select(
        F.col("l_orderkey").alias("o_orderkey"), "l_shipdate", *LINE_TIEBREAK)
    tl = merge_feeds(o, li, ["o_orderkey"], "o_orderdate", "l_shipdate",
                     ["o_orderkey"], LINE_TIEBREAK, LINE_TIEBREAK, LINE_TIEBREAK)
    pairs = matched_pairs(annotate_matches(tl, ["o_orderkey"], None, rows_per_chunk))
    return pairs.select(
        "o_orderkey",
        F.col("left_t").alias("o_orderdate"),
        F.col("right.l_linenumber").alias("l_linenumber"),
        F.col("right.l_partkey").alias("l_partkey"),
        F.col("right.l_suppkey").alias("l_suppkey"),
        F.col("right_t").alias("l_shipdate"),
        (F.col("right_t") < F.col("left_t")).alias("line_first"),
    )


def order_lineitem_pairing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The line item each order pairs with under the one-to-one consuming match."""
    return order_line_pairs(read_table(spark, base_dir, "orders"), read_table(spark, base_dir, "lineitem"))


# Reference SQL (DuckDB dialect).

ORDER_LINEITEM_PAIRING_SQL = """
WITH tl AS (SELECT o_orderkey AS k, o_orderdate AS t, 0 AS side, NULL::INTEGER AS ln, NULL::BIGINT AS pk,
                   NULL::BIGINT AS sk FROM orders WHERE o_orderdate IS NOT NULL
            UNION ALL SELECT l_orderkey, l_shipdate, 1, l_linenumber, l_partkey, l_suppkey
            FROM lineitem WHERE l_shipdate IS NOT NULL),
a AS (SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS pside, lag(t) OVER w AS pt,
             lag(ln) OVER w AS pln, lag(pk) OVER w AS ppk, lag(sk) OVER w AS psk
      FROM tl WINDOW w AS (PARTITION BY k ORDER BY t, side, ln, pk, sk)),
b AS (SELECT *, max(CASE WHEN pside IS NULL OR pside = side THEN rn END) OVER (
                   PARTITION BY k ORDER BY t, side, ln, pk, sk
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs FROM a)
SELECT k AS o_orderkey,
       CASE WHEN side = 0 THEN t ELSE pt END AS o_orderdate,
       CASE WHEN side = 1 THEN ln ELSE pln END AS l_linenumber,
       CASE WHEN side = 1 THEN pk ELSE ppk END AS l_partkey,
       CASE WHEN side = 1 THEN sk ELSE psk END AS l_suppkey,
       CASE WHEN side = 1 THEN t ELSE pt END AS l_shipdate,
       CASE WHEN side = 1 THEN t < pt ELSE pt < t END AS line_first
FROM b WHERE (rn - rs) % 2 = 1
"""
