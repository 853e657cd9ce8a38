"""Order, payment and shipment jobs.

All of them start from the cleaned feeds (no null ``order_id`` or ``event_ts``, each event
once) merged into one timeline per order id, orders before the other feed at equal times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators.matching import annotate_matches, expired_left_rows, fates, matched_pairs, outcomes, waiting_rows
from keyline.operators.running import running_scan
from keyline.operators.skew import DEFAULT_ROWS_PER_CHUNK
from keyline.operators.timeline import merge_feeds, seconds_interval, timeline_positions
from keyline.sources.feeds import clean_feed, distinct_events, read_table

PAYMENT_TIMEOUT_S = 60.0

# The day on which events leave that wait to the end of the input.
END_OF_TIME = dt.date(9999, 12, 31)

ORDER_PAYLOAD = ["event_id", "channel"]
PAYMENT_PAYLOAD = ["event_id", "payment_id"]
SHIPMENT_PAYLOAD = ["event_id", "shipment_id"]


def clean_orders(spark: SparkSession, base_dir: str, name: str = "order_feed", once: bool = True) -> DataFrame:
    """Feed ``name`` without rows lacking order id or event time; with ``once`` each event once.

    The matching jobs pass ``once=False``: they drop redelivered copies inside their per-order
    window, where copies sort next to each other, which saves a shuffle on the event id.
    """
    cleaned = clean_feed(read_table(spark, base_dir, name), ["order_id"])
    return distinct_events(cleaned) if once else cleaned


def match_shipments(orders: DataFrame, shipments: DataFrame,
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, dedup: bool = True) -> DataFrame:
    """Order and shipment events on one timeline with their matching outcome.

    With ``dedup`` redelivered copies (same event id) are dropped inside the matching window.
    """
    tl = merge_feeds(orders, shipments, ["order_id"], "event_ts", "event_ts",
                     ORDER_PAYLOAD, SHIPMENT_PAYLOAD)
    return annotate_matches(tl, ["order_id"], None, rows_per_chunk, dedup)


def shipment_pair_rows(annotated: DataFrame) -> DataFrame:
    """The pairs in ``match_shipments`` output."""
    return matched_pairs(annotated).select(
        "order_id",
        F.col("left.event_id").alias("order_event_id"),
        F.col("left_t").alias("order_ts"),
        F.col("right.event_id").alias("shipment_event_id"),
        F.col("right.shipment_id").alias("shipment_id"),
        F.col("right_t").alias("shipment_ts"),
        F.col("matched_at"),
        F.concat(F.lit("Order: "), F.col("order_id"), F.lit(" matched with Shipment: "),
                 F.coalesce(F.col("right.shipment_id"), F.lit("null"))).alias("message"),
    )


def waiting_for_shipment(annotated: DataFrame) -> DataFrame:
    """Events in ``match_shipments`` output that are still waiting: (order_id, side, event_id, event_ts, shipment_id)."""
    order = F.col("side") == 0
    return waiting_rows(annotated).select(
        "order_id", F.when(order, "order").otherwise("shipment").alias("side"),
        F.when(order, F.col("left.event_id")).otherwise(F.col("right.event_id")).alias("event_id"),
        F.col("t").alias("event_ts"), F.col("right.shipment_id").alias("shipment_id"))


def shipment_pairs(orders: DataFrame, shipments: DataFrame,
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, dedup: bool = True) -> DataFrame:
    """Order events paired one-to-one with shipment events of the same order, either first."""
    return shipment_pair_rows(match_shipments(orders, shipments, rows_per_chunk, dedup))


def order_shipment_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair each order event with at most one shipment event of its order."""
    return shipment_pairs(clean_orders(spark, base_dir, once=False),
                          clean_orders(spark, base_dir, "shipment_feed", once=False))


def backlog_by_day(annotated: DataFrame) -> DataFrame:
    """Events waiting at each UTC day's end, from ``match_shipments`` output.

    An event that is not paired on arrival waits until its order's next event.  So every event changes
    the day it comes and the day its wait ends, and the days' changes are summed up: only one row per
    day goes through the windows, however long events wait.
    """
    order, waits = F.col("_side") == 0, (~F.col("_paired")).cast("long")
    orders, shipments = F.when(order, waits).otherwise(0), F.when(order, 0).otherwise(waits)
    since = F.when(order & ~F.col("_paired"), F.col("_t"))
    comes = F.struct(utc_date("_t").alias("day"), orders.alias("orders"), shipments.alias("shipments"), F.lit(None).cast(annotated.schema["_t"].dataType).alias("since"))
    goes = F.struct(F.coalesce(utc_date("_next._t"), F.lit(END_OF_TIME)).alias("day"), (-orders).alias("orders"), (-shipments).alias("shipments"), since.alias("since"))
    changes = annotated.select(F.explode(F.array(comes, goes)).alias("c")).select("c.*").groupBy("day").agg(
        F.sum("orders").alias("orders"), F.sum("shipments").alias("shipments"), F.min("since").alias("since"))
    span = changes.where(F.col("day") < END_OF_TIME).agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    every = span.select(F.explode(F.array_append(F.sequence("a", "b"), F.lit(END_OF_TIME))).alias("day"))
    so_far, later = Window.orderBy("day"), Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    # Of the orders that leave on a later day, the oldest waits today if any does.
    counted = every.join(changes, "day", "left").select(
        "day", F.sum(F.coalesce("orders", F.lit(0))).over(so_far).alias("waiting_orders"),
        F.sum(F.coalesce("shipments", F.lit(0))).over(so_far).alias("waiting_shipments"), F.min("since").over(later).alias("oldest"))
    return counted.where(F.col("day") < END_OF_TIME).select(
        "day", "waiting_orders", "waiting_shipments", F.when(F.col("waiting_orders") > 0, F.col("oldest")).alias("oldest_order_ts"))


def shipping_backlog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders and shipments wait for each other at every day's end, and since when."""
    return backlog_by_day(match_shipments(clean_orders(spark, base_dir, once=False),
                                          clean_orders(spark, base_dir, "shipment_feed", once=False)))


def _unpaid_message(order_id: str = "order_id"):
    return F.concat(F.lit("Order "), F.col(order_id),
                    F.lit(" did not receive a payment within the expected time."))


def match_payments(orders: DataFrame, payments: DataFrame, timeout_s: float = PAYMENT_TIMEOUT_S,
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, dedup: bool = True) -> DataFrame:
    """Order and payment events on one timeline with their matching outcome."""
    tl = merge_feeds(orders, payments, ["order_id"], "event_ts", "event_ts",
                     ORDER_PAYLOAD, PAYMENT_PAYLOAD)
    return annotate_matches(tl, ["order_id"], timeout_s, rows_per_chunk, dedup)


def payment_outcomes(orders: DataFrame, payments: DataFrame,
                     timeout_s: float = PAYMENT_TIMEOUT_S,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, dedup: bool = True) -> DataFrame:
    """Matches and timeouts of orders against payments, plus the order event's channel."""
    return payment_outcome_rows(match_payments(orders, payments, timeout_s, rows_per_chunk, dedup), timeout_s)


def payment_outcome_rows(annotated: DataFrame, timeout_s: float = PAYMENT_TIMEOUT_S) -> DataFrame:
    """The matches and timeouts in ``match_payments`` output."""
    is_match = F.col("outcome") == "matched"
    pay_id = F.coalesce(F.col("right.payment_id"), F.lit("null"))
    return outcomes(annotated, timeout_s).select(
        "outcome",
        "order_id",
        F.col("left.event_id").alias("order_event_id"),
        F.col("left_t").alias("order_ts"),
        F.col("right.event_id").alias("payment_event_id"),
        F.col("right.payment_id").alias("payment_id"),
        F.col("right_t").alias("payment_ts"),
        "emitted_at",
        F.when(is_match, F.concat(F.lit("Order "), F.col("order_id"),
                                  F.lit(" has been matched with payment "), pay_id))
        .otherwise(_unpaid_message()).alias("message"),
        F.col("left.channel").alias("channel"),
    )


OUTCOME_COLUMNS = ["outcome", "order_id", "order_event_id", "order_ts", "payment_event_id",
                   "payment_id", "payment_ts", "emitted_at", "message"]


def order_payment_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match orders with payments within 60 s and report orders left unpaid."""
    out = payment_outcomes(clean_orders(spark, base_dir, once=False),
                           clean_orders(spark, base_dir, "payment_feed", once=False))
    return out.select(*OUTCOME_COLUMNS)


def payment_accounts(orders: DataFrame, payments: DataFrame, timeout_s: float = PAYMENT_TIMEOUT_S,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """What became of every event of both feeds (raw, with copies) in payment matching."""
    def events(feed: DataFrame) -> DataFrame:
        # All copies of an event are alike.
        return feed.groupBy("event_id").agg(F.count("*").alias("deliveries"), F.min(F.struct("order_id", "event_ts")).alias("e")).select(
            "event_id", "deliveries", "e.*")

    sides = [events(orders), events(payments)]
    known = F.col("order_id").isNotNull() & F.col("event_ts").isNotNull()
    payload = ["event_id", "deliveries"]
    tl = merge_feeds(*[s.where(known) for s in sides], ["order_id"], "event_ts", "event_ts", payload, payload)
    found = fates(annotate_matches(tl, ["order_id"], timeout_s, rows_per_chunk), timeout_s)
    own = F.coalesce("left", "right")
    placed = found.select(
        F.when(F.col("side") == 0, "order").otherwise("payment").alias("side"), own["event_id"].alias("event_id"), "order_id",
        F.col("t").alias("event_ts"), own["deliveries"].alias("deliveries"), "fate",
        F.coalesce("other._l", "other._r")["event_id"].alias("partner_event_id"), "ended_at")
    for name, side in zip(("order", "payment"), sides):
        placed = placed.unionByName(side.where(~known).select(
            F.lit(name).alias("side"), "event_id", "order_id", "event_ts", "deliveries", F.lit("rejected").alias("fate"),
            F.lit(None).cast("long").alias("partner_event_id"), F.lit(None).cast("timestamp").alias("ended_at")))
    return placed


def order_payment_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order and payment event: matched, replaced, timed out or rejected, and by what."""
    return payment_accounts(read_table(spark, base_dir, "order_feed"), read_table(spark, base_dir, "payment_feed"))


def late_settlements(accounts: DataFrame, payments: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Timed-out orders in ``payment_accounts`` output, each with the first payment that came after its alert.

    A payment that was matched with nothing belongs to its order's last alert before it.
    """
    alerts = accounts.where("side = 'order' and fate = 'timeout'").select(
        "order_id", F.col("ended_at").alias("t"), F.lit(0).alias("side"), F.col("event_id").alias("id"),
        F.struct("event_id", "event_ts", F.col("ended_at").alias("alert_at")).alias("alert"))
    left = accounts.where("side = 'payment' and fate in ('timeout', 'replaced')").select(
        "order_id", F.col("event_ts").alias("t"), F.lit(1).alias("side"), F.col("event_id").alias("id"),
        F.lit(None).cast(alerts.schema["alert"].dataType).alias("alert"))
    placed = running_scan(alerts.unionByName(left), ["order_id"], ["t", "side", "id"], "t", {"last": ("last", F.col("alert"))}, rows_per_chunk)
    payment = F.when(F.col("side") == 1, F.struct("t", "id"))
    settled = placed.where("last is not null").groupBy("order_id", "last").agg(F.min(payment).alias("p"))
    names = distinct_events(payments).select(F.col("event_id").alias("payment_event_id"), "payment_id")
    return settled.select(
        "order_id", F.col("last.event_id").alias("order_event_id"), F.col("last.event_ts").alias("order_ts"), "last.alert_at",
        F.col("p.id").alias("payment_event_id"), F.col("p.t").alias("payment_ts"),
    ).join(names, "payment_event_id", "left").select(
        "order_id", "order_event_id", "order_ts", "alert_at", "payment_event_id", "payment_id", "payment_ts")


def late_payment_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order that was reported unpaid, with the payment that settled it later, if any."""
    return late_settlements(order_payment_accounting(spark, base_dir), read_table(spark, base_dir, "payment_feed"))


def unpaid_alerts(orders: DataFrame, payments: DataFrame, timeout_s: float = PAYMENT_TIMEOUT_S,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, dedup: bool = True) -> DataFrame:
    """Order events that wait a full timeout without a payment (the timed anti join)."""
    tl = merge_feeds(orders, payments, ["order_id"], "event_ts", "event_ts",
                     ["event_id"], ["event_id"])
    ann = annotate_matches(tl, ["order_id"], timeout_s, rows_per_chunk, dedup)
    return expired_left_rows(ann).select(
        "order_id",
        F.col("left.event_id").alias("order_event_id"),
        F.col("left_t").alias("order_ts"),
        (F.col("left_t") + seconds_interval(timeout_s)).alias("alert_at"),
        _unpaid_message().alias("message"),
    )


def unpaid_order_alerts(spark: SparkSession, base_dir: str, timeout_s: float = PAYMENT_TIMEOUT_S) -> DataFrame:
    """Orders that time out unpaid, with the timeout as a parameter (default 60 s)."""
    return unpaid_alerts(clean_orders(spark, base_dir, once=False),
                         clean_orders(spark, base_dir, "payment_feed", once=False), timeout_s)


def order_fulfilment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order id: its events, payment matches, timeouts and shipment matches."""
    orders = clean_orders(spark, base_dir, once=False)
    payments = clean_orders(spark, base_dir, "payment_feed", once=False)
    shipments = clean_orders(spark, base_dir, "shipment_feed", once=False)
    base = orders.groupBy("order_id").agg(
        F.count_distinct("event_id").alias("order_events"),
        F.min("event_ts").alias("first_order_ts"),
        F.max("event_ts").alias("last_order_ts"),
    )
    pay = payment_outcomes(orders, payments).groupBy("order_id").agg(
        F.count(F.when(F.col("outcome") == "matched", 1)).alias("payments_matched"),
        F.count(F.when(F.col("outcome") == "timeout", 1)).alias("timeouts"),
    )
    ship = shipment_pairs(orders, shipments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments_matched"))
    out = base.join(pay, "order_id", "left").join(ship, "order_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "order_id", "order_events", "first_order_ts", "last_order_ts",
        F.coalesce("payments_matched", zero).alias("payments_matched"),
        F.coalesce("timeouts", zero).alias("timeouts"),
        F.coalesce("shipments_matched", zero).alias("shipments_matched"),
        (F.coalesce("payments_matched", zero) > 0).alias("paid"),
        (F.coalesce("shipments_matched", zero) > 0).alias("shipped"),
    )


def utc_date(col: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / F.lit(86400)).cast("int"))


def _outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_outcomes(clean_orders(spark, base_dir, once=False),
                            clean_orders(spark, base_dir, "payment_feed", once=False))


def payment_timeout_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily matched and timed-out counts per sales channel of the order event."""
    return (
        _outcomes(spark, base_dir)
        .groupBy(utc_date("order_ts").alias("day"), "channel")
        .agg(
            F.count(F.when(F.col("outcome") == "matched", 1)).alias("matched"),
            F.count(F.when(F.col("outcome") == "timeout", 1)).alias("timed_out"),
        )
        .withColumn("timeout_share",
                    F.col("timed_out") / (F.col("matched") + F.col("timed_out")).cast("double"))
    )


def _delays(spark: SparkSession, base_dir: str) -> DataFrame:
    return _outcomes(spark, base_dir).where(F.col("outcome") == "matched").select(
        "channel",
        ((F.unix_micros("payment_ts") - F.unix_micros("order_ts")) / F.lit(1e6)).alias("delay_s"),
    )


def payment_delay_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: count, mean, min and max of payment delay for matched orders."""
    return _delays(spark, base_dir).groupBy("channel").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("delay_s").alias("mean_delay_s"),
        F.min("delay_s").alias("min_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
    )


# Rank error of the quantile sketch is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def payment_delay_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of payment delay per channel (mergeable sketch)."""
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _delays(spark, base_dir)
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
        .select("channel", "pairs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def feed_merge_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and payments as one side-tagged timeline per order id, with positions."""
    tl = merge_feeds(clean_orders(spark, base_dir, once=False),
                     clean_orders(spark, base_dir, "payment_feed", once=False),
                     ["order_id"], "event_ts", "event_ts", ["event_id"], ["event_id", "payment_id"])
    return timeline_positions(tl, ["order_id"], dedup=True).select(
        "order_id",
        F.when(F.col("_side") == 0, F.lit("order")).otherwise(F.lit("payment")).alias("side"),
        F.coalesce(F.col("_l.event_id"), F.col("_r.event_id")).alias("event_id"),
        F.col("_t").alias("event_ts"),
        F.col("_r.payment_id").alias("payment_id"),
        "pos",
    )


def orphan_payment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose order id never occurs in the cleaned order feed (an anti join).

    The order side is reduced to its distinct ids first (combined map-side), so a busy order
    id is one row on that side of the join.
    """
    orders = clean_orders(spark, base_dir, once=False).select("order_id").distinct()
    payments = clean_orders(spark, base_dir, "payment_feed")
    return payments.join(orders, "order_id", "left_anti").select(
        "event_id", "order_id", "payment_id", "event_ts", "amount", "method")


# Reference SQL (DuckDB dialect).  The matching queries state the run rule directly: a row
# starts a run when the previous row of its order is on the same side (or, with the timeout,
# 60 s or more older); odd offsets from the run start pair with the row before them.

_CLEAN_SQL = """
o AS (SELECT DISTINCT ON (event_id) * FROM order_feed WHERE order_id IS NOT NULL AND event_ts IS NOT NULL),
{other} AS (SELECT DISTINCT ON (event_id) * FROM {feed} WHERE order_id IS NOT NULL AND event_ts IS NOT NULL)
"""

ORDER_SHIPMENT_MATCHING_SQL = "WITH " + _CLEAN_SQL.format(other="s", feed="shipment_feed") + """,
tl AS (SELECT order_id, event_ts AS t, 0 AS side, event_id, NULL::VARCHAR AS sid FROM o
       UNION ALL SELECT order_id, event_ts, 1, event_id, shipment_id FROM s),
a AS (SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS pside, lag(event_id) OVER w AS pid,
             lag(t) OVER w AS pt, lag(sid) OVER w AS psid
      FROM tl WINDOW w AS (PARTITION BY order_id ORDER BY t, side, event_id)),
b AS (SELECT *, max(CASE WHEN pside IS NULL OR pside = side THEN rn END) OVER (
                   PARTITION BY order_id ORDER BY t, side, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs FROM a)
SELECT order_id,
       CASE WHEN side = 0 THEN event_id ELSE pid END AS order_event_id,
       CASE WHEN side = 0 THEN t ELSE pt END AS order_ts,
       CASE WHEN side = 1 THEN event_id ELSE pid END AS shipment_event_id,
       CASE WHEN side = 1 THEN sid ELSE psid END AS shipment_id,
       CASE WHEN side = 1 THEN t ELSE pt END AS shipment_ts,
       t AS matched_at,
       'Order: ' || order_id || ' matched with Shipment: ' || coalesce(CASE WHEN side = 1 THEN sid ELSE psid END, 'null') AS message
FROM b WHERE (rn - rs) % 2 = 1
"""

SHIPPING_BACKLOG_DAILY_SQL = "WITH " + _CLEAN_SQL.format(other="s", feed="shipment_feed") + """,
tl AS (SELECT order_id, event_ts AS t, 0 AS side, event_id FROM o
       UNION ALL SELECT order_id, event_ts, 1, event_id FROM s),
a AS (SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS pside, lead(t) OVER w AS until
      FROM tl WINDOW w AS (PARTITION BY order_id ORDER BY t, side, event_id)),
b AS (SELECT *, max(CASE WHEN pside IS NULL OR pside = side THEN rn END) OVER (
                   PARTITION BY order_id ORDER BY t, side, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs FROM a),
waits AS (SELECT side, t, until FROM b WHERE (rn - rs) % 2 = 0),
days AS (SELECT unnest(generate_series(min(CAST(timezone('UTC', t) AS DATE)), max(CAST(timezone('UTC', t) AS DATE)),
                                       INTERVAL 1 DAY))::DATE AS day FROM tl)
SELECT day, count(*) FILTER (WHERE side = 0) AS waiting_orders, count(*) FILTER (WHERE side = 1) AS waiting_shipments,
       min(t) FILTER (WHERE side = 0) AS oldest_order_ts
FROM days LEFT JOIN waits ON CAST(timezone('UTC', t) AS DATE) <= day
                         AND (until IS NULL OR CAST(timezone('UTC', until) AS DATE) > day)
GROUP BY day
"""

_PAYMENT_RUNS_SQL = "WITH " + _CLEAN_SQL.format(other="p", feed="payment_feed") + """,
tl AS (SELECT order_id, event_ts AS t, 0 AS side, event_id, NULL::VARCHAR AS pay FROM o
       UNION ALL SELECT order_id, event_ts, 1, event_id, payment_id FROM p),
a AS (SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS pside, lag(event_id) OVER w AS pid,
             lag(t) OVER w AS pt, lag(pay) OVER w AS ppay, lead(t) OVER w AS nt
      FROM tl WINDOW w AS (PARTITION BY order_id ORDER BY t, side, event_id)),
b AS (SELECT *, max(CASE WHEN pside IS NULL OR pside = side OR t >= pt + INTERVAL 60 SECOND THEN rn END) OVER (
                   PARTITION BY order_id ORDER BY t, side, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs FROM a)
"""

ORDER_PAYMENT_MATCHING_SQL = _PAYMENT_RUNS_SQL + """
SELECT 'matched' AS outcome, order_id,
       CASE WHEN side = 0 THEN event_id ELSE pid END AS order_event_id,
       CASE WHEN side = 0 THEN t ELSE pt END AS order_ts,
       CASE WHEN side = 1 THEN event_id ELSE pid END AS payment_event_id,
       CASE WHEN side = 1 THEN pay ELSE ppay END AS payment_id,
       CASE WHEN side = 1 THEN t ELSE pt END AS payment_ts,
       t AS emitted_at,
       'Order ' || order_id || ' has been matched with payment ' || coalesce(CASE WHEN side = 1 THEN pay ELSE ppay END, 'null') AS message
FROM b WHERE (rn - rs) % 2 = 1
UNION ALL
SELECT 'timeout', order_id, event_id, t, NULL, NULL, NULL, t + INTERVAL 60 SECOND,
       'Order ' || order_id || ' did not receive a payment within the expected time.'
FROM b WHERE (rn - rs) % 2 = 0 AND side = 0 AND (nt IS NULL OR nt >= t + INTERVAL 60 SECOND)
"""

UNPAID_ORDER_ALERTS_SQL = _PAYMENT_RUNS_SQL + """
SELECT order_id, event_id AS order_event_id, t AS order_ts, t + INTERVAL 60 SECOND AS alert_at,
       'Order ' || order_id || ' did not receive a payment within the expected time.' AS message
FROM b WHERE (rn - rs) % 2 = 0 AND side = 0 AND (nt IS NULL OR nt >= t + INTERVAL 60 SECOND)
"""

FEED_MERGE_TIMELINE_SQL = "WITH " + _CLEAN_SQL.format(other="p", feed="payment_feed") + """,
tl AS (SELECT order_id, 'order' AS side, 0 AS s, event_id, event_ts, NULL::VARCHAR AS payment_id FROM o
       UNION ALL SELECT order_id, 'payment', 1, event_id, event_ts, payment_id FROM p)
SELECT order_id, side, event_id, event_ts, payment_id,
       row_number() OVER (PARTITION BY order_id ORDER BY event_ts, s, event_id) AS pos
FROM tl
"""

ORPHAN_PAYMENT_REPORT_SQL = "WITH " + _CLEAN_SQL.format(other="p", feed="payment_feed") + """
SELECT event_id, order_id, payment_id, event_ts, amount, method
FROM p WHERE order_id NOT IN (SELECT order_id FROM o)
"""

PAYMENT_DELAY_BY_CHANNEL_SQL = f"""
WITH m AS ({ORDER_PAYMENT_MATCHING_SQL}),
     ch AS (SELECT DISTINCT ON (event_id) event_id, channel FROM order_feed),
     d AS (SELECT ch.channel, (epoch_us(m.payment_ts) - epoch_us(m.order_ts)) / 1e6 AS delay_s
           FROM m JOIN ch ON m.order_event_id = ch.event_id WHERE m.outcome = 'matched')
SELECT channel, count(*) AS pairs, avg(delay_s) AS mean_delay_s, min(delay_s) AS min_delay_s,
       max(delay_s) AS max_delay_s
FROM d GROUP BY channel
"""

PAYMENT_TIMEOUT_DAILY_SQL = f"""
WITH m AS ({ORDER_PAYMENT_MATCHING_SQL}),
     ch AS (SELECT DISTINCT ON (event_id) event_id, channel FROM order_feed),
     d AS (SELECT CAST(timezone('UTC', m.order_ts) AS DATE) AS day, ch.channel, m.outcome
           FROM m JOIN ch ON m.order_event_id = ch.event_id)
SELECT day, channel, count(*) FILTER (WHERE outcome = 'matched') AS matched,
       count(*) FILTER (WHERE outcome = 'timeout') AS timed_out,
       count(*) FILTER (WHERE outcome = 'timeout') / count(*) AS timeout_share
FROM d GROUP BY day, channel
"""


def processing_time_matching(spark: SparkSession, base_dir: str, timeout_s: float = PAYMENT_TIMEOUT_S) -> DataFrame:
    """Order-payment matching on the arrival clock with one-minute timers never cancelled.

    Rows are taken in arrival order (``ingest_ts``), each event once; a firing timer clears
    whatever waits, so an old timer can expire a newer order early.  One row per outcome.
    """
    from keyline.operators.timers import stale_timer_matches

    def arrivals(name: str, side: int, ref):
        feed = distinct_events(read_table(spark, base_dir, name)).where(F.col("order_id").isNotNull())
        return feed.select(F.col("order_id").alias("k"), F.unix_micros("ingest_ts").alias("us"),
                           F.lit(side).alias("side"), F.col("event_id").alias("eid"), ref.alias("ref"))

    rows = arrivals("order_feed", 0, F.lit(None).cast("string")).unionByName(
        arrivals("payment_feed", 1, F.col("payment_id")))
    out = stale_timer_matches(rows, timeout_s)
    return out.select(
        "outcome",
        F.col("key").alias("order_id"),
        F.col("left_id").alias("order_event_id"),
        F.col("right_id").alias("payment_event_id"),
        F.col("right_ref").alias("payment_id"),
        F.col("at").alias("emitted_at"),
        F.when(F.col("outcome") == "matched",
               F.concat(F.lit("Order "), F.col("key"), F.lit(" has been matched with payment "),
                        F.coalesce(F.col("right_ref"), F.lit("null"))))
        .otherwise(F.concat(F.lit("Order "), F.col("key"),
                            F.lit(" did not receive a payment within the expected time."))).alias("message"),
    )
