"""Streaming forms of the jobs: feeds replayed as streams, state in checkpoints.

Every job here replays stored feeds in arrival order (``keyline.streaming.replay``), slice by
slice: it runs until a slice is consumed and restarts from its checkpoint for the next.  Jobs
that hold rows back finish on an end-of-input signal.  The result is read back from the sink, so it shows
exactly what a downstream reader of the table sees.

* Order-sensitive jobs handle the rows that the watermark has passed with the joins and windows of
  their batch jobs (``keyline.streaming.event_order``).
* Snapshot jobs whose winner does not depend on arrival order (last write by event time,
  highest version) are streaming aggregations in update mode, merged into a ``KeyedTable``.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from keyline.functions.maps import put_entry, sorted_map
from keyline.operators.timeline import seconds_interval
from keyline.plans import comments, credentials, devices, kv, orders, students
from keyline.session import computed_once
from keyline.sources.feeds import distinct_events, read_table
from keyline.sources.schemas import SCHEMAS
from keyline.streaming.arrival import write_batch
from keyline.streaming.event_order import EventOrder, Step, interval_micros, remembered
from keyline.streaming.replay import (
    replay,
    run_available,
    signal_end_of_input,
    stage,
    state_partitions,
    stored_slices,
    work_dir,
)
from keyline.streaming.sinks import KeyedTable, append_parquet

DEFAULT_SLICES = 3


def _s(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


@dataclass
class Feed:
    """A replayed table and how it enters the processor."""

    table: str
    project: Callable[[DataFrame], DataFrame]
    time_col: str = "event_ts"


class Replay:
    """One run of a streaming job: its input slices, checkpoint and output folder."""

    def __init__(self, spark: SparkSession, base_dir: str, job: str, tables: list[str],
                 slices: int = DEFAULT_SLICES):
        self.spark = spark
        self.root = work_dir(spark, job)
        self.checkpoint = posixpath.join(self.root, "checkpoint")
        self.out = posixpath.join(self.root, "out")
        self.slices = {t: stored_slices(read_table(spark, base_dir, t), slices) for t in tables}

    def input(self, table: str) -> str:
        return posixpath.join(self.root, "in", table)

    def stream(self, table: str) -> DataFrame:
        return replay(self.spark, self.input(table), SCHEMAS[table])

    def run(self, build: Callable, end: tuple[str, str] | None = None) -> None:
        """Process slice after slice, restarting the query that ``build`` makes from its checkpoint.

        ``end`` names a table and its time column, through which the end of input is signalled.
        """
        for number, parts in enumerate(zip(*self.slices.values())):
            for table, part in zip(self.slices, parts):
                stage(part, self.input(table), number)
            self._continue(build)
        if end:
            table, time_col = end
            signal_end_of_input(self.spark, self.input(table), SCHEMAS[table], time_col)
            self._continue(build)

    def _continue(self, build: Callable) -> None:
        with state_partitions(self.spark):
            run_available(build())


def _needed_lateness(run: Replay, time_cols: dict[str, str]) -> int:
    """The smallest bound, in microseconds, with which no stored row comes too late."""
    times = reduce(DataFrame.union, [
        part.select(F.lit(nth).alias("nth"), F.unix_micros(time_cols[t]).alias("us")) for t, parts in run.slices.items() for nth, part in enumerate(parts)])
    needed, newest = 0, None
    for span in times.groupBy("nth").agg(F.min("us").alias("low"), F.max("us").alias("high")).where("high is not null").orderBy("nth").collect():
        needed = max(needed, 0 if newest is None else newest - span.low)
        newest = span.high if newest is None else max(newest, span.high)
    return needed


def _event_order(spark, base_dir, job, feeds: list[Feed], keys, step: Step, lateness: str | None, first: DataFrame | None = None,
                 updates: StructType | None = None, prepare: Callable[[DataFrame, Column], DataFrame] | None = None) -> Replay:
    """Run ``step`` on the feeds' rows in event order (``keyline.streaming.event_order``).

    Rows carry their table's name as ``feed``.  Results are appended to the output folder, or with a schema in
    ``updates`` they update a table there that has the stream's keys.
    Without ``lateness`` the bound is the one that the stored rows need.
    """
    run = Replay(spark, base_dir, job, [f.table for f in feeds])
    time_col = feeds[0].time_col
    bound = _needed_lateness(run, {f.table: f.time_col for f in feeds}) if lateness is None else interval_micros(spark, lateness)

    def write(result: DataFrame, number: int) -> None:
        if updates is None:
            write_batch(result, run.out, number)
        else:
            KeyedTable(run.out, keys, updates).apply(result, number)

    order = EventOrder(spark, run.checkpoint, keys, time_col, bound, step, write, first, prepare)

    def build():
        rows = [f.project(run.stream(f.table)).withColumn("feed", F.lit(f.table)) for f in feeds]
        merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
        return merged.writeStream.foreachBatch(order.handle).option("checkpointLocation", run.checkpoint)

    run.run(build, end=(feeds[0].table, time_col))
    return run


def _appended(spark: SparkSession, run: Replay, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(run.out).select(*schema.fieldNames())


def _feed(table: str, *columns: str, time_col: str = "event_ts") -> Feed:
    return Feed(table, lambda d: d.select(*columns), time_col)


def _latest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row of each key."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("last")).select(*keys, "last.*")


# Order matching ---------------------------------------------------------------------------

SHIPMENT_OUT = _s(("order_id", StringType()), ("order_event_id", LongType()),
                  ("order_ts", TimestampType()), ("shipment_event_id", LongType()),
                  ("shipment_id", StringType()), ("shipment_ts", TimestampType()),
                  ("matched_at", TimestampType()), ("message", StringType()))
PAYMENT_OUT = _s(("outcome", StringType()), ("order_id", StringType()),
                 ("order_event_id", LongType()), ("order_ts", TimestampType()),
                 ("payment_event_id", LongType()), ("payment_id", StringType()),
                 ("payment_ts", TimestampType()), ("emitted_at", TimestampType()),
                 ("message", StringType()))


def _ended(annotated: DataFrame) -> DataFrame:
    """The rows of matched timelines that pairs, timeouts and waiting events are taken from, without what these don't need."""
    return annotated.where("_paired or _expired").drop("_o", "_next", "_runpos")


def _match_shipments(spark, base_dir, lateness, since=None, first=None) -> Replay:
    def project(d: DataFrame, *columns: str) -> DataFrame:
        return (d if since is None else d.where(F.col("event_ts") >= F.lit(since))).select("order_id", "event_ts", "event_id", *columns)

    def match(rows: DataFrame, until: Column) -> DataFrame:
        return _ended(orders.match_shipments(rows.where("feed = 'order_feed'"), rows.where("feed = 'shipment_feed'")))

    def step(annotated: DataFrame, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
        waiting = orders.waiting_for_shipment(annotated)
        return orders.shipment_pair_rows(annotated), waiting.withColumn("feed", F.concat("side", F.lit("_feed"))).drop("side")

    feeds = [Feed("order_feed", lambda d: project(d, "channel")), Feed("shipment_feed", lambda d: project(d, "shipment_id"))]
    return _event_order(spark, base_dir, "order_shipment_matching", feeds, ["order_id"], step, lateness, first, prepare=match)


def order_shipment_matching_stream(spark: SparkSession, base_dir: str,
        lateness: str | None = None) -> DataFrame:
    """Order-shipment matching over both feeds read as streams in arrival order."""
    return _appended(spark, _match_shipments(spark, base_dir, lateness), SHIPMENT_OUT)


def order_shipment_handover(spark: SparkSession, base_dir: str, lateness: str | None = None,
                            cutover: dt.datetime = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Order-shipment matching in two phases: a batch run up to ``cutover``, then a stream that goes on.

    The events that the batch run leaves waiting become the stream's starting state, so no pair is lost
    or changed by the handover.  History is decided by event time, however late an event arrived.
    """
    root = work_dir(spark, "shipment_handover")
    past = [orders.clean_orders(spark, base_dir, t, once=False).where(F.col("event_ts") < F.lit(cutover)) for t in ("order_feed", "shipment_feed")]
    with computed_once(_ended(orders.match_shipments(*past))) as annotated:
        orders.shipment_pair_rows(annotated).write.parquet(posixpath.join(root, "history"))
        orders.waiting_for_shipment(annotated).write.parquet(posixpath.join(root, "waiting"))
    waiting = spark.read.parquet(posixpath.join(root, "waiting")).select(
        "order_id", "event_ts", "event_id", "shipment_id", F.concat("side", F.lit("_feed")).alias("feed"))
    live = _appended(spark, _match_shipments(spark, base_dir, lateness, cutover, waiting), SHIPMENT_OUT)
    history = spark.read.schema(SHIPMENT_OUT).parquet(posixpath.join(root, "history"))
    return history.select(F.lit("history").alias("phase"), "*").unionByName(live.select(F.lit("live").alias("phase"), "*"))


WAITING_COLUMNS = ["order_id", "side", "event_id", "event_ts"]


class StateMismatch(RuntimeError):
    """A stream's stored state holds other waiting events than a batch run leaves."""


def stored_waiting(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The waiting events in a stopped matching stream's state: (order_id, side, event_id, event_ts)."""
    state = remembered(spark, checkpoint, "order_id string, event_ts timestamp, event_id long, feed string")
    return state.select("order_id", F.regexp_replace("feed", "_feed$", "").alias("side"), "event_id", "event_ts")


def waiting_differences(held: DataFrame, left: DataFrame) -> DataFrame:
    """Waiting events that only a stream's state (``held``) or only a batch run (``left``) has, with where they were ``found``."""
    both = held.withColumn("more", F.lit(1)).unionByName(left.withColumn("more", F.lit(-1)))
    more = both.groupBy(*WAITING_COLUMNS).agg(F.sum("more").alias("more")).where("more != 0")
    return more.select(*WAITING_COLUMNS, F.when(F.col("more") > 0, "only in state").otherwise("only in batch").alias("found"))


def waiting_state_audit(spark: SparkSession, base_dir: str, lateness: str | None = None) -> DataFrame:
    """The events that the stopped order-shipment stream still holds as waiting.

    They are read from its checkpoint and compared with those of a batch run.  The payment stream lets
    every event time out, so after the end of its input it may hold none.  Differences are an error.
    """
    held = stored_waiting(spark, _match_shipments(spark, base_dir, lateness).checkpoint)
    feeds = [orders.clean_orders(spark, base_dir, t, once=False) for t in ("order_feed", "shipment_feed")]
    left = orders.waiting_for_shipment(orders.match_shipments(*feeds)).select(*WAITING_COLUMNS)
    wrong = waiting_differences(held, left)
    unpaid = stored_waiting(spark, _match_payments(spark, base_dir, 60.0, lateness).checkpoint)
    wrong = wrong.unionByName(unpaid.withColumn("found", F.lit("in payment state"))).limit(20).collect()
    if wrong:
        raise StateMismatch("; ".join(f"{r.found}: {r.side} {r.event_id} of {r.order_id}" for r in wrong))
    return held


def _match_payments(spark, base_dir, timeout_s, lateness) -> Replay:
    columns = ["order_id", "event_ts", "event_id"]

    def match(rows: DataFrame, until: Column) -> DataFrame:
        annotated = orders.match_payments(rows.where("feed = 'order_feed'"), rows.where("feed = 'payment_feed'"), timeout_s)
        # The key's last event waits on while rows may still come that are in time for it.
        waits = F.col("_next").isNull() & ~F.col("_paired") & (F.col("_t") + seconds_interval(timeout_s) > until)
        return _ended(annotated.withColumn("_waits", waits))

    def step(annotated: DataFrame, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
        order = F.col("_side") == 0
        left = annotated.where("_waits").select(
            "order_id", F.col("_t").alias("event_ts"), F.coalesce("_l.event_id", "_r.event_id").alias("event_id"), F.col("_l.channel").alias("channel"),
            F.col("_r.payment_id").alias("payment_id"), F.when(order, "order_feed").otherwise("payment_feed").alias("feed"))
        return orders.payment_outcome_rows(annotated.where("not _waits"), timeout_s).select(*orders.OUTCOME_COLUMNS), left

    feeds = [_feed("order_feed", *columns, "channel"), _feed("payment_feed", *columns, "payment_id")]
    return _event_order(spark, base_dir, "order_payment_matching", feeds, ["order_id"], step, lateness, prepare=match)


def order_payment_matching_stream(spark: SparkSession, base_dir: str, timeout_s: float = 60.0,
        lateness: str | None = None) -> DataFrame:
    """Order-payment matching with an event-time timeout over both feeds as streams."""
    return _appended(spark, _match_payments(spark, base_dir, timeout_s, lateness), PAYMENT_OUT)


# Comments and profiles --------------------------------------------------------------------

def _user_rows() -> list[Feed]:
    return [_feed("profile_feed", "user_id", "event_ts", "event_id", "name", "age"),
            _feed("comment_feed", "user_id", "event_ts", "event_id", "comment_code", "sequence_num")]


def _profiles_and_comments(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where("feed = 'profile_feed'"), rows.where("feed = 'comment_feed'")


def profile_lookup_stream(spark: SparkSession, base_dir: str,
        lateness: str | None = None) -> DataFrame:
    """Latest-profile lookup of each comment with both feeds read as streams."""
    out = _s(("event_id", LongType()), ("user_id", LongType()), ("profile_event_id", LongType()),
             ("name", StringType()), ("age", IntegerType()))

    def step(rows: DataFrame, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
        profiles, said = _profiles_and_comments(rows)
        return comments.latest_profile_lookup(said, profiles), _latest(profiles, ["user_id"], ["event_ts", "event_id"])

    return _appended(spark, _event_order(spark, base_dir, "profile_lookup", _user_rows(), ["user_id"], step, lateness), out)


def comment_profile_stream(spark: SparkSession, base_dir: str,
        lateness: str | None = None) -> DataFrame:
    """Comment maps and latest profiles over both feeds read as streams."""
    out = _s(("event_id", LongType()), ("kind", StringType()), ("user_id", LongType()),
             ("comments", MapType(IntegerType(), LongType())), ("profile_event_id", LongType()),
             ("profile_name", StringType()), ("profile_age", IntegerType()))

    def step(rows: DataFrame, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
        profiles, said = _profiles_and_comments(rows)
        entries = _latest(said, ["user_id", "comment_code", "sequence_num"], ["event_ts", "event_id"])
        keep = _latest(profiles, ["user_id"], ["event_ts", "event_id"]).unionByName(entries)
        return comments.comment_maps(said, profiles, since=since), keep

    return _appended(spark, _event_order(spark, base_dir, "comment_profile", _user_rows(), ["user_id"], step, lateness), out)


def age_indexed_user_map_stream(spark: SparkSession, base_dir: str,
        lateness: str | None = None) -> DataFrame:
    """Age-indexed user maps emitted continuously from the profile feed as a stream."""
    out = _s(("event_id", LongType()), ("user_id", LongType()),
             ("users", MapType(IntegerType(), StringType())))

    def step(rows: DataFrame, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
        rows = distinct_events(rows).where(F.col("source").isin("web", "app") & F.col("age").isNotNull())
        # At equal times web comes before app.
        keep = _latest(rows.withColumn("app", F.col("source") == "app"), ["user_id", "age"], ["event_ts", "app", "event_id"])
        return comments.age_maps(rows, since), keep.drop("app")

    feed = _feed("profile_feed", "user_id", "event_ts", "event_id", "source", "name", "age")
    return _appended(spark, _event_order(spark, base_dir, "age_indexed_user_map", [feed], ["user_id"], step, lateness), out)


# Students ---------------------------------------------------------------------------------

def class_section_lists_stream(spark: SparkSession, base_dir: str,
        lateness: str | None = None) -> DataFrame:
    """Running class rosters emitted continuously from the student feed as a stream."""
    out = _s(("event_id", LongType()), ("school_id", StringType()), ("class_name", StringType()),
             ("roster", StringType()))

    def step(rows: DataFrame, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
        # A class's lists so far stand in front of its later rows as if they were one row.
        return students.class_rosters(rows, since=since), students.class_lists(distinct_events(rows)).drop("row_count")

    feed = _feed("student_feed", *students.CLASS_KEY, "event_ts", "event_id", "section", "student_name")
    return _appended(spark, _event_order(spark, base_dir, "class_section_lists", [feed], students.CLASS_KEY, step, lateness), out)


def student_school_merge_stream(spark: SparkSession, base_dir: str,
        lateness: str | None = None) -> DataFrame:
    """Student and school merge over both feeds read as streams."""
    out = _s(("trigger_event_id", LongType()), ("kind", StringType()), ("school_id", StringType()),
             ("school_name", StringType()), ("address", StringType()), ("student_id", StringType()),
             ("combined_message", StringType()))

    def step(rows: DataFrame, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
        records, schools = rows.where("feed = 'student_feed'"), rows.where("feed = 'school_feed'")
        schools = distinct_events(schools.select("school_id", "event_ts", "event_id", "school_name", "address"))
        return students.merge_students_schools(records, schools, since=since), students.latest_versions(records).withColumn("feed", F.lit("student_feed"))

    feeds = [_feed("student_feed", *students.VERSION_COLUMNS), _feed("school_feed", "school_id", "event_ts", "event_id", "school_name", "address")]
    return _appended(spark, _event_order(spark, base_dir, "student_school_merge", feeds, ["school_id"], step, lateness), out)


# Key-value feed ---------------------------------------------------------------------------

def running_state_probe_stream(spark: SparkSession, base_dir: str,
        lateness: str | None = None) -> DataFrame:
    """Running total and per-entry value on the key-value feed read as a stream."""
    out = _s(("event_id", LongType()), ("kind", StringType()), ("rec_key", StringType()),
             ("map_key", StringType()), ("total", LongType()), ("entry", LongType()))

    def step(rows: DataFrame, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
        # Remembered are the last update of each entry, and each key's total.
        events, entries, totals = (rows.where(F.col("feed") == name) for name in ("kv_feed", "entry", "total"))
        events = distinct_events(events)
        updates = events.where("op = 'put' and map_key is not null and amount is not null")
        entries = _latest(entries.unionByName(updates), ["rec_key", "map_key"], ["event_ts", "event_id"]).withColumn("feed", F.lit("entry"))
        before = rows.where("feed = 'entry'").select("rec_key", "map_key", F.col("amount").alias("entry_before"))
        sums = totals.unionByName(updates).groupBy("rec_key").agg(F.sum("amount").alias("amount")).withColumn("feed", F.lit("total"))
        probed = kv.probe_running_state(events, dedup=False).join(before, ["rec_key", "map_key"], "left").join(
            totals.select("rec_key", F.col("amount").alias("total_before")), "rec_key", "left")
        total = F.when(F.coalesce("total", "total_before").isNotNull(), F.coalesce("total", F.lit(0)) + F.coalesce("total_before", F.lit(0)))
        result = probed.select("event_id", "kind", "rec_key", "map_key", total.alias("total"), F.coalesce("entry", "entry_before").alias("entry"))
        return result, entries.unionByName(sums, allowMissingColumns=True)

    feed = _feed("kv_feed", "rec_key", "event_ts", "event_id", "op", "map_key", "amount")
    return _appended(spark, _event_order(spark, base_dir, "running_state_probe", [feed], ["rec_key"], step, lateness), out)


GROUPING_OUT = _s(("rec_key", StringType()), ("records", LongType()), ("value_list", StringType()),
                  ("last_event_id", LongType()))


def key_value_grouping_stream(spark: SparkSession, base_dir: str,
                              lateness: str | None = None) -> DataFrame:
    """Per-key newest-first value lists kept in a keyed table from the feed as a stream."""

    def step(rows: DataFrame, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
        before, new = rows.where("feed = 'lists'"), distinct_events(rows.where("feed = 'kv_feed' and op = 'put'"))
        lists = kv.final_value_lists(new).join(
            before.select("rec_key", F.col("event_id").alias("count_before"), F.col("rec_value").alias("list_before")), "rec_key", "left")
        lists = lists.select(
            "rec_key", (F.col("records") + F.coalesce("count_before", F.lit(0))).alias("records"),
            F.concat_ws(", ", "value_list", "list_before").alias("value_list"), "last_event_id")
        keep = lists.select("rec_key", F.col("records").alias("event_id"), F.col("value_list").alias("rec_value"), F.lit("lists").alias("feed"))
        return lists, before.join(lists, "rec_key", "left_anti").unionByName(keep, allowMissingColumns=True)

    feed = _feed("kv_feed", "rec_key", "event_ts", "event_id", "op", "rec_value")
    run = _event_order(spark, base_dir, "key_value_grouping", [feed], ["rec_key"], step, lateness, updates=GROUPING_OUT)
    return KeyedTable(run.out, ["rec_key"], GROUPING_OUT).read(spark)


def _snapshot_job(spark, base_dir, job, tables, build_changes, key_cols, schema, deleted=None):
    """Streaming aggregation in update mode whose changed rows are merged into a keyed table."""
    run = Replay(spark, base_dir, job, tables)
    table = KeyedTable(run.out, key_cols, schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id, deleted)

    def build():
        changes = build_changes({t: run.stream(t) for t in tables})
        return changes.writeStream.outputMode("update").foreachBatch(upsert).option(
            "checkpointLocation", run.checkpoint)

    run.run(build)
    return table.read(spark)


SNAPSHOT_OUT = _s(("rec_key", StringType()), ("map_key", StringType()), ("value", StringType()),
                  ("amount", LongType()), ("event_id", LongType()))


def changelog_snapshot_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put/remove log merged into a snapshot table (insert, update, delete) as a stream."""

    def changes(streams):
        changed = streams["kv_feed"].where(F.col("op").isin("put", "remove") & F.col("map_key").isNotNull()
                                      & F.col("rec_key").isNotNull())
        w = F.max_by(F.struct("op", F.col("rec_value").alias("value"), "amount", "event_id"),
                     F.struct("event_ts", "event_id"))
        return changed.groupBy("rec_key", "map_key").agg(w.alias("w")).select(
            "rec_key", "map_key", "w.value", "w.amount", "w.event_id",
            (F.col("w.op") == "remove").alias("_removed"))

    return _snapshot_job(spark, base_dir, "changelog_snapshot", ["kv_feed"], changes,
                         ["rec_key", "map_key"], SNAPSHOT_OUT, "_removed")


DIMENSION_OUT = _s(("rec_key", StringType()), ("attrs", MapType(StringType(), StringType())))


def dimension_map_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current attribute maps kept in a keyed table from snapshots and patches as streams."""

    def changes(streams):
        maps = streams["attribute_maps"].where(F.col("rec_key").isNotNull()).select(
            "rec_key", "event_ts", "event_id", F.lit(0).alias("side"), "attrs",
            F.lit(None).cast("string").alias("rec_value"))
        patches = streams["kv_feed"].where((F.col("op") == "put") & F.col("rec_key").isNotNull()).select(
            "rec_key", "event_ts", "event_id", F.lit(1).alias("side"),
            F.lit(None).cast(MapType(StringType(), StringType())).alias("attrs"), "rec_value")
        both = maps.unionByName(patches)
        order = F.struct("event_ts", "side", "event_id")
        agg = both.groupBy("rec_key").agg(
            F.max_by(F.struct("attrs", "event_ts", "event_id"),
                     F.when(F.col("side") == 0, order)).alias("m"),
            F.max_by(F.struct("rec_value", "event_ts", "event_id"),
                     F.when(F.col("side") == 1, order)).alias("p"),
        )
        later = F.col("p").isNotNull() & F.col("m").isNotNull() & (
            F.struct(F.col("p.event_ts"), F.lit(1), F.col("p.event_id"))
            > F.struct(F.col("m.event_ts"), F.lit(0), F.col("m.event_id")))
        attrs = F.when(later, put_entry(F.col("m.attrs"), F.col("rec_key"), F.col("p.rec_value"))
                       ).otherwise(F.col("m.attrs"))
        return agg.select("rec_key", sorted_map(attrs).alias("attrs"),
                          F.col("m.attrs").isNull().alias("_no_map"))

    return _snapshot_job(spark, base_dir, "dimension_map_upsert", ["attribute_maps", "kv_feed"],
                         changes, ["rec_key"], DIMENSION_OUT, "_no_map")


LATEST_STUDENT_OUT = _s(("school_id", StringType()), ("student_id", StringType()), ("seq", IntegerType()),
                        ("mesg", StringType()), ("student_name", StringType()), ("event_id", LongType()),
                        ("event_ts", TimestampType()))


def latest_student_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest student versions kept in a keyed table from the student feed as a stream."""

    def changes(streams):
        st = streams["student_feed"].where(F.col("school_id").isNotNull() & F.col("student_id").isNotNull())
        rank = F.struct((-F.col("seq").cast("long")).alias("s"), "event_ts", "event_id")
        return st.groupBy("school_id", "student_id").agg(
            F.min_by(F.struct(*LATEST_STUDENT_OUT.fieldNames()), rank).alias("v")).select("v.*")

    return _snapshot_job(spark, base_dir, "latest_student_upsert", ["student_feed"], changes,
                         ["school_id", "student_id"], LATEST_STUDENT_OUT)


NESTED_OUT = _s(("user_id", LongType()), ("comment_code", IntegerType()), ("sequence_num", IntegerType()),
                ("name", StringType()), ("age", IntegerType()), ("event_id", LongType()))


def nested_user_map_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-level user map kept in a keyed table from the comment feed as a stream."""

    def changes(streams):
        cm = streams["comment_feed"].where(F.col("user_id").isNotNull())
        return cm.groupBy("user_id", "comment_code", "sequence_num").agg(
            F.max_by(F.struct("name", "age", "event_id"), F.struct("event_ts", "event_id")).alias("w")
        ).select("user_id", "comment_code", "sequence_num", "w.name", "w.age", "w.event_id")

    return _snapshot_job(spark, base_dir, "nested_user_map", ["comment_feed"], changes,
                         ["user_id", "comment_code", "sequence_num"], NESTED_OUT)


# Device log and credentials ---------------------------------------------------------------

def device_log_clean_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The device log cleaned row by row as it is read as a stream."""
    run = Replay(spark, base_dir, "device_log_clean", ["device_log"])

    def build():
        cleaned = devices.clean_log(run.stream("device_log")).select(*devices.CLEAN_COLUMNS)
        return append_parquet(cleaned, run.out, run.checkpoint)

    run.run(build)
    return spark.read.parquet(run.out).select(*devices.CLEAN_COLUMNS)


CREDENTIAL_OUT = _s(("log_id", LongType()), ("service_key", StringType()), ("received_at", TimestampType()),
                    ("secret_token", StringType()), ("refreshed", BooleanType()),
                    ("expires_at", TimestampType()))


def credential_cache_stream(spark: SparkSession, base_dir: str, ttl_s: float = 86400.0,
        lateness: str | None = None) -> DataFrame:
    """The 24-hour credential cache over the device log read as a stream."""
    versions = read_table(spark, base_dir, "credential_versions")

    def step(rows: DataFrame, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
        # The event that opened a service's cache period opens it again.
        served = credentials.cache_enrichment(rows, versions, ttl_s)
        opened = _latest(served.where("refreshed").select("service_key", "received_at", "log_id"), ["service_key"], ["received_at", "log_id"])
        return served.where(F.col("received_at") >= since), opened

    feed = _feed("device_log", "service_key", "received_at", "log_id", time_col="received_at")
    return _appended(spark, _event_order(spark, base_dir, "credential_cache", [feed], ["service_key"], step, lateness), CREDENTIAL_OUT)


def table_replay_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the order feed as a stream into a Parquet folder and read the folder back."""
    run = Replay(spark, base_dir, "table_replay", ["order_feed"])

    def build():
        return append_parquet(run.stream("order_feed"), run.out, run.checkpoint)

    run.run(build)
    return spark.read.schema(SCHEMAS["order_feed"]).parquet(run.out)
