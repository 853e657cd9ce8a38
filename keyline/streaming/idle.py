"""Entries of idle keys leave the live state for an archive and come back at the key's next use.

The change log is read as a stream.  After every micro-batch the live state holds only keys that were used
within the idle time, so it stays small however many keys the log has ever named.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators.running import running_scan
from keyline.plans.kv import entry_ops, kv_events
from keyline.plans.snapshots import entries_at
from keyline.session import computed_once
from keyline.streaming.arrival import ArrivalReplay, write_batch
from keyline.streaming.replay import work_dir

ENTRY = "rec_key string, map_key string, event_ts timestamp, event_id long, op string, rec_value string, amount long"
HELD = ENTRY + ", last_used_at timestamp, archived_at timestamp, restored_at timestamp, batch int"
RESTORED = "rec_key string, last_used_at timestamp, back_at timestamp, batch int"
ANSWER = "event_id long, rec_key string, map_key string, found boolean, value string, amount long"
COLUMNS = [c.split()[0] for c in ENTRY.split(", ")]


def _stretches(uses: DataFrame, idle_us: int) -> DataFrame:
    """(rec_key, slot, nth, ends, last_used_at, next_use): a key's uses less than the idle time apart are one stretch.

    Uses are first reduced to the first and last of each ``slot`` as long as the idle time.
    """
    slots = uses.groupBy("rec_key", "slot").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last_used_at"))
    in_order = Window.partitionBy("rec_key").orderBy("slot")
    gap = F.unix_micros("next_use") - F.unix_micros("last_used_at")
    ends = F.col("next_use").isNull() | (gap >= idle_us)
    before = F.sum(F.col("ends").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return slots.withColumn("next_use", F.lead("first").over(in_order)).withColumn("ends", ends).withColumn("nth", F.coalesce(before, F.lit(0)))


def idle_key_archiving(spark: SparkSession, base_dir: str, idle: dt.timedelta = dt.timedelta(days=1), root: str | None = None,
                       span: dt.timedelta = dt.timedelta(days=4), spans: int | None = None) -> DataFrame:
    """Every time a key's entries were archived, and when they came back.

    ``root`` also gets the answers to all gets (see :func:`answers`).  ``spans`` ends the run early; a later run
    with the same ``root`` goes on from there.  Changes without a key are no key's and are left out.
    """
    root = root or work_dir(spark, "idle_keys")
    used = F.col("map_key").isNotNull() & F.col("rec_key").isNotNull() & F.col("op").isin("put", "get", "remove")
    run = ArrivalReplay(spark, {"kv_feed": kv_events(spark, base_dir, used, once=False)}, span, root, "event_ts")
    held, restored, answered = (posixpath.join(root, t) for t in ("held", "restored", "answers"))
    idle_us = int(idle.total_seconds() * 1_000_000)
    slot = F.floor(F.unix_micros("event_ts") / idle_us).alias("slot")

    def entries_before(rows: DataFrame, number: int) -> DataFrame:
        """Live entries, and the archived ones of keys that ``rows`` use again; only the latter have ``archived_at``."""
        if not run.rows_before(number):
            return spark.createDataFrame([], HELD)
        before = spark.read.schema(HELD).parquet(held).where(F.col("batch") < number)
        latest = max(n for n in range(number) if min(run.sizes) + n in run.sizes)
        live = before.where((F.col("batch") == latest) & F.col("archived_at").isNull())
        gone = spark.read.schema(RESTORED).parquet(restored).where(F.col("batch") < number)
        away = before.where("archived_at is not null and restored_at is null").join(gone, ["rec_key", "last_used_at"], "left_anti")
        return live.unionByName(away.join(rows.select("rec_key").distinct(), "rec_key", "left_semi"))

    def handle(rows: DataFrame, number: int) -> None:
        with (computed_once(rows.select(*COLUMNS).dropDuplicates(["event_id"])) as rows,
              computed_once(entries_before(rows, number).select(*COLUMNS, "last_used_at", "archived_at")) as stored):
            clock = rows.agg(F.max("event_ts")).first()[0]
            live, back = stored.where("archived_at is null"), stored.where("archived_at is not null")
            first = rows.groupBy("rec_key").agg(F.min("event_ts").alias("back_at"))
            write_batch(back.select("rec_key", "last_used_at").distinct().join(first, "rec_key"), restored, number)

            known = stored.select(*COLUMNS)
            state = F.when(F.col("op") != "get", F.struct("op", "rec_value", "amount"))
            told = running_scan(rows.unionByName(known), ["rec_key", "map_key"], ["event_ts", "event_id"], "event_ts", {"now": ("last", state)})
            put = F.coalesce(F.col("now.op") == "put", F.lit(False))
            write_batch(told.where("op = 'get'").select(
                "event_id", "rec_key", "map_key", put.alias("found"), F.when(put, F.col("now.rec_value")).alias("value"),
                F.when(put, F.col("now.amount")).alias("amount")), answered, number)

            carried = live.select("rec_key", F.col("last_used_at").alias("event_ts")).distinct()
            stretches = _stretches(rows.select("rec_key", "event_ts").unionByName(carried).select("rec_key", "event_ts", slot), idle_us)
            since = entry_ops(rows).select("*", slot).join(stretches.select("rec_key", "slot", F.col("nth").alias("since")), ["rec_key", "slot"])
            changes = since.drop("slot").unionByName(known.withColumn("since", F.lit(0).cast("long")))
            entries = entries_at(changes, stretches.groupBy("rec_key").agg(F.max("nth").alias("last")))
            ends = stretches.where("ends").select("rec_key", "nth", "last_used_at", F.col("next_use").alias("restored_at"))
            due = F.timestamp_micros(F.unix_micros("last_used_at") + idle_us)
            write_batch(entries.join(ends, ["rec_key", "nth"]).select(
                "rec_key", "map_key", "event_ts", "event_id", F.lit("put").alias("op"), F.col("value").alias("rec_value"), "amount",
                "last_used_at", F.when(due <= F.lit(clock), due).alias("archived_at"), "restored_at"), held, number)

    run.run(handle, spans)
    if not run.sizes:
        return spark.createDataFrame([], "rec_key string, last_used_at timestamp, archived_at timestamp, entries long, restored_at timestamp")
    archived = spark.read.schema(HELD).parquet(held).where("archived_at is not null").groupBy("rec_key", "last_used_at", "archived_at").agg(
        F.count("*").alias("entries"), F.max("restored_at").alias("restored_at"))
    later = spark.read.schema(RESTORED).parquet(restored).drop("batch")
    return archived.join(later, ["rec_key", "last_used_at"], "left").select(
        "rec_key", "last_used_at", "archived_at", "entries", F.coalesce("restored_at", "back_at").alias("restored_at"))


def answers(spark: SparkSession, root: str) -> DataFrame:
    """What a run in ``root`` answered to every get."""
    return spark.read.schema(ANSWER).parquet(posixpath.join(root, "answers")).drop("batch")
