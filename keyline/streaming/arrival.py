"""Replaying stored feeds as one stream in arrival order.

Stored feeds lie in any number of files of any size, with rows in any order.  A clock drives their replay:
Spark's rate source steps forward by a fixed span of arrival time per micro-batch, so the offset in the
checkpoint is an arrival time, and a restarted query continues with the span after the last one that
was finished.  Each micro-batch reads just the rows that arrived in its span; the bounds are pushed
down to the files.  Nothing is copied, and neither files nor spans change what comes after what.

A handler gets every span's rows as a DataFrame.  A span is handled again if a run broke off in it, so
handlers write with ``write_batch``, which replaces what the span wrote before.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.ordering import positions
from keyline.sources.feeds import read_table
from keyline.streaming.replay import work_dir

ARRIVAL_COLUMNS = ["event_id", "order_id", "event_ts", "ingest_ts"]
Handler = Callable[[DataFrame, int], None]


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch's rows to ``table`` exactly once, however often it is handled."""
    df.write.mode("overwrite").parquet(posixpath.join(table, f"batch={batch_id}"))


class ArrivalReplay:
    """A replay of ``feeds`` (name to stored rows) in spans of ``span`` arrival time, aligned to the epoch.

    ``clock`` is the column with the arrival time, never null.  ``root`` keeps the checkpoint; a replay made again with
    the same root, feeds and span continues where the last one stopped.
    """

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame], span: dt.timedelta, root: str, clock: str = "ingest_ts"):
        self.spark, self.seconds, self.root, self.clock = spark, int(span.total_seconds()), root, clock
        self.rows = reduce(DataFrame.unionByName, [df.withColumns({"feed": F.lit(name), "_nth": F.lit(nth)}) for nth, (name, df) in enumerate(feeds.items())])
        place = F.floor(F.unix_seconds(clock) / self.seconds)
        # One number per span, however many rows it has.
        self.sizes = {r.place: r.n for r in self.rows.groupBy(place.alias("place")).agg(F.count("*").alias("n")).collect()}

    def start(self, number: int) -> int:
        """When a span starts, in seconds since the epoch."""
        return (min(self.sizes) + number) * self.seconds

    def rows_before(self, number: int) -> int:
        """How many rows arrived before a span."""
        return sum(n for place, n in self.sizes.items() if place < min(self.sizes) + number)

    def spans_before(self, number: int) -> int:
        """How many spans with rows come before a span."""
        return sum(place < min(self.sizes) + number for place in self.sizes)

    def arrived(self, number: int) -> DataFrame:
        """The rows that arrived in a span."""
        low, high = (F.timestamp_seconds(F.lit(self.start(n))) for n in (number, number + 1))
        return self.rows.where((F.col(self.clock) >= low) & (F.col(self.clock) < high))

    def run(self, handle: Handler, spans: int | None = None) -> None:
        """Hand every span's rows to ``handle`` with the span's number; stop after ``spans`` of them, if given.

        Spans without rows are left out.  An error in the handler ends the replay.
        """
        if not self.sizes:
            return
        total, handled = max(self.sizes) - min(self.sizes) + 1, []

        def one(_: DataFrame, number: int) -> None:
            if number >= total or min(self.sizes) + number not in self.sizes:
                return
            if len(handled) == spans:
                # Not finished, so the next run starts with this span.
                raise _Stopped
            handle(self.arrived(number), number)
            handled.append(number)

        clock = (
            self.spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1)
            .option("startTimestamp", self.start(0) * 1000).option("advanceMillisPerBatch", self.seconds * 1000).load()
        )
        query = clock.writeStream.foreachBatch(one).option("checkpointLocation", posixpath.join(self.root, "clock")).start()
        try:
            while not (query.lastProgress and query.lastProgress["batchId"] >= total - 1) and not query.awaitTermination(0.2):
                pass
        except StreamingQueryException as error:
            if _Stopped.__name__ not in str(error):
                raise
        finally:
            query.stop()


class _Stopped(Exception):
    """Ends a run that was asked to handle a limited number of spans."""


def arrival_order_replay(spark: SparkSession, base_dir: str, span: dt.timedelta = dt.timedelta(days=4), root: str | None = None,
                         spans: int | None = None) -> DataFrame:
    """Order, payment and shipment feeds replayed in arrival order into one table with gapless positions.

    Rows are ordered by arrival, then feed, then event id; copies of an event are neighbours.
    """
    names = ["order_feed", "payment_feed", "shipment_feed"]
    root = root or work_dir(spark, "arrival_order")
    run = ArrivalReplay(spark, {n: read_table(spark, base_dir, n).select(*ARRIVAL_COLUMNS) for n in names}, span, root)
    table = posixpath.join(root, "out")

    def append(rows: DataFrame, number: int) -> None:
        placed = positions(rows, [F.col(c) for c in ("ingest_ts", "_nth", "event_id")])
        write_batch(placed.select((F.col("pos") + run.rows_before(number)).alias("pos"), "feed", *ARRIVAL_COLUMNS), table, number)

    run.run(append, spans)
    if not run.sizes:
        return run.rows.select(F.lit(0).cast("long").alias("pos"), "feed", *ARRIVAL_COLUMNS)
    return spark.read.parquet(table).drop("batch")


LATE_REPORT_COLUMNS = ["feed", "batch_day", "events", "watermark", "late_events", "needed_bound_s"]


def stream_late_row_report(spark: SparkSession, base_dir: str, bound: dt.timedelta = dt.timedelta(minutes=10), root: str | None = None,
                           spans: int | None = None) -> DataFrame:
    """What a lateness bound would cost: per feed and day of arrival, the rows behind the watermark.

    Every day is a micro-batch, and a feed's watermark is the newest event time of its earlier days minus
    ``bound``.  The late rows themselves go to the table ``late`` under ``root``.
    """
    names = ["order_feed", "payment_feed", "shipment_feed"]
    root = root or work_dir(spark, "late_rows")
    feeds = {n: read_table(spark, base_dir, n).where("event_ts is not null").select(*ARRIVAL_COLUMNS) for n in names}
    run = ArrivalReplay(spark, feeds, dt.timedelta(days=1), root)
    table, newest = posixpath.join(root, "report"), F.max("newest").alias("newest_before")
    stored = "feed string, batch_day date, events long, watermark timestamp, late_events long, needed_bound_s double, newest timestamp, batch int"

    def measure(rows: DataFrame, number: int) -> None:
        if number:
            # What earlier days left in the report is all the state there is, also after a restart.
            before = spark.read.schema(stored).parquet(table).where(F.col("batch") < number).groupBy("feed").agg(newest)
        else:
            before = spark.createDataFrame([], "feed string, newest_before timestamp")
        watermark = F.col("newest_before") - F.lit(bound)
        marked = rows.dropDuplicates(["feed", "event_id"]).join(F.broadcast(before), "feed", "left").withColumn("watermark", watermark)
        late = F.coalesce(F.col("event_ts") < F.col("watermark"), F.lit(False))
        write_batch(marked.where(late).select("feed", *ARRIVAL_COLUMNS, "watermark"), posixpath.join(root, "late"), number)
        behind = (F.unix_micros(F.max("newest_before")) - F.unix_micros(F.min("event_ts"))) / F.lit(1e6)
        write_batch(marked.groupBy("feed").agg(
            F.lit(dt.datetime.fromtimestamp(run.start(number), dt.timezone.utc).date()).alias("batch_day"),
            F.count("*").alias("events"), F.max("watermark").alias("watermark"), F.count_if(late).alias("late_events"),
            F.greatest(F.coalesce(behind, F.lit(0.0)), F.lit(0.0)).alias("needed_bound_s"), F.max("event_ts").alias("newest"),
        ).coalesce(1), table, number)

    run.run(measure, spans)
    if not run.sizes:
        return spark.createDataFrame([], stored).select(*LATE_REPORT_COLUMNS)
    return spark.read.schema(stored).parquet(table).select(*LATE_REPORT_COLUMNS)
