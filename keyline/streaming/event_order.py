"""Streams read in arrival order and handled in event order, a micro-batch at a time.

Rows of a stream come out of order.  ``EventOrder`` keeps every row until the watermark has passed it, that
is, until the newest event time so far is more than the lateness bound ahead; then no earlier row can
follow.  The rows released by a micro-batch go to the job's ``step`` as one DataFrame, so that a job does
its work with the same joins and windows as on stored tables, whatever the number of keys.

What a job has to remember of released rows is a table, too: ``step`` returns rows that go in front of the
key's later rows, such as an order that still waits for its payment or a user's latest profile.  These
rows, the rows not yet released and the newest event time lie in the checkpoint folder, by micro-batch.  A
micro-batch that is repeated after a failure reads what the one before it left, and replaces what it wrote.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.session import computed_once
from keyline.sources.feeds import has_nulls
from keyline.streaming.arrival import write_batch
from keyline.streaming.replay import LATE_ROW_MARKER

#: (released rows with the remembered ones, since, until) to (result, rows to remember).  Remembered rows are
#: older than ``since``, new ones are not; all are older than ``until``.
Step = Callable[[DataFrame, Column, Column], tuple[DataFrame, DataFrame]]

#: Before all events, in microseconds since the epoch.
START = -62_135_596_800_000_000


def interval_micros(spark: SparkSession, interval: str) -> int:
    """The length of an interval such as ``4 days``."""
    return spark.range(1).select(F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"interval {interval}"))).first()[0]


def remembered(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    """What a stopped stream remembers after its last micro-batch."""
    rows = spark.read.schema(f"{schema}, batch int").parquet(posixpath.join(checkpoint, "remembered"))
    done = spark.read.schema("newest long, batch int").parquet(posixpath.join(checkpoint, "newest"))
    return rows.where(F.col("batch") == done.agg(F.max("batch")).first()[0]).drop("batch")


class EventOrder:
    """Handles the micro-batches of one stream; ``handle`` is for ``foreachBatch``.

    Rows without a key or time are dropped, but their times move the watermark.  A row behind the watermark is
    an error, as the result would differ from that of the stored tables.  ``first`` are rows to remember from
    the start, and ``write`` takes a micro-batch's result and number.  With ``prepare`` the step gets what that
    makes of the rows and ``until``, computed once for both the result and the rows to remember.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, keys: Sequence[str], time_col: str, lateness: int, step: Step,
                 write: Callable[[DataFrame, int], None], first: DataFrame | None = None,
                 prepare: Callable[[DataFrame, Column], DataFrame] | None = None):
        self.spark, self.keys, self.time_col, self.lateness = spark, list(keys), time_col, lateness
        self.step, self.write, self.first, self.prepare = step, write, first, prepare
        self.waiting, self.remembered, self.newest = (posixpath.join(checkpoint, n) for n in ("waiting", "remembered", "newest"))

    def _newest_before(self, number: int) -> int | None:
        if not number:
            return None
        return self.spark.read.schema("newest long").parquet(posixpath.join(self.newest, f"batch={number - 1}")).first()[0]

    def handle(self, batch: DataFrame, number: int) -> None:
        micros = F.unix_micros(self.time_col)
        keyed = ~has_nulls([*self.keys, self.time_col])
        newest, oldest = batch.agg(F.max(micros), F.min(F.when(keyed, micros))).first()
        before = self._newest_before(number)
        newest = max((t for t in (newest, before) if t is not None), default=None)
        since, until = (START if t is None else t - self.lateness for t in (before, newest))
        if oldest is not None and oldest < since:
            raise RuntimeError(f"{LATE_ROW_MARKER}: a row came {(since - oldest) / 1e6:.0f} s too late; raise the lateness bound")
        rows = batch.where(keyed)
        known = self.first
        if number:
            waiting, known = (self.spark.read.schema(batch.schema).parquet(posixpath.join(p, f"batch={number - 1}")) for p in (self.waiting, self.remembered))
            rows = waiting.unionByName(rows)
        ready = rows.where(micros < until)
        if known is not None:
            ready = known.unionByName(ready, allowMissingColumns=True)
        bounds = [F.timestamp_micros(F.lit(t)) for t in (since, until)]
        prepared = nullcontext(ready) if self.prepare is None else computed_once(self.prepare(ready, bounds[1]))
        with prepared as ready:
            result, keep = self.step(ready, *bounds)
            self.write(result, number)
            write_batch(keep, self.remembered, number)
        write_batch(rows.where(micros >= until), self.waiting, number)
        write_batch(self.spark.range(1).select(F.lit(newest).cast("long").alias("newest")), self.newest, number)
