"""Replaying stored feeds as streams, and where streaming jobs keep their files.

A stored feed is replayed in its stored (arrival) order: by file, then by position in the
file.  ``stored_slices`` cuts it into consecutive slices of equal row counts.  A job stages one
slice, runs its query until the slice is processed as one micro-batch, and restarts it from its
checkpoint for the next, so order depends neither on how Spark packs files into tasks nor on
file times.

``signal_end_of_input`` appends a heartbeat row whose event time lies far in the future; it
carries no key, so every job drops it, but it moves the watermark past all buffered rows and
open timeouts.  That is how a replay says "the input is complete".

Checkpoints, staged input and outputs live under ``spark.checkpoint.dir``, a shared folder on a
cluster.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyline.session import checkpoint_root

HEARTBEAT_TIME = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)

# Marks the failure that is raised for a row that arrives after later rows were processed (see ``keyline.streaming.event_order``).
LATE_ROW_MARKER = "late row beyond the lateness bound"


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` (checkpoint, staged input, output)."""
    # Spark creates the folders when it writes, on whatever file system the root is on.
    return posixpath.join(checkpoint_root(spark), "streams", f"{job}-{uuid.uuid4().hex[:12]}")


def _file_order() -> Column:
    """Sorts a table's files by folder and part numbers (``part-3``, ``part-3-12``), also where these outgrow their padding."""
    path = F.col("_metadata.file_path")
    numbers = [F.lpad(F.regexp_extract(path, pattern, 1), 12, "0") for pattern in (r"part-(\d+)[^/]*$", r"part-\d+-(\d+)\.[^/]*$")]
    return F.concat(F.regexp_extract(path, r"^(.*/)", 1), *numbers, path)


def stored_slices(table: DataFrame, slices: int) -> list[DataFrame]:
    """``table``, read straight from Parquet files, as consecutive slices in stored order.

    Row counts come from the file footers and only the start of each slice reaches the driver.
    A slice reads only the files it touches.  With fewer rows than slices, some are empty.
    """
    by_file = Window.orderBy("file")
    counts = table.select(_file_order().alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    placed = counts.select(
        "file",
        (F.sum("n").over(by_file) - F.col("n")).alias("before"),
        F.sum("n").over(by_file).alias("upto"),
        F.sum("n").over(by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    # Slice i starts at row i * total / slices; these are the first and last slice that start in a file.
    first = F.expr(f"(before * {slices} + total - 1) div total")
    last = F.expr(f"(upto * {slices} + total - 1) div total - 1")
    starts = (
        placed.withColumn("i", F.explode(F.when(first <= last, F.sequence(first, last))))
        .select("i", "file", F.expr(f"i * total div {slices} - before").alias("row"))
        .orderBy("i").collect()
    )
    if not starts:
        return [table] * slices
    file, row = _file_order(), F.col("_metadata.row_index")
    parts = []
    for start, end in zip(starts, [*starts[1:], None]):
        part = table.where((file >= start["file"]) & ((file > start["file"]) | (row >= start["row"])))
        if end is not None:
            part = part.where((file <= end["file"]) & ((file < end["file"]) | (row < end["row"])))
        parts.append(part)
    return parts


def stage(part: DataFrame, stage_dir: str, number: int) -> None:
    """Add slice ``number`` to a stream's input folder; staging it again replaces it."""
    part.write.mode("overwrite").parquet(posixpath.join(stage_dir, f"slice-{number:05d}"))


def replay(spark: SparkSession, stage_dir: str, schema: StructType) -> DataFrame:
    """The staged slices as a stream; all files staged since the last run form one micro-batch."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(stage_dir)


def signal_end_of_input(spark: SparkSession, stage_dir: str, schema: StructType, time_col: str) -> None:
    """Append the heartbeat: a row with only ``time_col`` set, far in the future.

    It moves the watermark, and the batch without data that Spark then runs lets the stateful
    operators act on it.
    """
    row = tuple(HEARTBEAT_TIME if f.name == time_col else None for f in schema.fields)
    spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").parquet(
        posixpath.join(stage_dir, "slice-end"))


class LateDataError(RuntimeError):
    """Rows arrived later than the watermark delay allows and were dropped by the stream."""


def dropped_late_rows(progress: list) -> int:
    """Rows the stateful operators dropped as late, summed over query progress reports."""
    total = 0
    for p in progress:
        for op in getattr(p, "stateOperators", None) or []:
            total += int(getattr(op, "numRowsDroppedByWatermark", 0) or 0)
    return total


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Set the partition count a new stateful query starts with (it is then fixed in its
    checkpoint): by default the cluster's core count, which fits both a laptop and a large
    cluster.  The session's setting is restored afterwards."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_available(query_builder, allow_late: bool = False) -> None:
    """Start a query with ``trigger(availableNow=True)`` and wait for it to finish, however long.

    Unless ``allow_late``, a run whose stateful operators dropped rows as later than the
    watermark raises ``LateDataError``: the input broke its lateness bound, and the result
    would silently differ from the batch job.
    """
    q = query_builder.trigger(availableNow=True).start()
    try:
        try:
            q.awaitTermination()
        except StreamingQueryException as error:
            if LATE_ROW_MARKER in str(error):
                raise LateDataError(str(error).split(LATE_ROW_MARKER)[-1][:300]) from error
            raise
        late = dropped_late_rows(q.recentProgress)
        if late and not allow_late:
            raise LateDataError(
                f"{late} rows arrived later than the watermark delay; raise the lateness bound")
    finally:
        if q.isActive:
            q.stop()

