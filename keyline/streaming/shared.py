"""Gets answered from a key's own entries, else from a config that all keys share.

The change log is read as a stream, a day per micro-batch.  What must hold for every key of a micro-batch
is fixed before it starts: the shared config as of midnight is written to a table of versions, and
a micro-batch that is repeated after a failure finds its version there.  A key's own entries come from the
winners of earlier days and from the day's own changes.

The winners lie in runs of 1, 2, 4, ... days.  A day's winners are merged with the runs before them that are no longer
than what is merged so far, so a day reads few runs, and a change is written again only as often as its run's length doubles.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.running import running_scan
from keyline.plans.kv import entry_ops, kv_events
from keyline.streaming.arrival import ArrivalReplay, write_batch
from keyline.streaming.replay import work_dir

CHANGE = "rec_key string, map_key string, event_ts timestamp, event_id long, op string, rec_value string, amount long"
ANSWER = "event_id long, rec_key string, map_key string, origin string, put_event_id long, value string, amount long"


def _winners(changes: DataFrame) -> DataFrame:
    """The last change of every entry."""
    last = F.max_by(F.struct("event_ts", "event_id", "op", "rec_value", "amount"), F.struct("event_ts", "event_id"))
    return changes.groupBy("rec_key", "map_key").agg(last.alias("w")).select("rec_key", "map_key", "w.*")


def _runs(days: int) -> list[int]:
    """The last days of the runs that hold the first ``days`` days, newest first: 7 days make runs of 1, 2 and 4."""
    runs = []
    while days:
        runs.append(days - 1)
        days &= days - 1
    return runs


def _version(spark: SparkSession, config: DataFrame, midnight: int, table: str, number: int) -> DataFrame:
    """The shared config that holds for a micro-batch, written once and found again when it is repeated."""
    path = posixpath.join(table, f"batch={number}")
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    write_batch(_winners(config.where(F.col("event_ts") < F.timestamp_seconds(F.lit(midnight)))), table, number)
    return spark.read.parquet(path)


def shared_config_lookup(spark: SparkSession, base_dir: str, shared_key: str = "cfg-global", root: str | None = None,
                         days: int | None = None) -> DataFrame:
    """Every get with the entry that answers it: the key's own, else the shared config's, else none.

    ``days`` ends the run early; a later run with the same ``root`` goes on from there.
    """
    root = root or work_dir(spark, "shared_config")
    feed = kv_events(spark, base_dir, F.col("map_key").isNotNull() & F.col("rec_key").isNotNull(), once=False)
    config = entry_ops(feed.where(F.col("rec_key") == shared_key))
    run = ArrivalReplay(spark, {"kv_feed": feed.where(F.col("rec_key") != shared_key)}, dt.timedelta(days=1), root, "event_ts")
    entries, answers = posixpath.join(root, "entries"), posixpath.join(root, "answers")
    columns = [c.split()[0] for c in CHANGE.split(", ")]

    def kept(rows: DataFrame, table: str, number: int) -> DataFrame:
        write_batch(rows, posixpath.join(root, table), number)
        return spark.read.schema(CHANGE).parquet(posixpath.join(root, table, f"batch={number}"))

    def winners(runs: list[int]) -> DataFrame:
        return spark.read.schema(CHANGE).parquet(*[posixpath.join(entries, f"batch={last}") for last in runs])

    def answer(rows: DataFrame, number: int) -> None:
        shared = _version(spark, config, run.start(number), posixpath.join(root, "versions"), number)
        # The day is read from the feed once, and what its gets need of earlier days is looked up once.
        rows = kept(rows.select(*columns).dropDuplicates(["event_id"]), "days", number)
        day, timeline = run.spans_before(number), rows
        if day:
            asked = rows.where("op = 'get'").select("rec_key", "map_key").distinct()
            timeline = rows.unionByName(kept(winners(_runs(day)).join(asked, ["rec_key", "map_key"], "left_semi"), "asked", number))
        state = F.when(F.col("op") != "get", F.struct("op", "event_id", "rec_value", "amount"))
        found = running_scan(timeline, ["rec_key", "map_key"], ["event_ts", "event_id"], "event_ts", {"own": ("last", state)})
        common = shared.where("op = 'put'").select(
            F.col("map_key").alias("name"), F.struct("op", "event_id", "rec_value", "amount").alias("common"))
        own = F.when(F.col("own.op") == "put", F.col("own"))
        gets = found.where("op = 'get'").select("event_id", "rec_key", "map_key", own.alias("own"))
        origin = F.when(F.col("own").isNotNull(), "own").when(F.col("common").isNotNull(), "shared").otherwise("none")
        given = gets.join(common, F.col("map_key") == F.col("name"), "left").select(
            "event_id", "rec_key", "map_key", origin.alias("origin"), F.coalesce("own", "common").alias("e"))
        write_batch(given.select("event_id", "rec_key", "map_key", "origin", F.col("e.event_id").alias("put_event_id"),
                                 F.col("e.rec_value").alias("value"), F.col("e.amount").alias("amount")), answers, number)
        changes, merged = entry_ops(rows), [last for last in _runs(day) if last not in _runs(day + 1)]
        write_batch(_winners(changes.unionByName(winners(merged)) if merged else changes).select(*columns), entries, day)

    run.run(answer, days)
    if not run.sizes:
        return spark.createDataFrame([], ANSWER)
    return spark.read.schema(ANSWER).parquet(answers).drop("batch")
