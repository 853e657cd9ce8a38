"""Live entries of a key-value log at many moments, and the audit of stored map snapshots against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators.running import running_scan
from keyline.plans.kv import is_entry_op, kv_events
from keyline.sources.feeds import distinct_events, read_table


def entries_at(changes: DataFrame, moments: DataFrame) -> DataFrame:
    """Live entries of every key at each of its moments, as (rec_key, nth, map_key, value, amount, event_ts, event_id).

    ``moments`` has (rec_key, last): a key's moments are numbered up to ``last``.  ``changes`` are puts and
    removes with ``since``, the first moment that sees them.  Only the last change of an entry between two
    moments counts, so busy entries shrink before they are shuffled.
    """
    last = F.max_by(F.struct("op", "rec_value", "amount", "event_ts", "event_id"), F.struct("event_ts", "event_id"))
    won = changes.groupBy("rec_key", "map_key", "since").agg(last.alias("w"))
    following = F.lead("since").over(Window.partitionBy("rec_key", "map_key").orderBy("since"))
    held = won.withColumn("following", following).where("w.op = 'put'").join(
        moments.withColumnRenamed("rec_key", "of"), F.col("rec_key").eqNullSafe(F.col("of")))
    until = F.coalesce(F.col("following") - 1, F.col("last"))
    return held.where(F.col("since") <= until).select(
        "rec_key", F.explode(F.sequence("since", until)).alias("nth"), "map_key",
        F.col("w.rec_value").alias("value"), "w.amount", "w.event_ts", "w.event_id")


def audit_snapshots(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Entries on which a key's map snapshot and its change log disagree.

    ``snapshots`` has (event_id, rec_key, event_ts, attrs), ``changes`` puts and removes.  A snapshot sees
    the changes up to and including its own time.
    """
    columns = ["rec_key", "event_ts", "event_id", "map_key", "op", "rec_value", "amount"]
    taken = snapshots.select("rec_key", "event_ts", "event_id", "attrs", F.lit(1).alias("side"))
    rows = changes.select(*columns, F.lit(0).alias("side")).unionByName(taken, allowMissingColumns=True)
    rows = running_scan(rows, ["rec_key"], ["event_ts", "side", "event_id"], "event_ts", {"seen": ("sum", F.col("side"))})
    maps = rows.where("side = 1").select("rec_key", F.col("seen").cast("long").alias("nth"), "event_id", "attrs")
    logged = entries_at(
        rows.where("side = 0").withColumn("since", F.col("seen").cast("long") + 1),
        maps.groupBy("rec_key").agg(F.max("nth").alias("last")))
    stored = maps.select("rec_key", "nth", F.explode("attrs").alias("map_key", "value"))
    both = stored.withColumn("side", F.lit(1)).unionByName(logged.select("rec_key", "nth", "map_key", "value").withColumn("side", F.lit(0)))
    sides = both.groupBy("rec_key", "nth", "map_key").agg(
        F.max("side").alias("in_snapshot"), F.min("side").alias("only_snapshot"),
        F.max(F.when(F.col("side") == 1, F.col("value"))).alias("snapshot_value"),
        F.max(F.when(F.col("side") == 0, F.col("value"))).alias("log_value"))
    difference = (
        F.when(F.col("in_snapshot") == 0, "missing").when(F.col("only_snapshot") == 1, "extra")
        .when(~F.col("snapshot_value").eqNullSafe(F.col("log_value")), "different"))
    found = sides.withColumn("difference", difference).where("difference is not null")
    ids = maps.select(F.col("rec_key").alias("of"), F.col("nth").alias("at"), F.col("event_id").alias("snapshot_id"))
    return found.join(ids, F.col("rec_key").eqNullSafe(F.col("of")) & (F.col("nth") == F.col("at"))).select(
        "snapshot_id", "rec_key", "map_key", "difference", "snapshot_value", "log_value")


def map_snapshot_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost and wrong changes: where stored attribute maps differ from what the change log gives at that moment."""
    maps = distinct_events(read_table(spark, base_dir, "attribute_maps").where("attrs is not null"))
    return audit_snapshots(maps, kv_events(spark, base_dir, is_entry_op()))


# Reference SQL (DuckDB dialect) stating what the audit returns.
MAP_SNAPSHOT_AUDIT_SQL = """
WITH snaps AS (SELECT DISTINCT ON (event_id) * FROM attribute_maps WHERE attrs IS NOT NULL),
     ops AS (SELECT DISTINCT ON (event_id) * FROM kv_feed WHERE op IN ('put', 'remove') AND map_key IS NOT NULL),
     ranked AS (SELECT s.event_id AS snapshot_id, s.rec_key, o.map_key, o.op, o.rec_value,
                       row_number() OVER (PARTITION BY s.event_id, o.map_key ORDER BY o.event_ts DESC, o.event_id DESC) AS rn
                FROM snaps s JOIN ops o ON o.rec_key IS NOT DISTINCT FROM s.rec_key AND o.event_ts <= s.event_ts),
     logged AS (SELECT * FROM ranked WHERE rn = 1 AND op = 'put'),
     e AS (SELECT event_id AS snapshot_id, rec_key, unnest(map_entries(attrs)) AS e FROM snaps),
     stored AS (SELECT snapshot_id, rec_key, e.key AS map_key, e.value AS value FROM e)
SELECT coalesce(s.snapshot_id, l.snapshot_id) AS snapshot_id, coalesce(s.rec_key, l.rec_key) AS rec_key,
       coalesce(s.map_key, l.map_key) AS map_key,
       CASE WHEN s.snapshot_id IS NULL THEN 'missing' WHEN l.snapshot_id IS NULL THEN 'extra' ELSE 'different' END AS difference,
       s.value AS snapshot_value, l.rec_value AS log_value
FROM stored s FULL JOIN logged l ON s.snapshot_id = l.snapshot_id AND s.map_key = l.map_key
WHERE s.snapshot_id IS NULL OR l.snapshot_id IS NULL OR s.value IS DISTINCT FROM l.rec_value
"""
