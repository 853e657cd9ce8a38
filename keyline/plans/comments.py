"""Comment and profile jobs: as-of profile lookups and running comment maps per user.

Per user one timeline ordered by event time, then profile before comment, then event id.
The latest profile at any point is an as-of lookup (a running "last" over the timeline).
Comment maps are running maps ``sequence_num -> event_id`` per ``(user_id, comment_code)``,
last write winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType

from keyline.functions.maps import sorted_map
from keyline.operators.periods import validity_periods
from keyline.operators.running import running_map, running_scan
from keyline.operators.skew import DEFAULT_ROWS_PER_CHUNK
from keyline.sources.feeds import distinct_events, read_table

PROFILE = ["event_id", "name", "age"]


def comments(spark: SparkSession, base_dir: str, once: bool = True) -> DataFrame:
    """The comment feed; with ``once`` each event once (timeline jobs pass ``once=False`` and
    drop copies inside their per-user window instead)."""
    raw = read_table(spark, base_dir, "comment_feed")
    return distinct_events(raw) if once else raw


def profiles(spark: SparkSession, base_dir: str, once: bool = True) -> DataFrame:
    raw = read_table(spark, base_dir, "profile_feed")
    return distinct_events(raw) if once else raw


def user_timeline(cm: DataFrame, pf: DataFrame) -> DataFrame:
    """Comments and profiles of each user on one timeline; ``_side`` 0 = profile, 1 = comment."""
    prof = pf.select(
        "user_id", "event_ts", "event_id", F.lit(0).alias("_side"),
        F.struct(*PROFILE).alias("_profile"),
        F.lit(None).cast("int").alias("comment_code"),
        F.lit(None).cast("int").alias("sequence_num"),
    )
    com = cm.select(
        "user_id", "event_ts", "event_id", F.lit(1).alias("_side"),
        F.lit(None).cast(pf.select(F.struct(*PROFILE).alias("p")).schema["p"].dataType).alias("_profile"),
        "comment_code", "sequence_num",
    )
    return prof.unionByName(com)


ORDER = ["event_ts", "_side", "event_id"]


def with_latest_profile(tl: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                        dedup: bool = True) -> DataFrame:
    """Add ``_latest``: the user's last profile up to and including the row (a whole struct,
    so a null field never reveals an older value).  Redelivered copies (same side, time and
    event id) are dropped inside the same window."""
    return running_scan(tl, ["user_id"], ORDER, "event_ts",
                        {"_latest": ("last", F.col("_profile"))}, rows_per_chunk, dedup)


def latest_profile_lookup(cm: DataFrame, pf: DataFrame,
                          rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each comment with the user's latest earlier profile; comments without one are dropped."""
    out = with_latest_profile(user_timeline(cm, pf), rows_per_chunk)
    return out.where((F.col("_side") == 1) & F.col("_latest").isNotNull()).select(
        "event_id", "user_id",
        F.col("_latest.event_id").alias("profile_event_id"),
        F.col("_latest.name").alias("name"),
        F.col("_latest.age").alias("age"),
    )


def profile_lookup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give each comment the user's latest earlier profile."""
    return latest_profile_lookup(comments(spark, base_dir, once=False), profiles(spark, base_dir, once=False))


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile that a user has had, with the period in which it held."""
    return validity_periods(profiles(spark, base_dir, once=False), ["user_id"], "event_ts", ["event_id"], ["name", "age"])


PROFILE_HISTORY_SQL = """
WITH last AS (SELECT DISTINCT ON (user_id, event_ts) user_id, event_ts, name, age FROM profile_feed
              ORDER BY user_id, event_ts, event_id DESC),
     changed AS (SELECT *, lag({'n': name, 'a': age}) OVER (PARTITION BY user_id ORDER BY event_ts) AS former FROM last)
SELECT user_id, event_ts AS valid_from, lead(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS valid_to, name, age
FROM changed WHERE former IS NULL OR former.n IS DISTINCT FROM name OR former.a IS DISTINCT FROM age
"""


def comment_maps(cm: DataFrame, pf: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                 since: Column | None = None) -> DataFrame:
    """Per comment its code's running map (sequence_num -> event_id) and the latest profile;
    per profile an empty map and the profile itself.  Rows before ``since`` only fill the maps."""
    tl = with_latest_profile(user_timeline(cm, pf), rows_per_chunk)
    mtype = MapType(IntegerType(), LongType())
    # Each profile row is a group of its own, so a user's many profiles never fold into one map.
    tl = tl.withColumn("_alone", F.when(F.col("_side") == 0, F.col("event_id")).otherwise(F.lit(-1)))
    tl = running_map(tl, ["user_id", "comment_code", "_alone"], ORDER, "event_ts", F.col("sequence_num"),
                     F.col("event_id"), "_map", mtype, since=since)
    cmap = F.when(F.col("_side") == 1, F.col("_map")).otherwise(F.create_map().cast(mtype))
    return tl.select(
        "event_id",
        F.when(F.col("_side") == 1, F.lit("comment")).otherwise(F.lit("profile")).alias("kind"),
        "user_id",
        sorted_map(cmap).alias("comments"),
        F.col("_latest.event_id").alias("profile_event_id"),
        F.col("_latest.name").alias("profile_name"),
        F.col("_latest.age").alias("profile_age"),
    )


def comment_profile_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running comment map per code plus the latest profile, one row per comment or profile."""
    return comment_maps(comments(spark, base_dir, once=False), profiles(spark, base_dir, once=False))


def latest_comment_entries(cm: DataFrame) -> DataFrame:
    """The winning comment per ``(user_id, comment_code, sequence_num)``: last by time, then id."""
    return cm.groupBy("user_id", "comment_code", "sequence_num").agg(
        F.max_by(F.struct("name", "age", "event_id"), F.struct("event_ts", "event_id")).alias("w")
    ).select("user_id", "comment_code", "sequence_num", "w.name", "w.age", "w.event_id")


def nested_user_map_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final two-level user map (comment code, then sequence number) as rows."""
    return latest_comment_entries(comments(spark, base_dir))


def thread_snapshots(cm: DataFrame, pf: DataFrame) -> DataFrame:
    """Final comment map per ``(user_id, comment_code)`` with the user's latest profile."""
    entries = latest_comment_entries(cm)
    maps = entries.groupBy("user_id", "comment_code").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("sequence_num", "event_id")))
                           ).alias("comments"))
    latest = pf.groupBy("user_id").agg(
        F.max_by(F.struct(*PROFILE), F.struct("event_ts", "event_id")).alias("p"))
    return maps.join(latest, "user_id", "left").select(
        "user_id", "comment_code", "comments",
        F.size("comments").alias("entries"),
        F.col("p.event_id").alias("profile_event_id"),
        F.col("p.name").alias("profile_name"),
        F.col("p.age").alias("profile_age"),
    )


def comment_thread_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final state per user and comment code: the comment map and the latest profile."""
    return thread_snapshots(comments(spark, base_dir), profiles(spark, base_dir))


def age_maps(pf: DataFrame, since: Column | None = None) -> DataFrame:
    """Web and app profile feeds upsert ``age -> name`` into one map per user; each row
    emits the whole map after its update.  Rows with a null age are skipped, and those before
    ``since`` only fill the maps."""
    rows = pf.where(F.col("source").isin("web", "app") & F.col("age").isNotNull()).withColumn(
        "_side", F.when(F.col("source") == "web", F.lit(0)).otherwise(F.lit(1)))
    rows = running_map(rows, ["user_id"], ["event_ts", "_side", "event_id"], "event_ts",
                       F.col("age"), F.col("name"), "users", MapType(IntegerType(), StringType()), since=since)
    return rows.select("event_id", "user_id", sorted_map(F.col("users")).alias("users"))


def age_indexed_user_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age-indexed map of profile names per user, emitted on every profile row."""
    return age_maps(profiles(spark, base_dir))


# Reference SQL (DuckDB dialect).

NESTED_USER_MAP_SNAPSHOT_SQL = """
WITH c AS (SELECT DISTINCT ON (event_id) * FROM comment_feed),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id, comment_code, sequence_num
                                        ORDER BY event_ts DESC, event_id DESC) AS rn FROM c)
SELECT user_id, comment_code, sequence_num, name, age, event_id FROM r WHERE rn = 1
"""

PROFILE_LOOKUP_LATEST_SQL = """
WITH c AS (SELECT DISTINCT ON (event_id) * FROM comment_feed),
     p AS (SELECT DISTINCT ON (event_id) * FROM profile_feed),
     tl AS (SELECT user_id, event_ts, 0 AS side, event_id, {'id': event_id, 'name': name, 'age': age} AS prof FROM p
            UNION ALL SELECT user_id, event_ts, 1, event_id, NULL FROM c),
     s AS (SELECT *, last_value(prof IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY event_ts, side, event_id
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest
           FROM tl)
SELECT event_id, user_id, latest.id AS profile_event_id, latest.name AS name, latest.age AS age
FROM s WHERE side = 1 AND latest IS NOT NULL
"""
