"""Composable DataFrame operators, one per capability.

Every function takes DataFrames and column names and returns a DataFrame, so they chain with
``DataFrame.transform``.  Order-sensitive operators take explicit key and order columns: the
time column first, then tie-breakers that make the order unique within a key (normally the
event id).  The jobs in ``keyline.plans`` are built from the same pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from keyline.functions import rows as row_fns
from keyline.functions import timestamps as ts_fns
from keyline.functions.maps import nested_leaves, put_entry, sorted_map
from keyline.operators.expiring import expiring_lookup
from keyline.operators.matching import annotate_matches, matched_pairs, outcomes
from keyline.operators.ordering import positions
from keyline.operators.running import running_list, running_map, running_scan
from keyline.operators.timeline import merge_feeds as _merge

# Sources and sinks ---------------------------------------------------------------------------


def replay_source(spark, stage_dir: str, schema):
    """A staged table as a stream, one slice per micro-batch (see ``keyline.streaming.replay``)."""
    from keyline.streaming.replay import replay

    return replay(spark, stage_dir, schema)


def append_sink(stream: DataFrame, out_dir: str, checkpoint: str):
    """A ``writeStream`` builder appending every row of ``stream`` to a Parquet folder once."""
    from keyline.streaming.sinks import append_parquet

    return append_parquet(stream, out_dir, checkpoint)


# Projections, filters and predicates -------------------------------------------------------


def filter_by_id_set(df: DataFrame, id_col: str, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Rows whose id is in ``ids`` (a list, or a one-column DataFrame for large sets)."""
    return row_fns.filter_by_ids(df, id_col, ids)


def project_field(df: DataFrame, field: str) -> DataFrame:
    """One field of the rows, duplicates kept."""
    return df.select(field)


def fill_default(df: DataFrame, col: str, default, out_col: str | None = None) -> DataFrame:
    """``col`` with nulls replaced by ``default``."""
    return df.withColumn(out_col or col, row_fns.fill_default(F.col(col), default))


def label_presence(df: DataFrame, col: str, out_col: str = "presence") -> DataFrame:
    """'Got a value: <v>' or 'No value found'."""
    return df.withColumn(out_col, row_fns.label_presence(F.col(col)))


def recode_pairs(df: DataFrame, a: str, b: str, rules: Sequence[tuple[str, str, str]], default: str,
                 out_col: str = "code") -> DataFrame:
    """The code of the first rule whose two texts equal ``(a, b)`` exactly, else ``default``."""
    return df.withColumn(out_col, row_fns.recode_pairs(F.col(a), F.col(b), rules, default))


# Timelines and joins -------------------------------------------------------------------------


def merge_feeds(left: DataFrame, right: DataFrame, key: Sequence[str], left_time: str, right_time: str,
                left_payload: Sequence[str], right_payload: Sequence[str],
                tiebreak: Sequence[str] = ("event_id",)) -> DataFrame:
    """One side-tagged timeline per key, every row kept, with its 1-based position ``pos``."""
    from keyline.operators.timeline import timeline_positions

    tl = _merge(left, right, key, left_time, right_time, left_payload, right_payload, tiebreak, tiebreak)
    return timeline_positions(tl, key)


def pair_once(left: DataFrame, right: DataFrame, key: Sequence[str], left_time: str, right_time: str,
              left_payload: Sequence[str], right_payload: Sequence[str],
              tiebreak: Sequence[str] = ("event_id",)) -> DataFrame:
    """One-to-one consuming match, either side first; a newer waiting row replaces an older
    one of its side.  Columns: key, ``left``, ``right`` (payload structs), their times and
    ``matched_at``."""
    tl = _merge(left, right, key, left_time, right_time, left_payload, right_payload, tiebreak, tiebreak)
    return matched_pairs(annotate_matches(tl, key))


def pair_within_timeout(left: DataFrame, right: DataFrame, key: Sequence[str], left_time: str,
                        right_time: str, left_payload: Sequence[str], right_payload: Sequence[str],
                        timeout_s: float, tiebreak: Sequence[str] = ("event_id",)) -> DataFrame:
    """The timed match: ``outcome`` 'matched' for pairs and 'timeout' for left rows that wait a
    full timeout (also at the end of the input)."""
    tl = _merge(left, right, key, left_time, right_time, left_payload, right_payload, tiebreak, tiebreak)
    return outcomes(annotate_matches(tl, key, timeout_s), timeout_s)


def unmatched_timeouts(left: DataFrame, right: DataFrame, key: Sequence[str], left_time: str,
                       right_time: str, left_payload: Sequence[str], timeout_s: float,
                       tiebreak: Sequence[str] = ("event_id",)) -> DataFrame:
    """Left rows that wait a full timeout unmatched (the timed anti join)."""
    out = pair_within_timeout(left, right, key, left_time, right_time, left_payload, list(tiebreak),
                              timeout_s, tiebreak)
    return out.where(F.col("outcome") == "timeout").drop("right", "right_t")


def lookup_latest(probes: DataFrame, updates: DataFrame, key: Sequence[str], probe_time: str,
                  update_time: str, value_cols: Sequence[str], tiebreak: Sequence[str] = ("event_id",),
                  keep_misses: bool = False) -> DataFrame:
    """Each probe with the latest update of its key at or before it (updates first at equal
    times), as one struct ``latest``; probes without one are dropped unless ``keep_misses``."""
    tl = _merge(updates, probes, key, update_time, probe_time, value_cols, list(tiebreak), tiebreak, tiebreak)
    out = running_scan(tl, key, ["_t", "_side", "_o"], "_t", {"latest": ("last", F.col("_l"))})
    out = out.where(F.col("_side") == 1)
    if not keep_misses:
        out = out.where(F.col("latest").isNotNull())
    return out.select(*key, F.col("_r.*"), "latest")


def probe_running_state(updates: DataFrame, reads: DataFrame, key: Sequence[str], sub_key: str,
                        time_col: str, value: str, tiebreak: str = "event_id") -> DataFrame:
    """Updates add ``value`` to a running ``total`` per key and set ``entry`` per
    ``(key, sub_key)``; reads report both.  One row per update and read."""
    u = updates.withColumn("_k", F.lit(0)).withColumn("_v", F.col(value))
    r = reads.withColumn("_k", F.lit(1)).withColumn("_v", F.lit(None).cast(updates.schema[value].dataType))
    rows = u.unionByName(r, allowMissingColumns=True)
    order = [time_col, "_k", tiebreak]
    rows = running_scan(rows, list(key), order, time_col, {"total": ("sum", F.col("_v"))})
    rows = running_scan(rows, [*key, sub_key], order, time_col, {"entry": ("last", F.col("_v"))})
    return rows.drop("_v").withColumnRenamed("_k", "kind_rank")


def enrich_on_dimension_update(members: DataFrame, dims: DataFrame, key: str, member_id: str,
                               version: str, message: str, dim_cols: Sequence[str],
                               time_col: str = "event_ts", tiebreak: str = "event_id") -> DataFrame:
    """Members pass through unenriched; each dimension row re-emits the members stored for
    its key at that moment, enriched with its two ``dim_cols``.  A stored member is replaced
    only by a strictly greater ``version``; members precede dimension rows at equal times."""
    from keyline.plans.students import merge_students_schools

    st = members.select(F.col(key).alias("school_id"), F.col(member_id).alias("student_id"),
                        F.col(version).alias("seq"), F.col(message).alias("mesg"),
                        F.col(time_col).alias("event_ts"), F.col(tiebreak).alias("event_id"))
    sc = dims.select(F.col(key).alias("school_id"), F.col(dim_cols[0]).alias("school_name"),
                     F.col(dim_cols[1]).alias("address"), F.col(time_col).alias("event_ts"),
                     F.col(tiebreak).alias("event_id"))
    return merge_students_schools(st, sc)


def patch_dimension_map(maps: DataFrame, patches: DataFrame, key: str, map_col: str, value_col: str) -> DataFrame:
    """Final maps: the last snapshot per key with the last later patch setting the entry named
    after the key (inputs carry ``event_ts`` and ``event_id``)."""
    from keyline.plans.kv import patch_maps

    m = maps.select(F.col(key).alias("rec_key"), F.col(map_col).alias("attrs"), "event_ts", "event_id")
    p = patches.select(F.col(key).alias("rec_key"), F.col(value_col).alias("rec_value"), "event_ts", "event_id")
    return patch_maps(m, p)


def nested_map_with_profile(comments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per comment its code's running map and the latest profile; per profile an empty map."""
    from keyline.plans.comments import comment_maps

    return comment_maps(comments, profiles)


# Running aggregates ----------------------------------------------------------------------------


def running_concat_newest_first(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str,
                                out_col: str = "value_list", sep: str = ", ") -> DataFrame:
    """For each row, all of its key's values so far, newest first (a null shows as 'null')."""
    return running_list(df, key, order, order[0], F.coalesce(F.col(value).cast("string"), F.lit("null")),
                        out_col, newest_first=True, sep=sep)


def running_concat_fields(df: DataFrame, key: Sequence[str], order: Sequence[str], first: str, second: str,
                          out_col: str = "roster") -> DataFrame:
    """For each row, ``<first values> - <second values>`` so far, oldest first."""
    a = running_list(df, key, order, order[0], F.coalesce(F.col(first).cast("string"), F.lit("null")),
                     "_a", newest_first=False)
    b = running_list(a, key, order, order[0], F.coalesce(F.col(second).cast("string"), F.lit("null")),
                     "_b", newest_first=False)
    return b.withColumn(out_col, F.concat_ws(" - ", "_a", "_b")).drop("_a", "_b")


def latest_by_version(df: DataFrame, key: Sequence[str], version: str, order: Sequence[str]) -> DataFrame:
    """Per key the row with the greatest ``version``, the first in ``order`` winning ties."""
    rank = F.struct((-F.col(version).cast("long")).alias("_v"), *[F.col(c) for c in order])
    return df.groupBy(*key).agg(F.min_by(F.struct(*df.columns), rank).alias("_w")).select("_w.*")


def running_map_upsert(df: DataFrame, key: Sequence[str], order: Sequence[str], map_key: str, map_value: Column | str,
                       map_type: MapType, out_col: str = "entries") -> DataFrame:
    """For each row, its key's map after upserting ``map_key -> map_value`` of every row so far."""
    val = F.col(map_value) if isinstance(map_value, str) else map_value
    out = running_map(df, key, order, order[0], F.col(map_key), val, out_col, map_type)
    return out.withColumn(out_col, sorted_map(F.col(out_col)))


def nested_map_snapshot(df: DataFrame, key: str, outer: str, inner: str, value: Column,
                        order: Sequence[str]) -> DataFrame:
    """Final two-level map per key, last write winning per ``(outer, inner)``."""
    winners = df.groupBy(key, outer, inner).agg(
        F.max_by(value, F.struct(*[F.col(c) for c in order])).alias("_v"))
    # Keys are unique within each group, so the entries need no ordering.
    inner_maps = winners.groupBy(key, outer).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(inner), F.col("_v")))).alias("_m"))
    return inner_maps.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(outer), F.col("_m")))).alias("nested"))


def apply_changelog(log: DataFrame, key: Sequence[str], map_key: str, op: str, value_cols: Sequence[str],
                    order: Sequence[str]) -> DataFrame:
    """Live entries of put/remove logs: per entry the last operation, kept if it is a put."""
    ops = log.where(F.col(op).isin("put", "remove") & F.col(map_key).isNotNull())
    last = F.max_by(F.struct(F.col(op).alias("_op"), *[F.col(c) for c in value_cols]),
                    F.struct(*[F.col(c) for c in order]))
    return (ops.groupBy(*key, map_key).agg(last.alias("_w")).where(F.col("_w._op") == "put")
            .select(*key, map_key, *[F.col(f"_w.{c}").alias(c) for c in value_cols]))


def ttl_lookup(events: DataFrame, versions: DataFrame, key: str, event_time: str, event_tiebreak: Sequence[str],
               version_time: str, version_tiebreak: Sequence[str], value: str, ttl_seconds: float) -> DataFrame:
    """Each event with a value fetched at most once per TTL period of its key, ``refreshed``
    and ``expires_at``."""
    return expiring_lookup(events, versions, key, event_time, event_tiebreak, version_time,
                           version_tiebreak, value, ttl_seconds, out_col=value)


# Sorts -------------------------------------------------------------------------------------


def sort_time_label_desc(df: DataFrame, time_col: str, label: str) -> DataFrame:
    """Rows newest first, then by label descending (nulls last), with position ``pos``."""
    return positions(df, [F.col(time_col).desc_nulls_last(), F.col(label).desc_nulls_last()])


def sort_time_asc(df: DataFrame, time_col: str) -> DataFrame:
    """Rows in time order (nulls last), with position ``pos``."""
    return positions(df, [F.col(time_col).asc_nulls_last()])


# Dates and times ----------------------------------------------------------------------------


def parse_iso_timestamps(df: DataFrame, col: str, out_col: str | None = None) -> DataFrame:
    return df.withColumn(out_col or col, ts_fns.parse_iso_local(F.col(col)))


def normalize_timestamps(df: DataFrame, col: str, out_col: str | None = None) -> DataFrame:
    return df.withColumn(out_col or col, ts_fns.normalize_timestamp(F.col(col)))


def trim_to_seconds(df: DataFrame, col: str, out_col: str | None = None) -> DataFrame:
    return df.withColumn(out_col or col, ts_fns.trim_fraction(F.col(col)))


def time_of_day(df: DataFrame, col: str, out_col: str = "hhmm") -> DataFrame:
    return df.withColumn(out_col, ts_fns.hour_minute_utc(F.col(col)))


def date_plus_millis(df: DataFrame, day: str, millis: str, out_col: str = "ts") -> DataFrame:
    return df.withColumn(out_col, ts_fns.date_plus_millis(F.col(day), F.col(millis)))


# Maps ------------------------------------------------------------------------------------------


def flatten_map_values(df: DataFrame, col: str) -> DataFrame:
    """One row per map value (struct fields as columns); keys dropped, empty maps give none."""
    return df.select(F.inline(F.map_values(F.col(col))))


def flatten_nested_map(df: DataFrame, col: str) -> DataFrame:
    """One row per leaf of a two-level map of structs; all keys dropped."""
    return df.select(nested_leaves(F.col(col)))


def upsert_entry(m: Column, key: Column, value: Column) -> Column:
    """``m`` with ``key`` set to ``value``."""
    return put_entry(m, key, value)
