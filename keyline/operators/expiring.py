"""Expiring lookups: enrich events from a versioned table, re-reading it at most once per TTL.

Per key, events in order.  The first event refreshes; a later event at ``t`` is a hit if
``t < expires_at`` of the current period, else it refreshes.  A refresh reads the table's
version current at ``t`` and starts a period with ``expires_at = t + ttl``; a hit keeps the
period's value and expiry.  A period therefore starts at the first event at or after the
previous one's end: neither a tumbling nor a session window.

The job has two parts:

1. the version current at every event, an as-of lookup done as a running "last" over the
   key's merged timeline (``keyline.operators.running``, split for hot keys);
2. which events refresh.  Each period start depends on the previous one, a greedy fold
   that no window aggregate expresses, so the events are hash-partitioned by key, sorted
   within partitions and scanned by ``mapInPandas`` with constant memory per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from keyline.operators.running import running_scan
from keyline.operators.skew import DEFAULT_ROWS_PER_CHUNK, find_hot_keys
from keyline.operators.timeline import epoch_micros, is_ntz
from keyline.session import checkpoint_root, ship_by_value


def _next_starts(run: np.ndarray, us: np.ndarray, ttl_us: int) -> np.ndarray:
    """For every row, the first row of its key at least one TTL later, or else the next key's first.

    ``run`` numbers the keys in the order of the rows.  Every row also sends a probe one TTL ahead;
    the rows sorted before the probe are those that come too early.
    """
    n = len(us)
    order = np.lexsort((np.repeat([1, 0], n), np.concatenate((us, us + ttl_us)), np.tile(run, 2)))
    rows_before = (order < n).cumsum()
    starts = np.empty(n, dtype=np.int64)
    starts[order[order >= n] - n] = rows_before[order >= n]
    return starts


def _period_scan(ttl_us: int):
    """Build the per-partition scan: rows arrive sorted by key, then time.

    Within a batch all keys step from period to period at once.  The last row's key, value and
    expiry are carried into the next batch.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, expires, held = None, None, None
        for pdf in batches:
            n = len(pdf)
            if not n:
                continue
            us = pdf["_us"].to_numpy(dtype=np.int64)
            values = pdf["_cur"].to_numpy().astype(object)
            values[pdf["_cur_null"].to_numpy(dtype=bool)] = None
            codes = pd.factorize(pdf["_key"])[0]
            is_first = np.concatenate(([True], codes[1:] != codes[:-1]))
            run = is_first.cumsum()
            here = np.flatnonzero(is_first)
            if expires is not None and pdf["_key"].iat[0] == last_key:
                # The period under way covers the first rows, maybe all rows of this key.
                own = int((run == 1).sum())
                covered = int(np.searchsorted(us[:own], expires))
                here = np.concatenate((np.arange(covered, own)[:1], here[1:]))
            starts = _next_starts(run, us, ttl_us)
            refreshed = np.zeros(n, dtype=bool)
            while len(here):
                refreshed[here] = True
                there = starts[here]
                inside = there < n
                here = there[inside][run[there[inside]] == run[here[inside]]]
            period = np.maximum.accumulate(np.where(refreshed, np.arange(n), -1))
            ends, found = us[period] + ttl_us, values[period]
            ends[period < 0], found[period < 0] = expires or 0, held
            last_key, expires, held = pdf["_key"].iat[-1], int(ends[-1]), found[-1]
            yield pdf.drop(columns=["_cur", "_cur_null"]).assign(
                _refreshed=refreshed, _exp_us=ends, _val=found, _val_null=pd.isna(found))

    return scan


def _refresh_chain(hot: DataFrame, tiebreak: Sequence[str], ttl_us: int, rows_per_chunk: int) -> DataFrame:
    """Refresh flags of hot keys without a per-key sequential scan.

    Each event gets its rank in time order and the rank of the first event at least one TTL
    later (the next refresh if this event refreshes).  Both are running counts over the events
    merged with probes at ``t + TTL`` (a probe sorts before events at equal times), so they are
    split like any running scan.  The refreshes are the chain of such pointers from rank 1; it
    is followed by pointer doubling: ``log2(periods)`` joins on ``(key, rank)``, which are
    evenly spread however hot the key.  Returns the hot rows with ``_refreshed``.
    """
    tb = [f"_e_{c}" for c in tiebreak]
    ev = hot.select("_key", "_us", *tb, F.lit(1).alias("_side"))
    probes = hot.select("_key", (F.col("_us") + F.lit(ttl_us)).alias("_us"),
                        *[F.col(c).alias(c) for c in tb], F.lit(0).alias("_side"))
    merged = ev.unionByName(probes).withColumn("_ts", F.timestamp_micros("_us"))
    counted = running_scan(merged, ["_key"], ["_us", "_side", *tb], "_ts",
                           {"_seen": ("count", F.when(F.col("_side") == 1, F.lit(1)))}, rows_per_chunk)
    # An event's rank is the number of events up to and including it; the probe of event e
    # (carrying e's tie-breakers) counts the events strictly before t_e + TTL.
    ranks = counted.where(F.col("_side") == 1).select("_key", (F.col("_us")).alias("_us"), *tb,
                                                       F.col("_seen").alias("_rank"))
    nexts = counted.where(F.col("_side") == 0).select(
        "_key", (F.col("_us") - F.lit(ttl_us)).alias("_us"), *tb, (F.col("_seen") + F.lit(1)).alias("_nxt"))
    jump = _join_same_event(ranks, nexts, tb).select("_key", "_rank", "_nxt").checkpoint()
    # Pointer doubling: jump_j maps a rank to the rank 2**j refreshes later.  A pointer past
    # the key's last event has no row to join, so chains end by themselves.
    jumps = [jump]
    while True:
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        nxt = (a.join(b, (F.col("a._key") == F.col("b._key")) & (F.col("a._nxt") == F.col("b._rank")))
               .select(F.col("a._key").alias("_key"), F.col("a._rank").alias("_rank"),
                       F.col("b._nxt").alias("_nxt"))).checkpoint()
        # Stop once no chain (which starts at rank 1) is 2**j refreshes long.
        if nxt.where(F.col("_rank") == 1).limit(1).count() == 0:
            break
        jumps.append(nxt)
    # The chain from rank 1: after folding jump_0 .. jump_j in, it holds the first 2**(j+1).
    chain = jump.where(F.col("_rank") == 1).select("_key", "_rank")
    for j in jumps:
        step = chain.join(j, ["_key", "_rank"]).select("_key", F.col("_nxt").alias("_rank"))
        chain = chain.unionByName(step).distinct().checkpoint()
    flagged = ranks.join(chain.withColumn("_refreshed", F.lit(True)), ["_key", "_rank"], "left").select(
        "_key", "_us", *tb, F.coalesce("_refreshed", F.lit(False)).alias("_refreshed"))
    return _join_same_event(hot, flagged, tb)


def _join_same_event(a: DataFrame, b: DataFrame, tb: Sequence[str]) -> DataFrame:
    """Inner join of two row sets of the same events on key, time and tie-breakers (null-safe)."""
    cols = ["_key", "_us", *tb]
    b = b.select(*[F.col(c).alias(f"_j{c}") for c in cols], *[c for c in b.columns if c not in cols])
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"_j{c}"))
        cond = eq if cond is None else cond & eq
    return a.join(b, cond).drop(*[f"_j{c}" for c in cols])


def _periods_parallel(hot: DataFrame, tiebreak: Sequence[str], ttl_us: int, rows_per_chunk: int) -> DataFrame:
    """The scan's output columns for hot keys, computed with ``_refresh_chain``."""
    rows = _refresh_chain(hot, tiebreak, ttl_us, rows_per_chunk)
    period = F.when(F.col("_refreshed"), F.struct(F.col("_cur").alias("v"), F.col("_cur_null").alias("n"),
                                                   F.col("_us").alias("start")))
    out = running_scan(rows.withColumn("_ts", F.timestamp_micros("_us")), ["_key"],
                       ["_us", *[f"_e_{c}" for c in tiebreak]], "_ts", {"_p": ("last", period)}, rows_per_chunk)
    return out.select(
        *[c for c in hot.columns if c not in ("_cur", "_cur_null")],
        F.col("_refreshed"),
        (F.col("_p.start") + F.lit(ttl_us)).alias("_exp_us"),
        F.when(~F.col("_p.n"), F.col("_p.v")).alias("_val"),
        F.col("_p.n").alias("_val_null"),
    )


def expiring_lookup(
    events: DataFrame,
    versions: DataFrame,
    key_col: str,
    event_time: str,
    event_tiebreak: Sequence[str],
    version_time: str,
    version_tiebreak: Sequence[str],
    value_col: str,
    ttl_seconds: float,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    out_col: str = "looked_up",
    dedup: bool = False,
) -> DataFrame:
    """Add ``out_col`` (the period's fetched value), ``refreshed`` and ``expires_at`` to ``events``.

    A version counts for events at its own time and later; among versions at one time the
    greatest ``version_tiebreak`` wins.  The value is null when no version existed at the
    refresh or the version's value is null.  ``events`` must have flat columns.
    """
    ship_by_value()
    ev_cols = events.columns
    vtype = versions.schema[value_col].dataType
    ev = events.select(
        F.col(key_col).alias("_key"), F.col(event_time).alias("_t"), F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in event_tiebreak]).alias("_o"),
        F.lit(None).cast(StructType([StructField("v", vtype)])).alias("_ver"),
        *[F.col(c).alias(f"_e_{c}") for c in ev_cols],
    )
    vt = versions.select(
        F.col(key_col).alias("_key"),
        F.col(version_time).cast(events.schema[event_time].dataType).alias("_t"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(ev.schema["_o"].dataType).alias("_o"),
        F.struct(F.col(value_col).alias("v")).alias("_ver"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(f"_e_{c}") for c in ev_cols],
        F.struct(*[F.col(c) for c in version_tiebreak]).alias("_vo"),
    )
    ev = ev.withColumn("_vo", F.lit(None).cast(vt.schema["_vo"].dataType))
    # With ``dedup``, rows equal in time, side and tie-breakers (copies, when the tie-breakers
    # identify an event) are dropped inside this scan.
    tl = running_scan(ev.unionByName(vt), ["_key"], ["_t", "_side", "_vo", "_o"], "_t",
                      {"_cur": ("last", F.col("_ver"))}, rows_per_chunk, dedup)
    flat = tl.where(F.col("_side") == 1).select(
        "_key",
        epoch_micros(F.col("_t"), is_ntz(tl, "_t")).alias("_us"),
        F.col("_cur.v").alias("_cur"),
        F.col("_cur.v").isNull().alias("_cur_null"),
        *[f"_e_{c}" for c in ev_cols],
    )
    out_schema = StructType(
        [f for f in flat.schema.fields if f.name not in ("_cur", "_cur_null")]
        + [StructField("_refreshed", BooleanType()), StructField("_exp_us", LongType()),
           StructField("_val", vtype), StructField("_val_null", BooleanType())]
    )
    ttl_us = int(round(ttl_seconds * 1_000_000))
    # Keys are counted on the events as read, not on the result of the scan above.
    found = find_hot_keys(ev, ["_key"], rows_per_chunk)
    cold = flat if found is None else flat.join(found[0], "_key", "left_anti")
    scanned = (
        cold.repartition("_key")
        .sortWithinPartitions("_key", "_us", *[f"_e_{c}" for c in event_tiebreak])
        .mapInPandas(_period_scan(ttl_us), out_schema)
    )
    if found is not None:
        checkpoint_root(flat.sparkSession)
        hot = flat.join(found[0], "_key", "left_semi")
        scanned = scanned.unionByName(
            _periods_parallel(hot, event_tiebreak, ttl_us, rows_per_chunk)
            .select(*out_schema.fieldNames()))
    return scanned.select(
        *[F.col(f"_e_{c}").alias(c) for c in ev_cols],
        F.when(~F.col("_val_null"), F.col("_val")).alias(out_col),
        F.col("_refreshed").alias("refreshed"),
        F.timestamp_add("MICROSECOND", F.col("_exp_us") - F.col("_us"),
                        F.col(f"_e_{event_time}")).alias("expires_at"),
    )
