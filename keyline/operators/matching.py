"""One-to-one consuming matches of two feeds on a per-key timeline.

The rule, applied to each key's timeline in order: a row pairs with the waiting row of the
other side if there is one, and both leave; otherwise it waits, silently replacing a waiting
row of its own side.  With a timeout ``T`` a waiting row is live only while
``time < its time + T``; a waiting side-0 row that is neither paired nor replaced while live
times out at ``its time + T`` (also at the end of the input).

It looks sequential but needs no sequential scan.  A row whose predecessor is on the same
side (or more than ``T`` older) ends up waiting whatever came before, so those rows start
*runs*; inside a run the sides alternate and rows pair off two by two.  With ``pos`` the
offset of a row from the start of its run, odd ``pos`` pairs with the row before it, and a
side-0 row at even ``pos`` times out when the next row is missing or ``T`` or more later.
That is ``lag``, ``lead``, ``row_number`` and a running ``max`` over one window: one exchange
and one sort.

Hot keys are split into time chunks (``keyline.operators.skew``).  Each chunk is scanned on
its own; the row count, first and last row and last run start of every chunk are combined in
key order on the small table of chunk summaries, and joined back as carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.skew import DEFAULT_ROWS_PER_CHUNK, split_hot
from keyline.operators.timeline import ORDER, epoch_micros, is_ntz, seconds_interval

ROW_FIELDS = ("_side", "_t", "_o", "_l", "_r")


def _breaks(prev: Column, side: Column, t: Column, timeout_s: float | None) -> Column:
    """True where a row starts a run, given the previous row ``prev`` (a struct or null)."""
    cond = prev.isNull() | (prev["_side"] == side)
    if timeout_s is not None:
        cond = cond | (t >= prev["_t"] + seconds_interval(timeout_s))
    return cond


def _row():
    return F.struct(*[F.col(c) for c in ROW_FIELDS])


def _drop_copies(df: DataFrame, w) -> DataFrame:
    """Drop redelivered copies: a copy has the same side and tie-breakers (which include the
    event id) as the row before it, since copies sort next to each other."""
    ident = F.struct("_side", "_o")
    df = df.withColumn("_fresh", F.coalesce(F.lag(ident).over(w) != ident, F.lit(True)))
    return df.where(F.col("_fresh")).drop("_fresh")


def _finish(df: DataFrame, prev, nxt, grn, run_start, timeout_s: float | None) -> DataFrame:
    df = df.withColumn("_prev", prev).withColumn("_runpos", grn - run_start)
    paired = (F.col("_runpos") % 2) == 1
    waits_out = nxt.isNull()
    if timeout_s is not None:
        waits_out = waits_out | (nxt["_t"] >= F.col("_t") + seconds_interval(timeout_s))
    return df.withColumns({"_paired": paired, "_expired": ~paired & waits_out, "_next": nxt})


def _plain(df: DataFrame, keys: list[str], timeout_s: float | None, dedup: bool) -> DataFrame:
    """The whole computation as windows over each key (one exchange, one sort)."""
    w = Window.partitionBy(*keys).orderBy(*ORDER)
    if dedup:
        df = _drop_copies(df, w)
    df = (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_lprev", F.lag(_row()).over(w))
        .withColumn("_lnext", F.lead(_row()).over(w))
    )
    is_break = _breaks(F.col("_lprev"), F.col("_side"), F.col("_t"), timeout_s)
    df = df.withColumn("_brk", F.when(is_break, F.col("_rn")))
    run_start = F.max("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = _finish(df, F.col("_lprev"), F.col("_lnext"), F.col("_rn"), run_start, timeout_s)
    return out.drop("_rn", "_lprev", "_lnext", "_brk")


def _chunked(df: DataFrame, keys: list[str], timeout_s: float | None, dedup: bool) -> DataFrame:
    """Hot keys: windows per (key, chunk) plus carries from the earlier chunks."""
    row = _row()
    wc = Window.partitionBy(*keys, "_chunk").orderBy(*ORDER)
    if dedup:
        df = _drop_copies(df, wc)
    df = (
        df.withColumn("_rn", F.row_number().over(wc))
        .withColumn("_lprev", F.lag(row).over(wc))
        .withColumn("_lnext", F.lead(row).over(wc))
    )
    internal_break = F.when(
        (F.col("_rn") > 1) & _breaks(F.col("_lprev"), F.col("_side"), F.col("_t"), timeout_s),
        F.col("_rn"),
    )
    # One summary row per chunk: size, first and last row, last internal run start.
    wk = Window.partitionBy(*keys).orderBy("_chunk")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        df.groupBy(*keys, "_chunk")
        .agg(
            F.count(F.lit(1)).alias("_cn"),
            F.min_by(row, F.col("_rn")).alias("_first"),
            F.max_by(row, F.col("_rn")).alias("_last"),
            F.max(internal_break).alias("_imax"),
        )
        .withColumn("_off", F.coalesce(F.sum("_cn").over(before), F.lit(0)))
        .withColumn("_cprev", F.lag("_last").over(wk))
        .withColumn("_cnext", F.lead("_first").over(wk))
    )
    first_breaks = _breaks(F.col("_cprev"), F.col("_first._side"), F.col("_first._t"), timeout_s)
    summary = (
        summary.withColumn(
            "_cmax",
            F.coalesce(F.col("_imax") + F.col("_off"), F.when(first_breaks, F.col("_off") + F.lit(1))),
        )
        .withColumn("_crs", F.max("_cmax").over(before))
        .select(*keys, "_chunk", "_off", "_cprev", "_cnext", "_crs")
    )
    df = df.join(summary, [*keys, "_chunk"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_cprev")).otherwise(F.col("_lprev"))
    nxt = F.coalesce(F.col("_lnext"), F.col("_cnext"))
    df = df.withColumn("_p", prev).withColumn("_grn", F.col("_rn") + F.col("_off"))
    is_break = _breaks(F.col("_p"), F.col("_side"), F.col("_t"), timeout_s)
    df = df.withColumn("_brk", F.when(is_break, F.col("_grn")))
    run_start = F.coalesce(
        F.max("_brk").over(wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        F.col("_crs"),
    )
    out = _finish(df, F.col("_p"), nxt, F.col("_grn"), run_start, timeout_s)
    return out.drop("_chunk", "_rn", "_lprev", "_lnext", "_off", "_cprev", "_cnext", "_crs",
                    "_grn", "_p", "_brk")


def annotate_matches(
    timeline: DataFrame,
    key_cols: Sequence[str],
    timeout_s: float | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    dedup: bool = False,
) -> DataFrame:
    """Annotate every timeline row with its matching outcome.

    Adds ``_prev`` (the previous row of the key, a struct of ``_side, _t, _o, _l, _r``),
    ``_paired`` (this row pairs with ``_prev``) and ``_expired`` (this row waits and is never
    paired or replaced while live; without a timeout, the row left waiting at the end) and
    ``_next`` (the key's next row, which ends the wait of a row that is not paired).
    With ``dedup`` a row equal to its predecessor in side and tie-breakers (a redelivered copy,
    when the tie-breakers hold the event id) is dropped first, inside the same window.
    """
    keys = list(key_cols)
    df = timeline.withColumn("_chunk_us", epoch_micros(F.col("_t"), is_ntz(timeline, "_t")))
    cold, hot = split_hot(df, keys, "_chunk_us", rows_per_chunk)
    out = _plain(cold, keys, timeout_s, dedup)
    if hot is not None:
        out = out.unionByName(_chunked(hot, keys, timeout_s, dedup))
    return out.drop("_chunk_us")


def matched_pairs(annotated: DataFrame) -> DataFrame:
    """Pairs as ``(key..., left, right, matched_at)`` from ``annotate_matches`` output."""
    own_left = F.col("_side") == 0
    return annotated.where(F.col("_paired")).select(
        *[c for c in annotated.columns if not c.startswith("_")],
        F.when(own_left, F.col("_l")).otherwise(F.col("_prev._l")).alias("left"),
        F.when(own_left, F.col("_prev._r")).otherwise(F.col("_r")).alias("right"),
        F.when(own_left, F.col("_prev._t")).otherwise(F.col("_t")).alias("right_t"),
        F.when(own_left, F.col("_t")).otherwise(F.col("_prev._t")).alias("left_t"),
        F.col("_t").alias("matched_at"),
    )


def fates(annotated: DataFrame, timeout_s: float) -> DataFrame:
    """What became of every row: (key..., side, left, right, t, fate, other, ended_at).

    A row that is not paired on arrival waits for the key's next row.  That one comes too late, and the row
    times out, or it is of the other side, and both are matched, or it replaces the row.  ``other`` is the
    row (``_side, _t, _o, _l, _r``) that it was matched with or replaced by.
    """
    nxt, deadline = F.col("_next"), F.col("_t") + seconds_interval(timeout_s)
    fate = (
        F.when(F.col("_paired"), "matched")
        .when(F.col("_expired"), "timeout")
        .when(nxt["_side"] != F.col("_side"), "matched")
        .otherwise("replaced")
    )
    return annotated.withColumn("fate", fate).select(
        *[c for c in annotated.columns if not c.startswith("_")],
        F.col("_side").alias("side"), F.col("_l").alias("left"), F.col("_r").alias("right"), F.col("_t").alias("t"), "fate",
        F.when(F.col("_paired"), F.col("_prev")).when(~F.col("_expired"), nxt).alias("other"),
        F.when(F.col("_paired"), F.col("_t")).when(F.col("_expired"), deadline).otherwise(nxt["_t"]).alias("ended_at"),
    )


def waiting_rows(annotated: DataFrame) -> DataFrame:
    """Rows still waiting at the end of the input, without a timeout, as ``(key..., side, left, right, t)``."""
    return annotated.where(F.col("_expired")).select(
        *[c for c in annotated.columns if not c.startswith("_")],
        F.col("_side").alias("side"), F.col("_l").alias("left"), F.col("_r").alias("right"), F.col("_t").alias("t"))


def expired_left_rows(annotated: DataFrame) -> DataFrame:
    """Side-0 rows that waited a full timeout, as ``(key..., left, left_t)``."""
    return annotated.where(F.col("_expired") & (F.col("_side") == 0)).select(
        *[c for c in annotated.columns if not c.startswith("_")],
        F.col("_l").alias("left"),
        F.col("_t").alias("left_t"),
    )


def outcomes(annotated: DataFrame, timeout_s: float) -> DataFrame:
    """Matches and side-0 timeouts in one pass over ``annotate_matches`` output.

    Columns: the key columns, ``outcome`` ('matched' or 'timeout'), ``left``, ``right``
    (null on timeout), ``left_t``, ``right_t`` and ``emitted_at`` (the pair's later time, or
    ``left_t + T``).
    """
    own_left = F.col("_side") == 0
    matched = F.col("_paired")
    timed_out = F.col("_expired") & own_left
    left_t = F.when(matched & ~own_left, F.col("_prev._t")).otherwise(F.col("_t"))
    return annotated.where(matched | timed_out).select(
        *[c for c in annotated.columns if not c.startswith("_")],
        F.when(matched, F.lit("matched")).otherwise(F.lit("timeout")).alias("outcome"),
        F.when(matched & ~own_left, F.col("_prev._l")).otherwise(F.col("_l")).alias("left"),
        F.when(matched, F.when(own_left, F.col("_prev._r")).otherwise(F.col("_r"))).alias("right"),
        left_t.alias("left_t"),
        F.when(matched, F.when(own_left, F.col("_prev._t")).otherwise(F.col("_t"))).alias("right_t"),
        F.when(matched, F.col("_t")).otherwise(F.col("_t") + seconds_interval(timeout_s)).alias("emitted_at"),
    )
