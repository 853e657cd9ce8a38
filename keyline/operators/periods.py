"""Validity periods: what a key's state was, and from when to when.

Versions of a state arrive one by one.  ``validity_periods`` keeps the last version of each instant, merges
consecutive versions that are equal, and lets every period last until the next one starts.  All of
it is ``lag`` and ``lead`` over one window per key: one exchange and one sort.

Hot keys are split into time chunks (``keyline.operators.skew``).  A chunk needs to know the state before
it and the next start after it; both come from one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.skew import DEFAULT_ROWS_PER_CHUNK, split_hot
from keyline.operators.timeline import epoch_micros, is_ntz


def _last_of_instant(df: DataFrame, keys: list[str], time_col: str, tiebreak: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(time_col, *tiebreak)
    following = F.lead(time_col).over(w)
    return df.withColumn("_next_t", following).where(F.col("_next_t").isNull() | (F.col("_next_t") != F.col(time_col)))


def validity_periods(versions: DataFrame, key_cols: Sequence[str], time_col: str, tiebreak: Sequence[str],
                     state_cols: Sequence[str], rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``(key..., valid_from, valid_to, state...)``; ``valid_to`` is null for a key's last period.

    States are equal if all ``state_cols`` are, null equalling null.  Copies of a version change nothing.
    """
    keys = list(key_cols)
    df = versions.select(*keys, time_col, *tiebreak, F.struct(*state_cols).alias("_state"))
    df = df.withColumn("_us", epoch_micros(F.col(time_col), is_ntz(df, time_col)))
    cold, hot = split_hot(df, keys, "_us", rows_per_chunk)

    w = Window.partitionBy(*keys).orderBy(time_col)
    before = F.lag(F.struct("_state")).over(w)
    starts = _last_of_instant(cold, keys, time_col, tiebreak).withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("_before._state").eqNullSafe(F.col("_state")))
    out = starts.withColumn("valid_to", F.lead(time_col).over(w))
    wanted = [*keys, F.col(time_col).alias("valid_from"), "valid_to", *[F.col(f"_state.{c}").alias(c) for c in state_cols]]
    out = out.select(*wanted)
    if hot is None:
        return out

    # An instant never spans two chunks, since chunks are cut between times.
    parts = [*keys, "_chunk"]
    hot = _last_of_instant(hot, parts, time_col, tiebreak)
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    ends = hot.groupBy(*parts).agg(F.max_by(F.struct("_state"), time_col).alias("_end"))
    ends = ends.select(*parts, F.lag("_end").over(by_chunk).alias("_carry"))
    wc = Window.partitionBy(*parts).orderBy(time_col)
    hot = hot.withColumn("_own", F.lag(F.struct("_state")).over(wc)).join(ends, parts)
    hot = hot.withColumn("_before", F.coalesce("_own", "_carry")).where(
        F.col("_before").isNull() | ~F.col("_before._state").eqNullSafe(F.col("_state")))
    later = by_chunk.rowsBetween(1, Window.unboundedFollowing)
    first = hot.groupBy(*parts).agg(F.min(time_col).alias("_first"))
    first = first.select(*parts, F.min("_first").over(later).alias("_upcoming"))
    hot = hot.withColumn("_next", F.lead(time_col).over(wc)).join(first, parts)
    return out.unionByName(hot.withColumn("valid_to", F.coalesce("_next", "_upcoming")).select(*wanted))
