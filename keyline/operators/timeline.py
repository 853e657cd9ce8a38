"""Side-tagged, per-key timelines (merging two feeds that share a key).

Two feeds that are processed together by key become one DataFrame with the columns

* the key columns,
* ``_t``     the event time (timestamp or timestamp_ntz, as stored),
* ``_side``  0 for the first feed, 1 for the second: at equal times side 0 comes first,
* ``_o``     a struct of tie-breakers (normally the event id),
* ``_l`` / ``_r``  the payload struct of the first / second feed, null on the other side.

The order of a key's rows is ``(_t, _side, _o)``; it replaces arrival order, which a
DataFrame does not have.  Duplicates are kept: removing them is the caller's choice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

ORDER = ("_t", "_side", "_o")


def _payload(df: DataFrame, cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def side_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    side: int,
    tiebreak_cols: Sequence[str],
    payload_cols: Sequence[str],
    other_payload: StructType,
) -> DataFrame:
    """Project one feed onto the timeline layout."""
    mine = _payload(df, payload_cols)
    other = F.lit(None).cast(other_payload)
    left, right = (mine, other) if side == 0 else (other, mine)
    return df.select(
        *[F.col(k) for k in key_cols],
        F.col(time_col).alias("_t"),
        F.lit(side).alias("_side"),
        F.struct(*[F.col(c) for c in tiebreak_cols]).alias("_o"),
        left.alias("_l"),
        right.alias("_r"),
    )


def merge_feeds(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    left_time: str,
    right_time: str,
    left_payload: Sequence[str],
    right_payload: Sequence[str],
    left_tiebreak: Sequence[str] = ("event_id",),
    right_tiebreak: Sequence[str] = ("event_id",),
) -> DataFrame:
    """One side-tagged timeline per key from two feeds, keeping every row (``UNION ALL``)."""
    lp = left.select(*left_payload).schema
    rp = right.select(*right_payload).schema
    a = side_rows(left, key_cols, left_time, 0, left_tiebreak, left_payload, rp)
    b = side_rows(right, key_cols, right_time, 1, right_tiebreak, right_payload, lp)
    return a.unionByName(b)


def key_window(key_cols: Sequence[str], *extra_partition: str) -> WindowSpec:
    """Rows of one key in timeline order."""
    return Window.partitionBy(*key_cols, *extra_partition).orderBy(*ORDER)


def epoch_micros(col: Column, ntz: bool) -> Column:
    """Microseconds since the epoch, independent of the session time zone."""
    if ntz:
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
    return F.unix_micros(col)


def is_ntz(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, TimestampNTZType)


def seconds_interval(seconds: float) -> Column:
    """An exact day-time interval of ``seconds`` (microsecond precision)."""
    return F.make_dt_interval(secs=F.lit(seconds).cast("decimal(18,6)"))


def timeline_positions(timeline: DataFrame, key_cols: Sequence[str], rows_per_chunk: int | None = None,
                       dedup: bool = False) -> DataFrame:
    """Add ``pos``, the 1-based position of each row on its key's timeline.

    The position is a running count, so hot keys are split like every running scan.  With
    ``dedup`` copies (equal side and tie-breakers) are dropped first, inside the window.
    """
    from keyline.operators.running import running_scan
    from keyline.operators.skew import DEFAULT_ROWS_PER_CHUNK

    out = running_scan(timeline, key_cols, list(ORDER), "_t", {"pos": ("count", F.lit(1))},
                       rows_per_chunk or DEFAULT_ROWS_PER_CHUNK, dedup)
    return out.withColumn("pos", F.col("pos").cast("long"))
