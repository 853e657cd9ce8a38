"""Running (emit-per-row) aggregates over a key's timeline, safe for hot keys.

A running aggregate is a window over ``RUN`` = rows from the key's first row up to the
current one.  Cold keys get exactly that window.  Hot keys (``keyline.operators.skew``) get
it per ``(key, _chunk)`` plus a carry: the same aggregate over all earlier chunks of the
key, computed on one summary row per chunk.  Supported kinds:

* ``"last"``  last non-null value up to and including the row (carry: last non-null chunk value),
* ``"sum"``   running sum, null while every value so far is null,
* ``"count"`` running count of non-null values,
* ``"max"``   running maximum up to and including the row,
* ``"max_before"`` maximum over the rows strictly before it (null for the key's first row).

``running_list`` joins the values so far into a string, oldest or newest first; its carry
is the joined text of the earlier chunks.  Its output grows with the square of a key's rows,
which is what the job asks for; the chunks keep that work spread over many tasks.

``running_map`` upserts one entry per row.  No window function carries a map along, so the rows are
sorted and scanned in Arrow batches; the time grows with the rows and the sizes of their maps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType

from keyline.operators.skew import DEFAULT_ROWS_PER_CHUNK, split_hot
from keyline.operators.timeline import epoch_micros, is_ntz
from keyline.session import ship_by_value

KINDS = ("last", "sum", "count", "max", "max_before")


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def drop_adjacent_copies(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Drop rows equal to the previous row of their key in every order column.

    With the event id among the order columns, a redelivered copy sorts right after its
    original, so this removes copies inside the key's window instead of paying a shuffle on
    the event id.
    """
    ident = F.struct(*order)
    w = Window.partitionBy(*keys).orderBy(*order)
    df = df.withColumn("_fresh", F.coalesce(F.lag(ident).over(w) != ident, F.lit(True)))
    return df.where(F.col("_fresh")).drop("_fresh")


def _with_micros(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("_chunk_us", epoch_micros(F.col(time_col), is_ntz(df, time_col)))


def _local(kind: str, expr: Column, run, before_row) -> Column:
    if kind == "last":
        return F.last(expr, ignorenulls=True).over(run)
    if kind == "sum":
        return F.sum(expr).over(run)
    if kind == "count":
        return F.count(expr).over(run)
    if kind == "max":
        return F.max(expr).over(run)
    return F.max(expr).over(before_row)


def _scan_plain(df: DataFrame, keys: list[str], order: list[Column],
                aggs: Mapping[str, tuple[str, Column]]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_row = w.rowsBetween(Window.unboundedPreceding, -1)
    for name, (kind, expr) in aggs.items():
        df = df.withColumn(name, _local(kind, expr, run, before_row))
    return df


def _scan_chunked(df: DataFrame, keys: list[str], order: list[Column],
                  aggs: Mapping[str, tuple[str, Column]]) -> DataFrame:
    ostruct = F.struct(*order)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_row = w.rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary_aggs, carries = [], []
    for name, (kind, expr) in aggs.items():
        df = df.withColumn(f"_l_{name}", _local(kind, expr, run, before_row))
        if kind == "last":
            summary_aggs.append(F.max_by(expr, F.when(expr.isNotNull(), ostruct)).alias(f"_s_{name}"))
            carries.append(F.last(f"_s_{name}", ignorenulls=True).over(before).alias(f"_c_{name}"))
        elif kind in ("sum", "count"):
            agg = F.sum(expr) if kind == "sum" else F.count(expr)
            summary_aggs.append(agg.alias(f"_s_{name}"))
            carries.append(F.sum(f"_s_{name}").over(before).alias(f"_c_{name}"))
        else:
            summary_aggs.append(F.max(expr).alias(f"_s_{name}"))
            carries.append(F.max(f"_s_{name}").over(before).alias(f"_c_{name}"))
    summary = df.groupBy(*keys, "_chunk").agg(*summary_aggs).select(*keys, "_chunk", *carries)
    df = df.join(summary, [*keys, "_chunk"], "left")
    for name, (kind, _) in aggs.items():
        loc, car = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "last":
            out = F.coalesce(loc, car)
        elif kind == "sum":
            out = F.when(loc.isNull() & car.isNull(), F.lit(None)).otherwise(
                F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0)))
        elif kind == "count":
            out = loc + F.coalesce(car, F.lit(0))
        else:
            out = F.greatest(loc, car)
        df = df.withColumn(name, out).drop(f"_l_{name}", f"_c_{name}")
    return df.drop("_chunk")


def running_scan(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    time_col: str,
    aggs: Mapping[str, tuple[str, Column]],
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    dedup: bool = False,
) -> DataFrame:
    """Add one column per entry of ``aggs`` (name -> (kind, value expression)).

    ``order_cols`` must start with ``time_col`` and be unique within a key (up to copies,
    which ``dedup`` drops first, inside the same window).
    """
    for kind, _ in aggs.values():
        if kind not in KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    keys = list(key_cols)
    order = _cols(order_cols)
    cold, hot = split_hot(_with_micros(df, time_col), keys, "_chunk_us", rows_per_chunk)
    if dedup:
        cold = drop_adjacent_copies(cold, keys, order)
    out = _scan_plain(cold, keys, order, aggs)
    if hot is not None:
        if dedup:
            hot = drop_adjacent_copies(hot, [*keys, "_chunk"], order)
        out = out.unionByName(_scan_chunked(hot, keys, order, aggs))
    return out.drop("_chunk_us")


def _list_plain(df, keys, order, value, out_col, newest_first, sep):
    run = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    values = F.collect_list(value).over(run)
    return df.withColumn(out_col, F.array_join(F.reverse(values) if newest_first else values, sep))


def _list_chunked(df, keys, order, value, out_col, newest_first, sep):
    ostruct = F.struct(*order)
    df = _list_plain(df, [*keys, "_chunk"], order, value, "_lst", newest_first, sep)
    summary = df.groupBy(*keys, "_chunk").agg(F.max_by("_lst", ostruct).alias("_whole"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.collect_list("_whole").over(before)
    earlier = F.reverse(earlier) if newest_first else earlier
    summary = summary.select(
        *keys, "_chunk", F.when(F.size(earlier) > 0, F.array_join(earlier, sep)).alias("_carry"))
    # The carries hold whole texts, so their size is not bounded by the row count: no
    # broadcast hint here; adaptive execution broadcasts them only when they are small.
    df = df.join(summary, [*keys, "_chunk"], "left")
    parts = [F.col("_lst"), F.col("_carry")] if newest_first else [F.col("_carry"), F.col("_lst")]
    return df.withColumn(out_col, F.concat_ws(sep, *parts)).drop("_lst", "_carry", "_chunk")


def running_list(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    time_col: str,
    value: Column,
    out_col: str,
    newest_first: bool,
    sep: str = ", ",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    dedup: bool = False,
) -> DataFrame:
    """Add ``out_col``: the key's values up to and including the row, joined by ``sep``.

    Null values must be rendered by the caller (``collect_list`` skips nulls).  With
    ``dedup`` copies (rows equal in every order column) are dropped first.
    """
    keys = list(key_cols)
    order = _cols(order_cols)
    cold, hot = split_hot(_with_micros(df, time_col), keys, "_chunk_us", rows_per_chunk)
    if dedup:
        cold = drop_adjacent_copies(cold, keys, order)
        hot = None if hot is None else drop_adjacent_copies(hot, [*keys, "_chunk"], order)
    out = _list_plain(cold, keys, order, value, out_col, newest_first, sep)
    if hot is not None:
        out = out.unionByName(_list_chunked(hot, keys, order, value, out_col, newest_first, sep))
    return out.drop("_chunk_us")


# Entries of running maps that are handed over at once.
MAP_ENTRIES = 1 << 20


def overlay(base: Column, top: Column) -> Column:
    """``base`` with every entry of ``top`` set over it."""
    return F.map_concat(F.map_filter(base, lambda k, _: ~F.map_contains_key(top, k)), top)


def _map_plain(df, keys, order, entry, out_col, map_type):
    """One sorted scan that carries the map of the key under way from row to row."""
    ship_by_value()
    columns = df.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, {}
        for batch in batches:
            fields = batch.schema.field("_entry").type
            names, values, ends = [], [], [0]

            def filled(upto: int) -> pa.RecordBatch:
                rows = batch.slice(upto - len(ends) + 1, len(ends) - 1)
                maps = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names, fields.field("k").type),
                                               pa.array(values, fields.field("v").type))
                return pa.RecordBatch.from_arrays([*[rows[c] for c in columns], maps], [*columns, out_col])

            owners = zip(*[batch[c].to_pylist() for c in keys])
            for row, (own, new) in enumerate(zip(owners, batch["_entry"].to_pylist()), 1):
                if own != key:
                    key, held = own, {}
                if new["k"] is not None:
                    held.pop(new["k"], None)
                    held[new["k"]] = new["v"]
                names += held
                values += held.values()
                ends.append(len(names))
                if len(names) >= MAP_ENTRIES:
                    yield filled(row)
                    names, values, ends = [], [], [0]
            yield filled(batch.num_rows)

    rows = df.withColumn("_entry", entry).repartition(*keys).sortWithinPartitions(*keys, *order)
    return rows.mapInArrow(scan, StructType([*df.schema.fields, StructField(out_col, map_type)]))


def _map_chunked(df, keys, order, entry, out_col, map_type):
    ostruct = F.struct(*order)
    df = _map_plain(df, [*keys, "_chunk"], order, entry, "_local", map_type)
    summary = df.groupBy(*keys, "_chunk").agg(F.max_by("_local", ostruct).alias("_final"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.collect_list("_final").over(before)
    carry = F.aggregate(earlier, F.create_map().cast(map_type), lambda acc, m: overlay(acc, m))
    summary = summary.select(*keys, "_chunk", carry.alias("_carry"))
    # One map (at most the key's distinct entries) per chunk; adaptive execution decides
    # whether to broadcast it.
    df = df.join(summary, [*keys, "_chunk"], "left")
    out = F.when(F.col("_local").isNull(), F.lit(None)).otherwise(
        overlay(F.coalesce(F.col("_carry"), F.create_map().cast(map_type)), F.col("_local")))
    return df.withColumn(out_col, out).drop("_local", "_carry", "_chunk")


def running_map(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    time_col: str,
    map_key: Column,
    map_value: Column,
    out_col: str,
    map_type: MapType,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    since: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: the key's map after upserting ``map_key -> map_value`` of every row so
    far (last write wins), one map per row.  A null ``map_key`` changes nothing.

    Rows before ``since`` count as well, but are left out of the result.
    """
    keys = list(key_cols)
    order = _cols(order_cols)
    entry = F.struct(map_key.alias("k"), map_value.alias("v"))
    cold, hot = split_hot(_with_micros(df, time_col), keys, "_chunk_us", rows_per_chunk)
    out = _map_plain(cold, keys, order, entry, out_col, map_type)
    if hot is not None:
        out = out.unionByName(_map_chunked(hot, keys, order, entry, out_col, map_type))
    return (out if since is None else out.where(F.col(time_col) >= since)).drop("_chunk_us")
