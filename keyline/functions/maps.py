"""Map column functions: upsert an entry, render or flatten maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def put_entry(m: Column, key: Column, value: Column) -> Column:
    """``m`` with ``key`` set to ``value`` (replacing an existing entry), never a duplicate key."""
    return F.map_concat(F.map_filter(m, lambda k, _: k != key), F.create_map(key, value))


def sorted_map(m: Column) -> Column:
    """The same map with its entries in key order, so equal maps compare and hash equal."""
    return F.when(m.isNotNull(), F.map_from_entries(F.array_sort(F.map_entries(m))))


def nested_leaves(m: Column) -> Column:
    """Generator of one row per leaf of a two-level map of structs; all keys are dropped."""
    return F.inline(F.flatten(F.transform(F.map_values(m), lambda inner: F.map_values(inner))))
