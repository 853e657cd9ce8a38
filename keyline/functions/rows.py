"""Row-level functions: id-set filters, defaults, presence labels and ordered rule codes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def filter_by_ids(df: DataFrame, id_col: str, ids: Iterable | DataFrame) -> DataFrame:
    """Rows whose ``id_col`` is in ``ids``, values of its type or a one-column DataFrame.

    Repeated, absent and null ids change nothing.
    """
    if not isinstance(ids, DataFrame):
        column = StructType([StructField(id_col, df.schema[id_col].dataType)])
        ids = df.sparkSession.createDataFrame([(v,) for v in set(ids)], column)
    return df.join(ids.select(F.col(ids.columns[0]).alias(id_col)), id_col, "left_semi")


def fill_default(c: Column, default) -> Column:
    """``c``, or ``default`` where it is null."""
    return F.coalesce(c, F.lit(default))


def label_presence(c: Column, present: str = "Got a value: ", missing: str = "No value found") -> Column:
    """'Got a value: <v>' for a value (plain decimal text), 'No value found' for null."""
    return F.when(c.isNotNull(), F.concat(F.lit(present), c.cast("string"))).otherwise(F.lit(missing))


def recode_pairs(a: Column, b: Column, rules: Sequence[tuple[str, str, str]], default: str) -> Column:
    """Code of the first rule whose two texts equal ``(a, b)`` exactly, else ``default``.

    Nulls match no rule.  The rules become one ``CASE WHEN`` chain, evaluated in order.
    """
    out = None
    for x, y, code in rules:
        cond = (a == F.lit(x)) & (b == F.lit(y))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
