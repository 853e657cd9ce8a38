"""Reading feeds with their declared schemas, and the shared cleaning steps.

Every feed can deliver one event twice (an identical copy with the same ``event_id``) and
may carry rows without a key or an event time.  Jobs therefore start from
``distinct_events`` and ``clean_feed``; both are plain DataFrame steps that Catalyst
pushes below the projections of the job, so only the needed columns are scanned.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyline.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: StructType | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read a table with its declared schema.

    With ``strict`` the Parquet footer is compared with the declaration first (a metadata
    read, no data is scanned), so a renamed or retyped column fails the job up front.
    """
    declared = schema or SCHEMAS[name]
    path = table_path(base_dir, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def distinct_events(df: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Count a redelivered event once.

    Copies of one event are identical in every column, so any surviving copy is the event.
    The shuffle is on the event id, which is uniformly spread even when a business key is hot.
    """
    return df.dropDuplicates([id_col])


def has_nulls(cols: Iterable[str]) -> Column:
    """True where any of ``cols`` is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def clean_feed(df: DataFrame, key_cols: Iterable[str], time_col: str = "event_ts") -> DataFrame:
    """Drop rows that cannot be placed on a per-key timeline: a null key or event time."""
    return df.where(~has_nulls([*key_cols, time_col]))


def quarantine(df: DataFrame, key_cols: Iterable[str], time_col: str = "event_ts") -> DataFrame:
    """Rows set aside by ``clean_feed``, with the first failing column named in ``failed_column``."""
    cols = [*key_cols, time_col]
    reason = F.lit(None).cast("string")
    for c in reversed(cols):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return df.where(has_nulls(cols)).withColumn("failed_column", reason)
