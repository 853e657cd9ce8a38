"""Stream sinks: an append-only Parquet folder and a keyed table updated in place.

``KeyedTable`` is a merge-on-read table on plain Parquet: every micro-batch writes its
upserts and deletes into its own folder ``batch=<id>``, replacing that folder when a batch is
replayed after a failure, so a batch is applied exactly once.  Reading resolves each key to
its change of the latest batch and drops deleted keys.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType


class KeyedTable:
    """A table keyed by ``key_cols`` that streams upsert into and delete from."""

    def __init__(self, path: str, key_cols: Sequence[str], schema: StructType):
        self.path = path
        self.key_cols = list(key_cols)
        self.schema = schema
        self.columns = [f.name for f in schema.fields]

    def apply(self, changes: DataFrame, batch_id: int, deleted: str | None = None) -> None:
        """Apply one batch: rows upsert their key, rows with ``deleted`` true remove it.

        ``changes`` must hold at most one row per key.
        """
        flag = F.col(deleted) if deleted else F.lit(False)
        out = changes.select(*self.columns, flag.alias("_deleted"))
        out.write.mode("overwrite").parquet(posixpath.join(self.path, f"batch={batch_id}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Current contents: each key's latest change, deletes removed."""
        try:
            changes = spark.read.parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            # No batch has written yet: the table is empty.
            return spark.createDataFrame([], self.schema)
        # The latest change per key: a mergeable max_by, combined before the shuffle.
        values = [c for c in self.columns if c not in self.key_cols]
        latest = changes.groupBy(*self.key_cols).agg(
            F.max_by(F.struct(*values, "_deleted"), F.col("batch")).alias("_w"))
        return latest.where(~F.col("_w._deleted")).select(
            *self.key_cols, *[F.col(f"_w.{c}").alias(c) for c in values]).select(*self.columns)


def append_parquet(stream: DataFrame, out_dir: str, checkpoint: str, name: str | None = None):
    """A ``writeStream`` builder appending every row to ``out_dir`` exactly once."""
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.option("path", out_dir)
