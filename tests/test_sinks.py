from __future__ import annotations

import os

from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyline.streaming.sinks import KeyedTable

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType())])


def _changes(spark, rows):
    return spark.createDataFrame(rows, "k string, v long, gone boolean")


def test_keyed_table_upserts_deletes_and_replays(spark, tmp_path):
    table = KeyedTable(os.path.join(str(tmp_path), "t"), ["k"], SCHEMA)
    assert table.read(spark).count() == 0
    table.apply(_changes(spark, [("a", 1, False), ("b", 2, False)]), 0, "gone")
    table.apply(_changes(spark, [("a", 10, False), ("b", None, True)]), 1, "gone")
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 10)]
    # Replaying batch 1 after a failure rewrites the same change set: no duplicates.
    table.apply(_changes(spark, [("a", 10, False), ("b", None, True)]), 1, "gone")
    table.apply(_changes(spark, [("b", 3, False)]), 2, "gone")
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 10), ("b", 3)]
