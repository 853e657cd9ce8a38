"""Global ordering with positions, without funnelling the data through one task.

``row_number()`` over a window without ``partitionBy`` moves every row into one partition.
``positions`` instead range-partitions the rows on the sort key (Spark samples the key to
pick balanced boundaries), sorts each partition, numbers rows inside it, and adds the number
of rows in all earlier partitions, from one count per partition.  The numbered rows are
checkpointed once (to ``spark.checkpoint.dir``) so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.session import checkpoint_root


def positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
              partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``, the 1-based position of each row in ``order``; ties take any order."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    # Materialised once in the checkpoint folder, so the counts and the numbering below see
    # the same partitions even when the input is not deterministic.
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    # One count per partition (bounded by the partition count); their running sums are the
    # partitions' offsets.
    counts = sorted((r["_pid"], r["_cnt"]) for r in
                    ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt")).collect())
    offsets, seen = [], 0
    for pid, cnt in counts:
        offsets.append((pid, seen))
        seen += cnt
    table = df.sparkSession.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    return (
        ranged.join(F.broadcast(table), "_pid")
        .withColumn(pos_col, F.col("_off") + local + F.lit(1))
        .drop("_pid", "_mid", "_off")
    )
