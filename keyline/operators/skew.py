"""Splitting hot keys into ordered chunks.

A per-key running computation is a window partitioned by key, so one key's rows normally
meet in one task.  When a key holds a large share of a feed (a monitoring order, a shared
config key) that task becomes the job.  ``find_hot_keys`` counts rows per key (a map-side
combined aggregate) and returns the keys with more than ``rows_per_chunk`` rows.  There are at
most ``rows / rows_per_chunk`` of them; they are written to the checkpoint folder while planning,
and only the greatest count reaches the driver.  With no hot key the computation is one plain window; otherwise the
cold keys take the plain window and the hot keys are cut at quantiles of their times into
chunks of about equal row counts (``_chunk``), however unevenly the times are spread.  Chunks run
in parallel, joined up by carries computed on one summary row per chunk (see
``keyline.operators.matching`` and ``keyline.operators.running``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import checkpoint_root

# Rows of one key that a single sort-and-scan task handles comfortably (a few hundred MB).
DEFAULT_ROWS_PER_CHUNK = 2_000_000


def find_hot_keys(df: DataFrame, key_cols: Sequence[str], rows_per_chunk: int) -> tuple[DataFrame, int] | None:
    """Keys with more than ``rows_per_chunk`` rows, with their chunk counts ``_chunks``, and the
    greatest of these counts; None if no key is hot."""
    chunks = F.ceil(F.count(F.lit(1)) / F.lit(rows_per_chunk)).cast("int")
    stats = df.groupBy(*key_cols).agg(chunks.alias("_chunks")).where(F.col("_chunks") > 1)
    most = stats.agg(F.max("_chunks")).first()[0]
    if most is None:
        return None
    checkpoint_root(df.sparkSession)
    return stats.checkpoint(), most


def split_hot(df: DataFrame, key_cols: Sequence[str], micros: str,
              rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> tuple[DataFrame, DataFrame | None]:
    """``(cold rows, hot rows with _chunk)``; the second is None when no key is hot."""
    keys = list(key_cols)
    found = find_hot_keys(df, keys, rows_per_chunk)
    if found is None:
        return df, None
    hot, most = found
    cold = df.join(hot.select(*keys), keys, "left_anti")
    # Quantiles are taken in steps of 1 / most; a key with fewer chunks uses every so manieth.
    steps = F.percentile_approx(micros, [i / most for i in range(1, most)], max(10_000, 20 * most))
    cuts = F.transform(F.sequence(F.lit(1), F.col("_chunks") - 1),
                       lambda i: F.element_at("_steps", F.floor(i * most / F.col("_chunks")).cast("int")))
    edges = (
        df.join(hot, keys).groupBy(*keys, "_chunks").agg(steps.alias("_steps"))
        .select(*keys, cuts.alias("_cuts")).checkpoint()
    )
    chunk = F.size(F.filter("_cuts", lambda cut: cut < F.col(micros)))
    return cold, df.join(edges, keys).withColumn("_chunk", chunk).drop("_cuts")
