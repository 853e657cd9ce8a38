"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies each of its documents should get on
average, say 1.3.  Everybody gets the whole part; the remaining 0.3 is a probability that has to
become 0 or 1.  Rounding each document on its own would leave the source's total to chance, so
documents are rounded in pairs, a large one against a pool of smaller ones: words move at random
from one side to the other until the large one is whole.  The pair's words in total never change.

Pairs are formed inside blocks of a source.  Each block leaves at most its smallest document undecided;
these meet again in the next level's blocks until one is left per source, so a source that holds
most of the corpus is still rounded by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.tables import WORD, read, saved
from keyline.session import ship_by_value

#: Documents that one task rounds together.
BLOCK = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Targets for sources, given one row per source with (source, source_size).

    Sources in code-point order (null last) take ``weights`` in turn and share the sum of all
    sizes.  A target stops at ``most`` times the source's size and the excess is shared again by
    weight: everybody gets ``level * weight`` or their limit, whichever is less.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    turns = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.withColumn("weight", F.element_at(turns, (F.row_number().over(in_order) - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everywhere).cast("double"))
    )
    # The level if exactly the sources before this one (those that fill up soonest) are at their limits.
    level = (
        F.col("total") - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levelled = ranked.withColumn("level", level)
    holds = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    return levelled.withColumn("level", F.max(holds).over(everywhere)).withColumn(
        "target", F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    ).select("source", "source_size", "documents", "weight", "target")


def _pivot(block: pa.Table, seed: int) -> pa.Table:
    """Round the shares of one block; at most the smallest document stays undecided.

    Each document, largest first, is paired with the pool of all smaller ones.  Words move between
    the two until the document is whole, and the pool spreads what it gains or gives over its members.
    If the pool is too small for that, the document goes the way that misses the total by less.
    """
    block = block.sort_by([("size", "descending"), ("doc", "ascending")])
    words, before = block["size"].to_numpy().astype(float), block["share"].to_numpy()
    share = before.copy()
    draws = np.random.default_rng([seed, len(words), int(words.sum())]).random(len(words))
    pool_words = words[::-1].cumsum()[::-1]
    pool_held = (words * before)[::-1].cumsum()[::-1]
    # Every undecided share is now ``base + scale`` times what it was.
    base, scale = 0.0, 1.0
    for n in range(len(words) - 1):
        own = base + scale * before[n]
        held = base * pool_words[n + 1] + scale * pool_held[n + 1]
        room = pool_words[n + 1] - held
        gain, loss = (1 - own) * words[n], own * words[n]
        missed_up, missed_down = max(0.0, gain - held), max(0.0, loss - room)
        up = draws[n] < own if missed_up == missed_down else missed_up < missed_down
        left = max(0.0, 1 - (gain / held if up else loss / room)) if (held if up else room) > 0 else 0.0
        base, scale = base * left + (0.0 if up else 1 - left), scale * left
        share[n] = up
    if len(words):
        share[-1] = base + scale * before[-1]
    share = np.clip(np.where(np.abs(share - share.round()) < 1e-9, share.round(), share), 0, 1)
    return block.set_column(block.column_names.index("share"), "share", pa.array(share))


def _rounder(seed: int) -> Callable[[pa.Table], pa.Table]:
    return lambda rows: _pivot(rows.drop_columns("block"), seed)


#: Copies of the ``nth`` of several equal rows.
COPIES = "whole + cast(nth <= extra + share as long) as copies"


def rounded_shares(units: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 7) -> DataFrame:
    """What each distinct row of ``units`` (doc, source, size) gets: ``COPIES`` tells it for the nth of its ``rows``.

    Of rows that repeat all three columns, at most one is left to chance.  Documents without
    words get none.  A source ends within half a small document of its target, unless single documents
    outweigh the rest of their block: these are taken or left, whichever comes nearer.
    """
    ship_by_value()
    units = saved(units.groupBy("doc", "source", "size").agg(F.count("*").alias("rows")), "mix-units")
    sources = saved(
        source_targets(
            units.groupBy("source").agg(
                F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("documents")
            ),
            weights,
            most,
        ),
        "mix-sources",
    )
    rated = (
        units.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of", "weight")
        .withColumn("rate", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
        .withColumn("whole", F.floor("rate"))
        .withColumn("due", (F.col("rate") - F.col("whole")) * F.col("rows"))
        .withColumn("extra", F.floor("due"))
        .withColumn("share", F.col("due") - F.col("extra"))
        .drop("rate", "due")
    )
    settled = (F.col("share") <= 0) | (F.col("share") >= 1)
    done, left = [rated.where(settled)], rated.where(~settled)
    blocks = (sources.agg(F.max("documents")).first()[0] or 0) / BLOCK
    level = 0
    while True:
        block = F.pmod(F.xxhash64("doc", "size", F.lit(level)), F.greatest(F.lit(1), F.ceil(F.col("documents") / float(BLOCK) ** (level + 1))))
        rounded = saved(
            left.withColumn("block", block).groupBy("source", "block").applyInArrow(_rounder(seed + level), left.schema), "mix-level"
        )
        if blocks <= 1:
            # One document is left per source: the nearer whole number closes the source's total.
            done.append(rounded.withColumn("share", F.round("share")))
            break
        done.append(rounded.where(settled))
        left, blocks, level = rounded.where(~settled), blocks / BLOCK, level + 1
    decided = done[0]
    for part in done[1:]:
        decided = decided.unionByName(part)
    return decided


def mix(units: DataFrame, **options) -> DataFrame:
    """``units`` (doc, source, size) with ``source_size``, ``target`` and the ``copies`` that the mix takes."""
    return (
        rounded_shares(units, **options)
        .withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .select("doc", "source", "size", "source_size", "target", F.expr(COPIES))
    )


def word_count(text) -> F.Column:
    """Words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def units_of(docs: DataFrame) -> DataFrame:
    """(doc, source, size) of a documents table."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")
    )


def mixture(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as mixed: each document as often as the mix takes it, numbered by ``copy`` from 1."""
    source, text = F.col("source").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    unit = F.xxhash64(F.col("doc_id").isNull(), "doc_id", source.isNull(), source, text)
    due = rounded_shares(docs.select(unit.alias("doc"), source.alias("source"), word_count(text).alias("size")), **options)
    due = due.select(F.col("doc").alias("unit"), "whole", "extra", "share")
    rows = docs.select(F.struct(*[c for c in docs.columns if c.lower() != "copy"]).alias("row"), unit.alias("unit"))
    numbered = rows.withColumn("nth", F.row_number().over(Window.partitionBy("unit").orderBy("unit")))
    taken = numbered.join(due, "unit").select("row", F.expr(COPIES)).where("copies > 0")
    return taken.select("row.*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words the mix takes from each document of the corpus, with its source's size and target."""
    return mix(units_of(read(spark, base_dir, "documents"))).select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
