"""Approximate nearest neighbours by cosine, with a forest of hash prefixes.

A tree gives each vector a long string of bits, one per random plane, and keeps the strings in a
sorted array.  Vectors that point the same way share long prefixes.  A query descends each tree to
the longest prefix it shares with anything, then ascends in all trees at once, one bit at a time,
until the prefixes cover enough candidates; these are compared exactly.

The table is dealt into blocks of bounded size, each with its own forest.  Queries visit every
block and the best answers are merged, so no bucket, however popular, ends up in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.tables import read
from keyline.session import ship_by_value

#: Vectors, and queries, that one task holds.
BLOCK = 16_384
TREES, BITS = 12, 24
#: Candidates a query wants from a block, as a share of it, repeats between trees counted.
#: It suits vectors without clusters, whose neighbours are hardly nearer than the rest.
BREADTH = 0.8


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def _codes(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A bit string per tree and vector, as numbers: (trees, vectors)."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS))
    bits = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1))).T


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, nearest: int, breadth: float, seed: int) -> tuple[np.ndarray, ...]:
    """(query_id, vec_id, score) of each query's nearest candidates in one block.

    An id with several vectors counts once, with the best of them.
    """
    order = np.argsort(ids, kind="stable")
    ids, points = ids[order], points[order]
    length = np.sqrt((points**2).sum(axis=1))
    codes, wanted = _codes(points, seed), _codes(queries, seed)
    trees = [np.argsort(c, kind="stable") for c in codes]
    arrays = [c[t] for c, t in zip(codes, trees, strict=True)]
    low = np.zeros((TREES, len(queries)), np.int64)
    high = np.zeros_like(low)
    climbing = np.arange(len(queries))
    for free in range(BITS + 1):
        for t, (array, code) in enumerate(zip(arrays, wanted[:, climbing], strict=True)):
            start = code >> free << free
            low[t, climbing] = np.searchsorted(array, start)
            high[t, climbing] = np.searchsorted(array, start + (1 << free))
        climbing = climbing[(high - low)[:, climbing].sum(axis=0) < max(breadth * len(ids), 4 * nearest * TREES)]
        if not len(climbing):
            break
    out = []
    for q, (query, query_id) in enumerate(zip(queries, query_ids, strict=True)):
        chosen = np.zeros(len(ids), bool)
        for tree, a, b in zip(trees, low[:, q], high[:, q], strict=True):
            chosen[tree[a:b]] = True
        chosen &= ids != query_id
        rows = np.flatnonzero(chosen)
        rough = points[rows] @ query / length[rows]
        if len(rows) > nearest:
            # Products of equal vectors may differ in the last bit, so ties stay in until the exact score.
            best_of_id = np.maximum.reduceat(rough, np.flatnonzero(np.append(True, np.diff(ids[rows]) != 0)))
            limit = np.partition(best_of_id, -nearest)[-nearest] if len(best_of_id) > nearest else rough.min()
            rows = rows[rough >= limit - 1e-9 * abs(limit)]
        score = (points[rows] * query).sum(axis=1) / (length[rows] * np.sqrt((query**2).sum()))
        best = np.lexsort((ids[rows], -score))
        best = best[np.sort(np.unique(ids[rows][best], return_index=True)[1])[:nearest]]
        out.append((np.full(len(best), query_id), ids[rows][best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 5, breadth: float = BREADTH, seed: int = 17) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest vectors by cosine, itself left out.

    Both tables have (vec_id, embedding) with vectors of one length.  Rows without an id or without a
    usable vector take no part.  Rows that repeat an id count once, with the vector that scores best.
    Ties go to the smaller id.
    """
    ship_by_value()

    def tidy(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).distinct()

    points, wanted = tidy(vectors), tidy(queries)
    blocks = max(1, -(-points.count() // BLOCK))
    slices = max(1, -(-wanted.count() // BLOCK))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def look(some: pa.Table, block: pa.Table) -> pa.Table:
        if not len(some) or not len(block):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = search(block["vec_id"].to_numpy(), _matrix(block["vector"]), some["vec_id"].to_numpy(), _matrix(some["vector"]), nearest, breadth, seed)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = (
        dealt(wanted, "slice", slices, "block", blocks)
        .groupBy("slice", "block")
        .cogroup(dealt(points, "block", blocks, "slice", slices).groupBy("slice", "block"))
        .applyInArrow(look, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
