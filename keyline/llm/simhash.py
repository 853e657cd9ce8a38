"""Near-duplicate documents by SimHash, linked through vantage-point trees.

Two fingerprints that differ in at most four of 64 bits differ in at most one bit of some third
of them.  So there is one vantage-point tree per third: a node sorts fingerprints into those near
its vantage point and those farther off, measured by Hamming distance within the third.  By the
triangle inequality only fingerprints just outside a node's radius can have a partner inside;
these visit the inner branch as guests.  Leaves are independent tasks that compare all 64 bits,
so every linked pair is found and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.components import components
from keyline.llm.tables import keyed, of_row, packed, read, saved
from keyline.session import ship_by_value

#: Least and greatest number of fingerprints from which the trees' vantage points and radii are chosen.
SAMPLE, MOST = 1 << 13, 1 << 18
#: Sampled fingerprints below which a leaf is not split further.
SEEN = 16
#: Fingerprints for which a leaf is split further.
LEAF = 4000
#: Comparisons held in memory at once.
COMPARED = 1 << 20


def fingerprint(text: str, words: int = 4, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half their hashes."""
    raw = text.encode("utf-8", "surrogatepass").lower().split()
    if not raw:
        return 0
    joined = b" ".join(raw)
    ends = np.cumsum([len(w) + 1 for w in raw]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(raw) - words + 1)
    spans = zip(starts[:last].tolist(), ends[min(words, len(raw)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc, text_key, fp) for :func:`~keyline.llm.tables.keyed` documents; fp as a signed long."""
    ship_by_value()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_pydict({"doc": batch["doc"], "text_key": batch["text_key"], "fp": prints.view(np.int64)})

    return docs.mapInArrow(scan, "doc long, text_key long, fp long")


def thirds(max_bits: int) -> list[tuple[int, int]]:
    """(mask, radius): within one of these masks, partners differ in at most its radius."""
    return [((1 << 21) - 1, max_bits // 3), (((1 << 21) - 1) << 21, max_bits // 3), (((1 << 22) - 1) << 42, max_bits // 3)]


def _distance(fps: np.ndarray, point: np.uint64, mask: int) -> np.ndarray:
    return np.bitwise_count((fps ^ point) & np.uint64(mask)).astype(np.int64)


def _vantage(fps: np.ndarray, mask: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that split ``fps`` about evenly; None if they can't be told apart."""
    best = None
    for point in fps[:: max(1, len(fps) // 5)][:5]:
        near = np.bincount(_distance(fps, point, mask), minlength=65).cumsum()
        # A boundary shell costs guests, so its rows count against an even split.
        cost = np.maximum(near, len(fps) - near)[:-1] + np.diff(near) / 2
        radius = int(cost.argmin())
        if 0 < near[radius] < len(fps) and (best is None or cost[radius] < best[0]):
            best = cost[radius], point, radius
    return best and best[1:]


def grow(sample: np.ndarray, mask: int, leaf: float) -> list:
    """A vantage-point tree over a sample: [point, radius, inner, outer], or [] for a leaf."""
    split = _vantage(sample, mask) if len(sample) > max(leaf, SEEN) else None
    if not split:
        return []
    inside = _distance(sample, split[0], mask) <= split[1]
    return [*split, grow(sample[inside], mask, leaf), grow(sample[~inside], mask, leaf)]


def _branches(fps, guest, point, radius, mask, reach):
    """Rows that enter a node's inner and outer branch, and whether they enter as guests."""
    d = _distance(fps, point, mask)
    inner = (d <= radius) | (d <= radius + reach)
    outer = np.where(guest, d > radius - reach, d > radius)
    return (inner, guest | (d > radius)), (outer, guest)


def route(tree: list, fps: np.ndarray, mask: int, reach: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(leaf, row numbers, guests) for every leaf that ``fps`` reach."""
    todo = [("", tree, np.arange(len(fps)), np.zeros(len(fps), bool))]
    while todo:
        leaf, node, rows, guest = todo.pop()
        if not len(rows):
            continue
        if not node:
            yield leaf, rows, guest
            continue
        ways = _branches(fps[rows], guest, node[0], node[1], mask, reach)
        todo += [(leaf + turn, below, rows[go], state[go]) for turn, below, (go, state) in zip("io", node[2:], ways, strict=True)]


def link(fps: np.ndarray, guest: np.ndarray, mask: int, reach: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within one leaf as (fingerprint, its group's first fingerprint).

    Distances are computed in blocks and pairs only join groups, so a dense cluster yields one
    link per member and not one per pair.
    """
    root = np.arange(len(fps))
    todo = [(np.flatnonzero(~guest), np.flatnonzero(guest), 0)]
    while todo:
        own, visiting, depth = todo.pop()
        if not len(own) or len(own) + len(visiting) < 2:
            continue
        split = _vantage(fps[own], mask) if len(own) > LEAF // 4 and depth < 24 else None
        if split:
            rows, state = np.concatenate((own, visiting)), np.repeat((False, True), (len(own), len(visiting)))
            for go, guests in _branches(fps[rows], state, *split, mask, reach):
                todo.append((rows[go & ~guests], rows[go & guests], depth + 1))
            continue
        rows = np.concatenate((own, visiting))
        step = max(1, COMPARED // len(rows))
        for at in range(0, len(own), step):
            near = np.bitwise_count(fps[own[at : at + step], None] ^ fps[rows][None, :]) <= max_bits
            a, b = near.nonzero()
            _unite(root, own[at + a], rows[b])
    linked = np.flatnonzero(root != np.arange(len(root)))
    return fps[linked], fps[root[linked]]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair; ``root`` leads from every row straight to its group's first."""
    while True:
        a_root, b_root = root[a], root[b]
        apart = a_root != b_root
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a_root, b_root)[apart], np.minimum(a_root, b_root)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def sample_size(total: int) -> int:
    """Fingerprints to sample so that leaves of LEAF rows can still be told apart.

    The sample grows with the table.  From MOST on (65 million fingerprints) it stays at 2 MB, and
    leaves grow instead: 10 billion fingerprints make leaves of about 600,000, or 5 MB.
    """
    return min(MOST, max(SAMPLE, SEEN * total // LEAF))


def near_links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` bits apart."""
    ship_by_value()
    total = fps.count()
    # A sample, chosen and ordered by a hash, places the vantage points; all fingerprints are routed.
    scale = 1 << 40
    chosen = fps.where(F.pmod(F.xxhash64("fp"), F.lit(scale)) < scale * sample_size(total) // max(total, 1))
    sample = np.array([r.fp for r in chosen.orderBy(F.xxhash64("fp"), "fp").collect()], np.int64).view(np.uint64)
    leaf = len(sample) * LEAF / max(total, 1)
    trees = [(grow(sample, mask, leaf), mask, reach) for mask, reach in thirds(max_bits)]

    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fp"].to_numpy().view(np.uint64)
            for k, (tree, mask, reach) in enumerate(trees):
                for at, rows, guest in route(tree, own, mask, reach):
                    yield pd.DataFrame({"shard": f"{k}{at}", "fp": own[rows].view(np.int64), "guest": guest})

    def gather(shard: pd.DataFrame) -> pd.DataFrame:
        _, mask, reach = trees[int(shard["shard"].iat[0][0])]
        shard = shard.sort_values(["fp"])
        a, b = link(shard["fp"].to_numpy().view(np.uint64), shard["guest"].to_numpy(), mask, reach, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return fps.mapInPandas(scatter, "shard string, fp long, guest boolean").groupBy("shard").applyInPandas(gather, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of near-duplicate documents: (doc, text_key, fp, component) for keyed documents.

    ``component`` is a fingerprint shared by the whole group.  Documents without words have
    fingerprint zero and are linked like any other; a null text counts as empty.
    """
    prints = saved(fingerprints(docs, words), "fingerprints")
    distinct = saved(prints.select("fp").distinct(), "distinct-fingerprints")
    groups = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    return prints.join(groups, "fp", "left").select("doc", "text_key", "fp", F.coalesce("root", "fp").alias("component"))


def first_of_each(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps its smallest doc_id.

    Documents without an id yield to those with one; of repeated rows one stays.
    """
    groups = saved(near_duplicates(keyed(docs), words, max_bits), "groups")
    order = F.struct(F.col("doc").isNull().alias("no_id"), "doc", "text_key")
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.doc").alias("doc"), F.col("first.text_key").alias("text_key"))
    rows = packed(docs)
    return rows.join(first, of_row(rows, first), "left_semi").dropDuplicates(["row_doc", "row_key"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id among its near-duplicates."""
    groups = saved(near_duplicates(keyed(read(spark, base_dir, "documents"))), "groups")
    first = groups.groupBy("component").agg(F.min("doc").alias("component_id"))
    return groups.join(first, "component").select(
        F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
