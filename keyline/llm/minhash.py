"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

A shingle is a point on a circle of 2**32 places.  One permutation scatters the points; a second
one, shifted on by one place for every coordinate, ranks them, and the coordinate is the smallest
rank.  So two permutations make the whole signature.  Six coordinates form a band: sets that agree
in a band meet in its bucket.

Every bucket has a leader, the member that meets most others over all bands, and each member is
compared with it.  Members that this leaves outside their leader's group are compared with the rest
of the bucket, in parts of limited size that yield only the links that join groups.  All comparisons
that the signatures don't rule out are made on the full sets, and links join documents into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.components import components
from keyline.llm.tables import keyed, read, same_doc, saved
from keyline.session import ship_by_value

#: Bands and coordinates in each: of the pairs that are 85% alike, fewer than one in a million share no band.
BANDS, ROWS = 32, 6
#: Shingles whose ranks are computed at once.
BLOCK = 1 << 11
#: Sets in a part of a bucket.
PART = 1 << 10
#: Shingles that two parts are compared on at once.
COLUMNS = 1 << 12


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words as sorted 64-bit hashes; a shorter text is one shingle."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not raw:
        return np.empty(0, np.uint64)
    joined = b" ".join(raw)
    ends = np.cumsum([len(w) + 1 for w in raw]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(raw) - words + 1)
    spans = zip(starts[:last].tolist(), ends[min(words, len(raw)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in spans), np.uint64, last))


def _permute(places: np.ndarray, odd: int, other: int) -> np.ndarray:
    """A permutation of the 2**32 places: every step can be undone."""
    places = places * np.uint32(odd)
    places ^= places >> np.uint32(15)
    places *= np.uint32(other)
    places ^= places >> np.uint32(13)
    return places


def signature(shingles: np.ndarray, length: int = BANDS * ROWS) -> np.ndarray:
    """The circulant MinHash signature of a set that is not empty."""
    points = _permute((shingles >> np.uint64(32)).astype(np.uint32), 0x9E3779B1, 0x85EBCA6B)
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    lowest = np.full(length, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(points), BLOCK):
        np.minimum(lowest, _permute(points[None, at : at + BLOCK] + shifts, 0xC2B2AE35, 0x27D4EB2F).min(axis=1), out=lowest)
    return lowest


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc, text_key, set, n, bands, bits) of :func:`~keyline.llm.tables.keyed` documents.

    ``set`` is a digest of the ``n`` shingles, ``bands`` their bucket in each band, and ``bits`` the
    signature's lowest bits.  All are null for a text without words.
    """
    ship_by_value()

    def sketch(text: str | None) -> tuple:
        shingles = shingle_set(text, words)
        if not len(shingles):
            return None, 0, None, None
        own = signature(shingles)
        bands = [xxhash.xxh64_intdigest(band.tobytes(), k) for k, band in enumerate(own.reshape(BANDS, ROWS))]
        bits = np.packbits((own & 1).astype(np.uint8)).view(np.int64)
        return xxhash.xxh3_128_digest(shingles.tobytes()), len(shingles), np.array(bands, np.uint64).view(np.int64), bits

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sizes, bands, bits = zip(*(sketch(t.as_py()) for t in batch["text"])) if len(batch) else ((),) * 4
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["text_key"], pa.array(sets, pa.binary()), pa.array(sizes, pa.int64()), pa.array(bands, longs), pa.array(bits, longs)],
                ["doc", "text_key", "set", "n", "bands", "bits"],
            )

    return docs.mapInArrow(scan, "doc long, text_key long, set binary, n long, bands array<long>, bits array<long>")


def most_apart(percent: int) -> int:
    """How many of the signatures' lowest bits may differ where ``percent`` is common.

    Coordinates of such sets agree in their lowest bit with a known chance; six standard deviations
    are allowed for.
    """
    length, differ = BANDS * ROWS, (1 - percent / 100) / 2
    return math.ceil(length * differ + 6 * math.sqrt(length * differ * (1 - differ)))


def _buckets(sets: DataFrame) -> DataFrame:
    """(bucket, met, set, n, bits, leader) for the buckets where ``met`` sets, at least two, meet."""
    members = sets.select(F.explode("bands").alias("bucket"), "set", "n", "bits")
    met = members.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1")
    members = saved(members.join(met, "bucket"), "buckets")
    central = members.groupBy("set").agg(F.sum("met").alias("meets"))
    leaders = members.join(central, "set").groupBy("bucket").agg(F.max(F.struct("meets", "set"))["set"].alias("leader"))
    return saved(members.join(leaders, "bucket"), "led-buckets")


def _whole(wanted: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """(set, shingles) of the sets in ``wanted`` (set), from the text of one document each."""
    ship_by_value()
    wanted = wanted.distinct().join(sets.select("set", "doc", "text_key"), "set")
    texts = docs.join(wanted, same_doc(docs, wanted)).select("set", "text").dropDuplicates(["set"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), words).view(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["set"], pa.array(found, pa.list_(pa.int64()))], ["set", "shingles"])

    return saved(texts.mapInArrow(scan, "set binary, shingles array<long>"), "shingle-sets")


def _leader_links(buckets: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between members of a bucket and its leader."""
    leaders = sets.select(F.col("set").alias("leader"), F.col("n").alias("of_leader"), F.col("bits").alias("leader_bits"))
    apart = sum((F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("leader_bits")[k])) for k in range(BANDS * ROWS // 64)), F.lit(0))
    sizes = F.least("n", "of_leader") * 100 >= F.greatest("n", "of_leader") * percent
    near = buckets.where("set <> leader").join(leaders, "leader").where(sizes & (apart <= most_apart(percent)))
    pairs = saved(near.select(F.col("set").alias("a"), F.col("leader").alias("b")).distinct(), "leader-pairs")
    whole = _whole(pairs.select(F.col("a").alias("set")).union(pairs.select("b")), docs, sets, words)
    a, b = (whole.select(F.col("set").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    alike = common * 100 >= (F.size("of_a") + F.size("of_b") - common) * percent
    return pairs.join(a, "a").join(b, "b").where(alike).select("a", "b")


def _possible(percent: int):
    """Of the rows of one comparison, those that may be linked with a row of another group."""

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.stack(rows["bits"].to_numpy()).view(np.uint64)
        most = most_apart(percent)
        n, root, stray = rows["n"].to_numpy(), pd.factorize(rows["root"])[0], np.flatnonzero(rows["root"] != rows["led"])
        wanted = np.zeros(len(rows), bool)
        for at in stray:
            near = np.bitwise_count(bits ^ bits[at]).sum(axis=1) <= most
            near &= (root != root[at]) & (np.minimum(n, n[at]) * 100 >= np.maximum(n, n[at]) * percent)
            wanted |= near
            wanted[at] |= near.any()
        return rows.loc[wanted, ["bucket", "i", "j", "set", "root", "led"]]

    return choose


def _common(shingles: np.ndarray, sizes: np.ndarray, some: np.ndarray) -> np.ndarray:
    """How many shingles each of ``some`` sets shares with every set."""
    _, codes, times = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[codes]
    row = np.repeat(np.arange(len(sizes)), sizes)
    row, column = row[column >= 0], column[column >= 0]
    common = np.zeros((len(some), len(sizes)), np.int64)
    for start in range(0, column.max(initial=-1) + 1, COLUMNS):
        here = (column >= start) & (column < start + COLUMNS)
        held = np.zeros((len(sizes), COLUMNS), np.float32)
        held[row[here], column[here] - start] = 1
        common += (held[some] @ held.T).astype(np.int64)
    return common


def _joining(percent: int):
    """Links between the groups that meet in one comparison: no more than it takes to join them."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["shingles"].map(len).to_numpy()
        stray = np.flatnonzero(rows["root"] != rows["led"])
        common = _common(rows["shingles"].to_numpy(), sizes, stray)
        alike = common * 100 >= (sizes + sizes[stray, None] - common) * percent
        group, links = pd.factorize(rows["root"])[0], []
        for at, near in zip(stray[alike.any(axis=1)], alike[alike.any(axis=1)]):
            others = np.flatnonzero(near & (group != group[at]))
            joined, first = np.unique(group[others], return_index=True)
            links += [(at, other) for other in others[first]]
            group[np.isin(group, joined)] = group[at]
        names = rows["set"].to_numpy()
        return pd.DataFrame({"a": [names[a] for a, _ in links], "b": [names[b] for _, b in links]})

    return compare


def _other_links(buckets: DataFrame, groups: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join the groups within buckets; each set not in its leader's group meets all others.

    A large bucket is dealt out in parts, and every two parts are compared in a task of their own.
    """
    ship_by_value()
    named, led = groups.withColumnRenamed("node", "set"), groups.select(F.col("node").alias("leader"), F.col("root").alias("led"))
    rooted = buckets.join(named, "set", "left").join(led, "leader", "left")
    rooted = saved(rooted.select("bucket", "met", "set", "n", "bits", F.coalesce("root", "set").alias("root"), F.coalesce("led", "leader").alias("led")), "grouped-buckets")
    parts = F.ceil(F.col("met") / PART)
    meets = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda k: F.struct(F.least(k, "part").alias("i"), F.greatest(k, "part").alias("j")))
    # With two sets in a bucket, the comparison with the leader was the only one.
    open_ = rooted.join(rooted.where("root <> led and met > 2").select("bucket").distinct(), "bucket", "left_semi")
    dealt = open_.withColumn("part", F.pmod(F.xxhash64("set"), parts)).withColumn("meets", F.explode(meets)).select("*", "meets.*").drop("meets", "part", "met")
    # Few bytes may mean much work here, so small partitions must not be merged.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = saved(dealt.repartition(tasks, "bucket", "i", "j").groupBy("bucket", "i", "j").applyInPandas(_possible(percent), "bucket long, i long, j long, set binary, root binary, led binary"), "open-comparisons")
    rows = chosen.join(_whole(chosen.select("set"), docs, sets, words), "set")
    return rows.repartition(tasks, "bucket", "i", "j").groupBy("bucket", "i", "j").applyInPandas(_joining(percent), "a binary, b binary")


def set_links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, root): the component of every set that is linked with another."""
    buckets = _buckets(sets)
    links = saved(_leader_links(buckets, docs, sets, words, percent), "leader-links")
    groups = saved(components(links), "leader-groups")
    return components(links.unionByName(_other_links(buckets, groups, docs, sets, words, percent)))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """Components of near-duplicates: (doc, text_key, n_shingles, component) for keyed documents.

    Two documents are linked if the shingles that both have make up ``percent`` of all that either
    has.  Equal sets are linked and compared only once.  ``component`` is the digest of one of the
    component's sets; a text that is null or without words has none, and no links.
    """
    prints = saved(sketches(docs, words), "sketches")
    sets = saved(
        prints.where("n > 0").groupBy("set").agg(
            F.min(F.struct("doc", "text_key")).alias("one"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits")
        ).select("set", "one.doc", "one.text_key", "n", "bands", "bits"),
        "distinct-sets",
    )
    groups = set_links(docs, sets, words, percent).withColumnRenamed("node", "set")
    return prints.join(groups, "set", "left").select("doc", "text_key", F.col("n").alias("n_shingles"), F.coalesce("root", "set").alias("component"))


def shingle_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest doc_id among its near-duplicates, and whether it is that one.

    Without a doc_id, a document is kept only where no near-duplicate has one.
    """
    groups = saved(near_duplicates(keyed(read(spark, base_dir, "documents"))), "near-duplicates")
    first = groups.where("component is not null").groupBy("component").agg(F.min("doc").alias("first"))
    component_id = F.when(F.col("component").isNull(), F.col("doc")).otherwise(F.col("first"))
    return groups.join(first, "component", "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", component_id.alias("component_id"), F.col("doc").eqNullSafe(component_id).alias("kept")
    )
