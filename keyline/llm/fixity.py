"""Fixity audit of web archives (WARC) with Merkle trees.

Every record is hashed.  The hashes of the records that start within a range of file offsets are
hashed together, in order; sixteen neighbouring ranges make the next node, up to one root per
file.  Two replicas agree on a file if their roots do.  Otherwise only the branches that differ are
followed down, to the damaged records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.tables import saved

#: Offsets that one leaf of the tree covers, and children of a node.
RANGE_BYTES, FAN = 1 << 18, 16
#: Bytes of records in one archive file.
FILE_BYTES = 16 << 20


def warc_record(url: Column, html: Column, record_id: Column, date: str) -> Column:
    """A page as the bytes of a WARC 1.0 resource record; a null page has an empty body."""
    body = F.coalesce(html, F.lit("")).cast("binary")
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(url, F.lit("urn:unknown"))),
        F.concat(F.lit("WARC-Record-ID: <urn:hash:"), record_id, F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
        F.lit("\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def archive(pages: DataFrame, date: str = "2026-03-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) laid out as archive files: (file, offset, page_id, url, record).

    Files get pages by a hash of id and address and hold them in that order.
    """
    size = pages.agg(F.coalesce(F.sum(F.octet_length("html")), F.lit(0))).first()[0]
    place = F.xxhash64("page_id", "url")
    records = pages.select(
        F.pmod(place, F.lit(max(1, -(-size // file_bytes)))).alias("file"),
        place.alias("place"),
        "page_id",
        "url",
        warc_record(F.col("url"), F.col("html"), F.sha2(F.concat_ws("|", F.col("page_id").cast("string"), "url"), 256), date).alias("record"),
    )
    before = Window.partitionBy("file").orderBy("place", "page_id", "url", F.col("record")).rowsBetween(Window.unboundedPreceding, -1)
    return records.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "page_id", "url", "record")


def _nodes(records: DataFrame, levels: int) -> DataFrame:
    """(level, file, node, digest) of every node above the records."""
    rows = records.select("file", F.expr(f"offset div {RANGE_BYTES}").alias("node"), F.col("offset").alias("at"), "digest")
    tree = []
    for level in range(levels):
        joined = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: F.concat_ws(":", x["at"].cast("string"), x["digest"]))
        layer = rows.groupBy("file", "node").agg(F.sha2(F.array_join(joined, ","), 256).alias("digest"))
        tree.append(layer.select(F.lit(level).alias("level"), "file", "node", "digest"))
        rows = layer.select("file", F.expr(f"node div {FAN}").alias("node"), F.col("node").alias("at"), "digest")
    return reduce(DataFrame.unionByName, tree)


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    theirs = theirs.withColumnsRenamed({c: f"other_{c}" for c in theirs.columns if c not in keys})
    return ours.join(theirs, keys, "full").where(~F.col("digest").eqNullSafe(F.col("other_digest")))


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Where two replicas of an archive differ: (file, offset, length, other_length, damage).

    Both have (file, offset, record); offsets are unique within a file.  ``damage`` is "altered",
    "missing" (from ``theirs``) or "extra".  A null record hashes like an empty one.
    """
    record = F.coalesce("record", F.lit("").cast("binary"))
    sides = [
        saved(x.select(F.col("file").cast("long"), F.col("offset").cast("long"), F.octet_length(record).alias("length"), F.sha2(record, 256).alias("digest")), "record-hashes")
        for x in (ours, theirs)
    ]
    furthest = max(x.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for x in sides) // RANGE_BYTES
    levels = 1
    while furthest:
        furthest, levels = furthest // FAN, levels + 1
    a, b = (saved(_nodes(x, levels), "fixity-tree") for x in sides)
    branches = _differing(a.where(F.col("level") == levels - 1).drop("level"), b.where(F.col("level") == levels - 1).drop("level"), ["file", "node"])
    for level in range(levels - 2, -1, -1):
        parents = branches.select("file", F.col("node").alias("parent"))
        below = [
            x.where(F.col("level") == level).drop("level").withColumn("parent", F.expr(f"node div {FAN}")).join(parents, ["file", "parent"], "left_semi").drop("parent")
            for x in (a, b)
        ]
        branches = _differing(*below, ["file", "node"])
    branches = saved(branches.select("file", "node"), "damaged-ranges")
    inside = [x.withColumn("node", F.expr(f"offset div {RANGE_BYTES}")).join(branches, ["file", "node"], "left_semi").drop("node") for x in sides]
    damage = F.when(F.col("other_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("altered")
    return _differing(*inside, ["file", "offset"]).select("file", "offset", "length", "other_length", damage.alias("damage"))
