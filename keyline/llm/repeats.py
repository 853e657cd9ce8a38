"""Removal of long passages that an earlier document already has, with a family of suffix arrays.

A passage counts from 50 bytes on.  Sorting every suffix of a corpus would take many times its
size, so suffixes are sampled by content: of every 50 bytes, the 16 with the smallest hash are the
anchor.  Equal passages have equal anchors, and the stretch of text that shares an anchor is one
entry.  Entries are dealt out by anchor.  In each shard documents arrive in batches by rising id:
a batch is sorted into an array, scanned against the arrays of earlier batches, and what is new
becomes an array of its own; arrays of like size are merged, so there are few of them.

An entry that is known as a whole is a repeat.  Two others may still share a part, as where a
copied passage begins or ends: then they also agree in the 16 bytes before or after the anchor.
For these the text itself is fetched and all their suffixes are sorted and compared.  Where very
many documents meet in one shard, as at the edges of a popular passage, their windows become rows,
and an aggregate finds the smallest id of each.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import keyed, read, saved
from keyline.session import ship_by_value

#: Bytes of a passage, and of its anchor.
LONG, ANCHOR = 50, 16
#: Text bytes whose entries make one shard.
SHARD_BYTES = 16 << 20
#: Fetched text bytes of a shard that one task compares; beyond them windows become rows, many times their size.
COMPARED_BYTES = 32 << 20
#: Fetched text bytes whose passages are sorted at once; sorting takes about 90 times their size.
SORTED_BYTES = 1 << 20
#: Batches of documents.
BATCHES = 12
#: Passage starts looked at in one piece; a position must fit 24 bits.
PIECE = 1 << 20
#: Entries that a task holds before it hands them on.
HELD_ENTRIES = 1 << 19
#: Documents cut and handed on at once.
CUT_ROWS = 1000
#: Stands for a missing id: such documents come last.
LAST = (1 << 63) - 1

BYTE_HASHES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
ODD = np.random.default_rng(6).integers(1, 1 << 62, 8, np.uint64) * np.uint64(2) + np.uint64(1)


def _join(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    """Hash of two neighbouring stretches from their hashes."""
    h = a * ODD[k] + b
    h ^= h >> np.uint64(31)
    return h


def entries(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, before, after, context, first, more) of a text of at least LONG bytes.

    An entry stands for the passages starting at ``first`` to ``first + more``, which share an
    anchor or repeat such ones at short distance; ``context`` is a hash of all their text, ``before`` and ``after`` are hashes of the anchor
    with its neighbouring bytes on one side (at the text's ends, where there are none, of the context).
    """
    h, width, by_width = BYTE_HASHES[raw], 1, {}
    while width < 32:
        h, width = _join(h[:-width], h[width:], width.bit_length()), width * 2
        by_width[width] = h
    whole = _join(h[: len(raw) - LONG + 1], h[LONG - 32 :], 6)
    anchors = by_width[ANCHOR]
    low = (anchors & ~np.uint64(0xFFFFFF)) | np.arange(len(anchors), dtype=np.uint64)
    reach, window = 1, LONG - ANCHOR + 1
    while reach * 2 <= window:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    if reach < window:
        low = np.minimum(low[: len(low) - (window - reach)], low[window - reach :])
    at = (low & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    last = np.append(first[1:] - 1, len(at) - 1)
    at = at[first]
    context = _join(_join(whole[first], whole[last], 7), ((last - first) * 64 + at - first).astype(np.uint64), 0)
    wide = by_width[2 * ANCHOR]
    before = np.where(at >= ANCHOR, wide[np.maximum(at - ANCHOR, 0)], context)
    after = np.where(at < len(wide), wide[np.minimum(at, len(wide) - 1)], context)
    # A run of blanks or a ruler repeats the same entry every few bytes: these overlap and make one.
    same = _join(_join(context, before, 1), after, 2)
    order = np.argsort(same, kind="stable")
    opens = np.flatnonzero(np.append(True, (np.diff(first[order]) > LONG) | (same[order][1:] != same[order][:-1])))
    closes = order[np.append(opens[1:], len(order)) - 1]
    opens = order[opens]
    return anchors[at][opens], before[opens], after[opens], context[opens], first[opens], last[closes] - first[opens]


def _deal(shards: int, cuts: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns documents into entries, packed into one row for each shard and batch of documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for b in batches:
            for doc, key, text in zip(b["doc"].to_pylist(), b["text_key"].to_pylist(), b["text"], strict=True):
                raw = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)
                batch = np.searchsorted(cuts, doc, "right")
                for at in range(0, len(raw) - LONG + 1, PIECE):
                    anchor, before, after, context, first, more = entries(raw[at : at + PIECE + LONG - 1])
                    held["group"].append((anchor % np.uint64(shards)).astype(np.int64) * (len(cuts) + 1) + batch)
                    new = {"before": before >> np.uint64(32), "after": after >> np.uint64(32), "context": context, "first": first + at, "more": more}
                    for name, values in new.items():
                        held[name].append(values.astype(KINDS[name]))
                    held["owner"].append((doc, key, len(first)))
                    size += len(first)
                    if size >= HELD_ENTRIES:
                        yield packed(held)
                        held, size = defaultdict(list), 0
        if size:
            yield packed(held)

    def packed(held: dict[str, list]) -> pa.RecordBatch:
        """Empties ``held`` column by column, so that its entries are not in memory twice."""
        group = np.concatenate(held.pop("group"))
        order = np.argsort(group, kind="stable")
        group = group[order]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        out = {"shard": group[starts] // (len(cuts) + 1), "batch": group[starts] % (len(cuts) + 1)}
        doc, key, count = (np.array(x, np.int64) for x in zip(*held.pop("owner"), strict=True))
        for name in KINDS:
            values = np.repeat(doc if name == "doc" else key, count) if name in ("doc", "key") else np.concatenate(held.pop(name))
            ends = np.append(starts, len(order)) * values.itemsize
            out[name] = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values[order])])
        return pa.RecordBatch.from_pydict(out)

    return scan


KINDS = {"before": np.uint32, "after": np.uint32, "context": np.uint64, "first": np.uint32, "more": np.uint32, "doc": np.int64, "key": np.int64}
FOUND = "shard long, doc long, text_key long, start long, end long, partly boolean"


def scan_shard(shard: pa.Table) -> pa.Table:
    """Entries of one shard that repeat an earlier document's, and those that may do so in part."""
    batches = defaultdict(list)
    for row, batch in enumerate(shard["batch"].to_pylist()):
        batches[batch].append(row)
    levels: list[dict[str, np.ndarray]] = []
    found = []
    for _, rows in sorted(batches.items()):
        new = {n: np.concatenate([np.frombuffer(shard[n][r].as_buffer(), kind) for r in rows]) for n, kind in KINDS.items()}
        order = np.lexsort((new["doc"], new["context"]))
        new = {n: x[order] for n, x in new.items()}
        heads = np.flatnonzero(np.append(True, new["context"][1:] != new["context"][:-1]))
        repeat = new["doc"] > np.repeat(new["doc"][heads], np.diff(heads, append=len(order)))
        for level in levels:
            at = np.minimum(np.searchsorted(level["context"], new["context"]), len(level["context"]) - 1)
            repeat |= level["context"][at] == new["context"]
        found.append({n: x[repeat] for n, x in new.items()})
        if not repeat.all():
            levels.append({n: x[~repeat] for n, x in new.items()})
        while len(levels) > 1 and len(levels[-2]["doc"]) <= 2 * len(levels[-1]["doc"]):
            levels.append(_merged(levels.pop(), levels.pop(), "context"))
    while len(levels) > 1:
        levels.append(_merged(levels.pop(), levels.pop(), "context"))
    number = shard["shard"][0].as_py()
    whole = {n: np.concatenate([f[n] for f in found]) for n in KINDS}
    return pa.concat_tables([_spans(whole, number, False), *[_spans(_sharing(x), number, True) for x in levels]])


def _merged(a: dict[str, np.ndarray], b: dict[str, np.ndarray], by: str) -> dict[str, np.ndarray]:
    both = {n: np.concatenate((a[n], b[n])) for n in a}
    order = np.argsort(both[by], kind="stable")
    return {n: x[order] for n, x in both.items()}


def _sharing(new: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Entries that agree with another document's on one side of the anchor."""
    keep = np.zeros(len(new["doc"]), bool)
    for side in ("before", "after"):
        order = np.argsort(new[side], kind="stable")
        value, doc = new[side][order], new["doc"][order]
        heads = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        mixed = np.minimum.reduceat(doc, heads) != np.maximum.reduceat(doc, heads)
        keep[order] |= np.repeat(mixed, np.diff(heads, append=len(order)))
    return {n: x[keep] for n, x in new.items()}


def _spans(rows: dict[str, np.ndarray], shard: int, partly: bool) -> pa.Table:
    start = rows["first"].astype(np.int64)
    n = len(start)
    return pa.table(
        {"shard": np.full(n, shard), "doc": rows["doc"], "text_key": rows["key"], "start": start, "end": start + rows["more"] + LONG, "partly": np.full(n, partly)}
    )


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each entry in ``places``."""
    for b in batches:
        out = defaultdict(list)
        for doc, key, text, places in zip(b["doc"].to_pylist(), b["text_key"].to_pylist(), b["text"], b["places"].to_pylist(), strict=True):
            raw = text.as_buffer().to_pybytes()
            for p in places:
                for name, value in (("shard", p["shard"]), ("doc", doc), ("text_key", key), ("start", p["start"]), ("part", raw[p["start"] : p["end"]])):
                    out[name].append(value)
        yield pa.RecordBatch.from_pydict({n: pa.array(out[n], pa.binary() if n == "part" else pa.int64()) for n in ("shard", "doc", "text_key", "start", "part")})


def _repeats(raw: np.ndarray, at: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Those of the passages starting at ``at`` that a smaller id in ``doc`` has as well."""
    eights = np.lib.stride_tricks.sliding_window_view(raw, 8)
    # Big-endian numbers sort as the bytes do; the last one overlaps.
    parts = [eights[at + k].view(">u8").ravel().astype(np.uint64) for k in (*range(0, LONG - 8, 8), LONG - 8)]
    order = np.lexsort((doc, *reversed(parts)))
    differs = np.zeros(max(0, len(order) - 1), bool)
    for part in parts:
        differs |= part[order][1:] != part[order][:-1]
    heads = np.flatnonzero(np.append(True, differs))
    owner = np.repeat(doc[order][heads], np.diff(heads, append=len(order)))
    return at[order[doc[order] > owner]]


def scan_text(shard: pa.Table) -> pa.Table:
    """Sort all passages of the fetched texts; each belongs to the smallest id that has it.

    Equal passages meet in one round, as a few of their bytes decide on it.
    """
    sizes = np.array([len(x.as_buffer()) for x in shard["part"]])
    raw = np.frombuffer(b"".join(x.as_py() for x in shard["part"]), np.uint8)
    offsets = np.cumsum(sizes) - sizes
    doc = shard["doc"].to_numpy()
    starts = np.ones(len(raw), bool)
    for back in range(1, LONG):
        starts[offsets + sizes - back] = False
    rounds, mixed = -(-len(raw) // SORTED_BYTES), np.zeros(len(raw), np.uint8)
    for k, at in enumerate(range(0, LONG, 7)):
        mixed[: len(raw) - at] += (BYTE_HASHES >> np.uint64(7 * k)).astype(np.uint8)[raw[at:]]
    found = []
    for n in range(rounds):
        at = np.flatnonzero(starts & (mixed % rounds == n))
        if len(at):
            found.append(_repeats(raw, at, doc[np.searchsorted(offsets, at, "right") - 1]))
    repeat = np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
    row = np.searchsorted(offsets, repeat, "right") - 1
    # Neighbouring passages of one text make one span.
    begins = np.append(True, (np.diff(repeat) != 1) | (np.diff(row) != 0))[: len(repeat)]
    ends = np.append(begins[1:], True)[: len(repeat)]
    of, start = row[begins], shard["start"].to_numpy() - offsets
    return pa.table({"doc": doc[of], "text_key": shard["text_key"].to_numpy()[of], "start": start[of] + repeat[begins], "end": start[of] + repeat[ends] + LONG})


def _windows(parts: DataFrame) -> DataFrame:
    """What :func:`scan_text` finds, for texts too many for one task: one row for each passage."""
    rows = parts.select("doc", "text_key", "start", "part", F.explode(F.expr(f"sequence(0, octet_length(part) - {LONG})")).alias("at"))
    rows = rows.select("doc", "text_key", (F.col("start") + F.col("at")).alias("start"), F.expr(f"substring(part, at + 1, {LONG})").alias("passage"))
    owners = rows.groupBy("passage").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where("owner < last")
    return rows.join(owners, "passage").where("doc > owner").select("doc", "text_key", "start", (F.col("start") + LONG).alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, text_key, start, end): bytes that a document with a smaller id already has.

    ``docs`` is keyed, with LAST for a missing id.  Spans may overlap.
    """
    ship_by_value()
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    cuts = sorted({int(x) for x in docs.approxQuantile("doc", [k / BATCHES for k in range(1, BATCHES)], 0.01)})
    dealt = docs.mapInArrow(
        _deal(-(-size // SHARD_BYTES) or 1, cuts),
        "shard long, batch long, before binary, after binary, context binary, first binary, more binary, doc binary, key binary",
    )
    found = saved(dealt.groupBy("shard").applyInArrow(scan_shard, FOUND), "repeat-entries")
    partly = found.where("partly")
    size = F.sum(F.col("end") - F.col("start"))
    large = saved(partly.groupBy("shard").agg(size.alias("size")).where(F.col("size") > COMPARED_BYTES).select("shard"), "large-shards")

    def parts(entries: DataFrame) -> DataFrame:
        places = entries.groupBy("doc", "text_key").agg(F.collect_list(F.struct("shard", "start", "end")).alias("places"))
        return docs.join(places, ["doc", "text_key"]).select("doc", "text_key", "text", "places").mapInArrow(
            _fetch, "shard long, doc long, text_key long, start long, part binary"
        )

    spans = found.where("not partly").select("doc", "text_key", "start", "end")
    small = parts(partly.join(large, "shard", "left_anti")).groupBy("shard")
    spans = spans.unionByName(small.applyInArrow(scan_text, "doc long, text_key long, start long, end long"))
    return spans if large.isEmpty() else spans.unionByName(_windows(parts(partly.join(large, "shard", "left_semi"))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans."""
    for b in (b.slice(at, CUT_ROWS) for b in batches for at in range(0, b.num_rows, CUT_ROWS)):
        kept, removed, runs = [], [], []
        for text, spans in zip(b["text"], b["spans"].to_pylist(), strict=True):
            raw = text.as_buffer().to_pybytes()
            parts, at, gone, count = [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > at or not count:
                    parts.append(raw[at:start])
                    count += 1
                    at = start
                gone += max(0, end - at)
                at = max(at, end)
            kept.append(b"".join([*parts, raw[at:]]))
            removed.append(gone)
            runs.append(count)
        yield pa.RecordBatch.from_pydict(
            {"doc": b["doc"], "kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64())}
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc, kept, n_removed, n_spans) for keyed documents: the bytes left and what was cut.

    Every byte goes that lies in a 50-byte passage which a document with a smaller id has as well,
    judged on the texts as given.  Repeats within a document stay, as do those between rows of one
    id.  Documents without an id come after all others.  A null text is empty.
    """
    docs = docs.withColumn("doc", F.coalesce("doc", F.lit(LAST)))
    spans = saved(repeated_spans(docs), "repeats").groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = docs.join(spans, ["doc", "text_key"], "left").select("doc", "text", "spans").mapInArrow(_cut, "doc long, kept binary, n_removed long, n_spans long")
    return cut.withColumn("doc", F.expr(f"nullif(doc, {LAST})"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat earlier documents, and a digest of the rest."""
    return without_repeats(keyed(read(spark, base_dir, "documents"))).select(
        F.col("doc").alias("doc_id"),
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
