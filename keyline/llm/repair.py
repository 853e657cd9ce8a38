"""Repair of conversations at least cost, by Knuth's lightest-derivation agenda.

A sound conversation starts with at most one system turn and then alternates between user and
assistant, who has the last word.  Turns can be kept, given to the other speaker or deleted, and empty
turns can be put in.  A repair is a derivation: the item "the first i turns are repaired and x spoke
last" and an edit of the next turn give the item for i + 1 turns.  Every item weighs what its edits
cost and, among equal costs, is ranked by the edits' letters.  No item weighs less than one it comes from,
so the agenda pops each item first with its lightest derivation, and stops at the goal.

Turns are numbered over the whole table, so a long conversation is cut into blocks.  Only a letter or
two of each turn pass through the agenda, block after block; the texts are joined to the edits afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.tables import saved
from keyline.operators.ordering import positions
from keyline.session import ship_by_value

#: Turn numbers in a block.
BLOCK = 256
#: What edits cost; a turn that breaks off costs TRUNCATED more unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SPACES = " \t\n\x0b\f\r"
#: Who may speak after whom, by initials; "" is the start.  The last to speak is one of LAST.
NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
LAST = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


def edits(initial: str, fault: str | None) -> list[tuple[int, str, str]]:
    """(cost, letter, initial of who speaks then) of everything that can be done with a turn."""
    if fault in ("blank", "duplicate"):
        return [(DELETE, "D", "")]
    more = TRUNCATED if fault == "truncated" else 0
    kept = [(more, "K", initial)] if initial else []
    return [*kept, (REROLE + more, "R", "u"), (REROLE + more, "R", "a"), (DELETE, "D", "")]


def lightest(turns: list[tuple[str, str | None]], begun: dict[str, tuple[int, int]], ends: bool) -> dict[str, tuple[int, str, str]]:
    """The lightest repairs of a block of ``turns`` (initial, fault).

    ``begun`` has (cost, rank) of the repairs so far by who spoke last.  The result has (cost, who spoke
    last before the block, letters) by who speaks last; where the conversation ``ends``, only for the
    lightest sound one.  Empty turns go in front of a turn, and at the end only where it ends.
    """
    # Weights are (cost, rank of what came before, letters); an edit has no letters until it is applied.
    agenda = [((cost, rank, ""), ("said", 0, last), last) for last, (cost, rank) in begun.items()]
    agenda += [((INSERT, -1, ""), ("insert", 0, who), "") for who in ROLES]
    agenda += [((cost, -1, ""), ("edit", at, letter + who), "") for at, turn in enumerate(turns) for cost, letter, who in edits(*turn)]
    agenda.sort()
    final: dict[tuple, tuple] = {}
    said: dict[int, list[str]] = {}
    known: dict[int, list[tuple]] = {}
    found = {}

    def derive(at: int, last: str, edit: tuple) -> None:
        """The item that a finished one and a finished edit give."""
        (cost, rank, letters), before = final["said", at, last]
        kind, _, what = edit
        letter, who = ("I", what) if kind == "insert" else (what[0], what[1:])
        if who and (last, who) not in NEXT:
            return
        goal = ("said", at + (kind == "edit"), who or last)
        if goal not in final:
            heappush(agenda, ((cost + final[edit][0][0], rank, letters + letter), goal, before))

    while agenda:
        weight, item, before = heappop(agenda)
        if item in final:
            continue
        final[item] = weight, before
        kind, at, what = item
        if kind == "said":
            if at == len(turns) and (not ends or what in LAST):
                found[what] = weight[0], before, weight[2]
                if ends:
                    break
            said.setdefault(at, []).append(what)
            inserts = known.get(-1, []) if at < len(turns) or ends else []
            for edit in [*known.get(at, []), *inserts]:
                derive(at, what, edit)
        elif kind == "edit":
            known.setdefault(at, []).append(item)
            for last in said.get(at, []):
                derive(at, last, item)
        else:
            known.setdefault(-1, []).append(item)
            for place, speakers in said.items():
                if place < len(turns) or ends:
                    for last in speakers:
                        derive(place, last, item)
    return found


def _speakers(letters: str, last: str, initials: list[str]) -> list[tuple[str, str | None, int | None]]:
    """(letter, new role, number of the turn) for each edit; only one role fits where a role is given."""
    out, at = [], 0
    for letter in letters:
        role = None
        if letter in "IR":
            last = "a" if last == "u" else "u"
            role = ROLES[last]
        elif letter == "K":
            last = initials[at]
        out.append((letter, role, None if letter == "I" else at))
        at += letter != "I"
    return out


def plan(blocks: list[list[tuple[str, str | None]]] | Iterator) -> list[tuple[int, list[tuple[str, str | None, int | None]]]]:
    """(cost so far, edits) for every block of one conversation."""
    # For each last speaker: cost, rank, and the way there as (way before, block, letters, last speaker before).
    ways: dict[str, tuple] = {"": (0, 0, None)}
    initials, blocks = [], iter(blocks)
    block = next(blocks, None)
    while block is not None:
        after = next(blocks, None)
        found = lightest(block, {last: way[:2] for last, way in ways.items()}, after is None)
        ranked = sorted(found, key=lambda last: (ways[found[last][1]][1], found[last][2]))
        ways = {
            last: (found[last][0], rank, (ways[found[last][1]][2], found[last][0], found[last][2], found[last][1]))
            for rank, last in enumerate(ranked)
        }
        initials.append([turn[0] for turn in block])
        block = after
    (_, _, way), = ways.values()
    out = []
    while way:
        way, cost, letters, last = way
        out.append((cost, _speakers(letters, last, initials[len(initials) - len(out) - 1])))
    return out[::-1]


def _fault(seen: Column) -> Column:
    """A turn's first fault; ``seen`` says whether the same was said before."""
    text = F.rtrim("text", F.lit(SPACES))
    return F.when(text == "", "blank").when(seen, "duplicate").when(~F.right(text, F.lit(1)).isin(*".!?"), "truncated")


def _numbered(turns: DataFrame) -> DataFrame:
    """``turns`` with ``pos`` in order of conversation and turn; equal turn numbers are ordered by role and text."""
    clean = turns.select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    return saved(positions(clean, [F.col(c) for c in clean.columns]), "numbered-turns")


def _faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, pos, initial, fault) of numbered turns."""
    same = ["conv_id", "role", "said"]
    light = turns.withColumn("said", F.md5("text"))
    repeated = light.groupBy(*same).agg(F.min("pos").alias("first"), F.count("*").alias("times")).where("times > 1")
    repeated = repeated.select("first", *[F.col(c).alias(f"{c}_") for c in same])
    match = F.col("conv_id").eqNullSafe(F.col("conv_id_")) & (F.col("role") == F.col("role_")) & (F.col("said") == F.col("said_"))
    seen = F.coalesce(F.col("pos") > F.col("first"), F.lit(False))
    return light.join(repeated, match, "left").select("conv_id", "turn", "pos", F.substring("role", 1, 1).alias("initial"), _fault(seen).alias("fault"))


def _plans(faults: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, pos): the edits of every conversation, in order of ``place``."""
    ship_by_value()
    blocks = faults.groupBy("conv_id", F.expr(f"pos div {BLOCK}").alias("block")).agg(F.array_sort(F.collect_list(F.struct("pos", "initial", "fault"))).alias("turns"))
    step = pa.struct([("edit", pa.string()), ("role", pa.string()), ("pos", pa.int64())])
    out = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("steps", pa.list_(step))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            starts, numbers = [], []

            def symbols():
                for row in own:
                    starts.append(row["block"])
                    numbers.append(row["turns"][0]["pos"])
                    yield [(t["initial"], t["fault"]) for t in row["turns"]]

            for (_, steps), block, first in zip(plan(symbols()), starts, numbers, strict=True):
                listed = [{"edit": e, "role": r, "pos": None if at is None else first + at} for e, r, at in steps]
                yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "block": block, "steps": listed}], schema=out)

    found = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        scan, "conv_id long, block long, steps array<struct<edit:string,role:string,pos:long>>"
    )
    steps = found.select("conv_id", "block", F.posexplode("steps").alias("k", "step"))
    # A block has at most three steps a turn: its own and two empty turns before it.
    return steps.select("conv_id", (F.col("block") * (4 * BLOCK) + F.col("k")).alias("place"), "step.*")


def _repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    texts = turns.select(F.col("pos").alias("at"), F.col("role").alias("old"), "text")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return plans.join(texts, F.col("pos") == F.col("at"), "left").select("conv_id", "place", "edit", F.coalesce("role", "old").alias("role"), text.alias("text"))


def repaired(turns: DataFrame) -> DataFrame:
    """The conversations in ``turns`` (conv_id, turn, role, text) after their cheapest repair.

    One row per edit: (conv_id, place, edit, role, text) in order of ``place``.  ``edit`` is K for a turn
    kept, R for one given to another role, I for an empty one put in, and D for one deleted, shown as it was.
    Blank and repeated turns are always deleted, and a turn whose role is empty can't stay as it is.  A null
    role or text counts as one space, and rows without a conv_id are one conversation.
    """
    numbered = _numbered(turns)
    return _repaired(numbered, _plans(_faults(numbered)))


def _summed(edited: DataFrame) -> DataFrame:
    """(conv_id, audit, repaired_sha256), read turn by turn, so that no conversation is held in memory."""
    ship_by_value()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text"))))
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            letters, digest, gap = [], hashlib.sha256(), b""
            for _, edit, role, text in own:
                letters.append(edit)
                if edit != "D":
                    digest.update(gap + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                    gap = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array(["".join(letters)]), pa.array([digest.hexdigest()])], ["conv_id", "audit", "repaired_sha256"])

    return edited.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(scan, "conv_id long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation in ``turns``, and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their first
    fault, and ``illegal`` neighbours that may not follow each other.  ``audit`` has the letter of every edit.
    """
    numbered = _numbered(turns)
    faults = saved(_faults(numbered), "turn-faults")
    edited = saved(_repaired(numbered, _plans(faults)), "repaired-turns")
    before = faults.select(F.col("conv_id").alias("of"), (F.col("pos") + 1).alias("next"), F.col("initial").alias("former"))
    follows = (F.col("pos") == F.col("next")) & F.col("conv_id").eqNullSafe(F.col("of"))
    legal = F.concat("former", "initial").isin("su", "ua", "au")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.join(before, follows, "left").groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(F.coalesce(~legal, F.lit(False))).alias("illegal"),
    )
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", REROLE).when(F.col("edit") == "I", INSERT).otherwise(0)
    unfinished = (F.col("edit").isin("K", "R") & ~F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1)).isin(*".!?")).cast("int") * TRUNCATED
    costs = edited.groupBy("conv_id").agg(F.sum(price + unfinished).cast("long").alias("cost"))
    for part in (costs, _summed(edited)):
        part = part.withColumnRenamed("conv_id", "own")
        counts = counts.join(part, F.col("conv_id").eqNullSafe(F.col("own"))).drop("own")
    return counts
