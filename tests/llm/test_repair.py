"""Conversation repair against trying every edit.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from keyline.llm import repair

TURNS = "conv_id long, turn long, role string, text string, pos int, edit string"
SOUND = re.compile("(s?(ua)+)?")


def plain(rows: list[tuple]) -> tuple:
    """The report's columns for one conversation's rows (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    best = {("", ""): (0, "", ())}
    insert = [("I", r, 2) for r in ("user", "assistant")]
    for at, ((_, role, text), fault) in enumerate(zip([*rows, (None, None, None)], [*faults, None])):
        # Put in up to two turns, then edit this one; only the lightest way to each string of roles is kept.
        for _ in range(2):
            for (initials, _), (cost, audit, said) in list(best.items()):
                for letter, new, price in insert:
                    offer(best, initials + new[0], (cost + price, audit + letter, (*said, f"{new}:")))
        if at == len(rows):
            break
        after = {}
        for (initials, _), (cost, audit, said) in best.items():
            more = fault == "truncated"
            offer(after, initials, (cost + 3, audit + "D", said))
            if fault not in ("blank", "duplicate"):
                if role:
                    offer(after, initials + role[:1], (cost + more, audit + "K", (*said, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    offer(after, initials + new[0], (cost + 2 + more, audit + "R", (*said, f"{new}:{text}")))
        best = after
    cost, audit, said = min(v for (initials, _), v in best.items() if SOUND.fullmatch(initials))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    roles = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest()


def offer(best: dict, initials: str, way: tuple) -> None:
    if re.fullmatch("s?(ua)*u?", initials) and (initials, "") in best:
        best[initials, ""] = min(best[initials, ""], way)
    elif re.fullmatch("s?(ua)*u?", initials):
        best[initials, ""] = way


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(8)
    texts = ["Yes.", "No!", "And then", "", " \n", "Why?  ", "É.", "x" * 30000]
    roles = ["user", "assistant", "system", "tool", "", " "]
    out = {}
    for conv in range(150):
        rows = [(draw.choice([None, k, k, k + 1]), draw.choice(roles[: draw.choice([2, 3, 6])]), draw.choice(texts)) for k in range(draw.randint(1, 7))]
        out[conv] = rows
    return out


@pytest.mark.parametrize("block", [256, 2, 1])
def test_cheapest_repair(conversations, block):
    for rows in conversations.values():
        *_, cost, audit, _ = plain(in_order(rows))
        faults, seen = [], set()
        for _, role, text in in_order(rows):
            solid = text.strip(repair.SPACES)
            faults.append("blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated")
            seen.add((role, text))
        turns = [(r[:1], f) for (_, r, _), f in zip(in_order(rows), faults)]
        found = repair.plan(turns[at : at + block] for at in range(0, len(turns), block))
        assert ("".join(e for _, steps in found for e, _, _ in steps), found[-1][0]) == (audit, cost)


def test_report(spark, conversations):
    rows = [(c, *row, 1, "x") for c, own in conversations.items() for row in own]
    rows += [(None, 1, "user", "Hello.", 1, "x"), (None, 2, None, None, 1, "x")]
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    want = {c: plain(in_order(own)) for c, own in conversations.items()} | {None: plain([(1, "user", "Hello."), (2, " ", " ")])}
    assert got == want


def test_long_conversation(spark):
    # A conversation over many blocks, with every ninth turn lost and a system turn in the middle.
    rows = [(7, k, ("user", "assistant")[k % 2], f"Turn {k}.", 1, "x") for k in range(3000) if k % 9]
    rows.append((7, 1500, "system", "A late rule.", 1, "x"))
    (got,) = repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()
    faults = [(r[2][0], None) for r in sorted(rows)]
    (cost, steps), = repair.plan([faults])
    assert (got.cost, got.audit) == (cost, "".join(e for e, _, _ in steps))
    final = repair.repaired(spark.createDataFrame(rows, TURNS)).where("edit <> 'D'").orderBy("place").collect()
    assert SOUND.fullmatch("".join(r.role[0] for r in final))


def test_no_turns(spark):
    assert repair.repair_report(spark.createDataFrame([], TURNS)).collect() == []
