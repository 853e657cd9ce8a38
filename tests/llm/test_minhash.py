"""Near-duplicates by shingle sets against comparing all pairs.  All texts are made up for these tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from keyline.llm import minhash

DOCS = "doc_id long, text string, size int, component string, bucket long"


def plain_components(texts: dict[int, str | None], percent: int = 85) -> dict[int, tuple[int, int]]:
    """doc_id to (size of its shingle set, smallest doc_id that links lead to)."""

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, first = {d: shingles(t) for d, t in texts.items()}, {d: d for d in texts}
    ids = sorted(texts)
    linked = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return {d: (len(sets[d]), first[d]) for d in texts}


def result(spark, folder, rows):
    spark.createDataFrame([(d, t, 1, "x", 2) for d, t in rows], DOCS).write.parquet(os.path.join(folder, "documents.parquet"))
    return minhash.shingle_duplicates(spark, folder).collect()


@pytest.mark.parametrize("part", [minhash.PART, 3])
def test_groups_equal_all_pairs(spark, scratch, monkeypatch, part):
    monkeypatch.setattr(minhash, "PART", part)
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgé", k=draw.randint(2, 9))) for _ in range(400)]
    texts = {}

    def add(words):
        texts[len(texts) * 3 + 1] = " ".join(words)

    for length in (1, 4, 5, 12, 60, 200, 900):
        for _ in range(6):
            base = draw.choices(vocabulary, k=length)
            add(base)
            for edits in (0, 1, 2, 3, 5):
                changed = list(base)
                for _ in range(edits):
                    changed[draw.randrange(length)] = "new" + str(draw.random())
                add(changed)
    # Many copies of one text, each changed elsewhere: all are like the text, few like each other.
    base = draw.choices(vocabulary, k=150)
    for _ in range(60):
        changed = list(base)
        for _ in range(draw.randint(1, 5)):
            changed[draw.randrange(150)] = "new" + str(draw.random())
        add(changed)
    # A chain: each text is linked with the next, and the ends are not alike.
    chain = draw.choices(vocabulary, k=300)
    for step in range(12):
        add(chain[step * 12 : step * 12 + 150])
    texts |= {2: None, 5: "", 8: " \n\t ", 11: "one", 14: "ONE", 17: "É one", 20: "é one", 23: " ".join(vocabulary * 150), 26: " ".join(vocabulary * 151)}
    got = result(spark, scratch, list(texts.items()))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_and_missing_ids(spark, scratch):
    text = "one two three four five six"
    got = result(spark, scratch, [(4, text), (4, text), (None, text), (9, text), (None, None), (None, "alone here"), (4, "another text under an id in use")])
    rows = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got), key=repr)
    assert rows == sorted([(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False), (9, 2, 4, False), (None, 0, None, True), (None, 1, None, True), (4, 3, 4, True)], key=repr)


def test_empty_table(spark, scratch):
    assert result(spark, scratch, []) == []


@pytest.mark.parametrize("alike", [0.5, 0.85])
def test_coordinates_agree_as_often_as_sets_are_alike(alike):
    draw = np.random.default_rng(1)
    agreed = []
    for _ in range(60):
        points = np.unique(draw.integers(0, 1 << 63, 2000, dtype=np.uint64))
        common = int(len(points) * alike)
        rest = (len(points) - common) // 2
        a, b = np.sort(points[: common + rest]), np.sort(np.concatenate((points[:common], points[common + rest :])))
        agreed.append((minhash.signature(a) == minhash.signature(b)).mean())
    assert np.mean(agreed) == pytest.approx(alike, abs=0.02)
