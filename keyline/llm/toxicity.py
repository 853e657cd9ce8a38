"""Toxicity scores from weak supervision.

Many simple voters look at each text: one per word stem of a lexicon and a few patterns.  A voter
fires or abstains.  A generative model of the voters takes a hidden toxic/clean state for each
document; how often two voters fire together, over the whole corpus, tells how accurate both are,
and pairs that agree more than this state explains count as correlated and share their weight.
The model's posteriors then label a sample on which a linear classifier is trained.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.quality import fold, labelled_sample
from keyline.llm.tables import read
from keyline.session import ship_by_value

#: Insults that serve as voters whether or not labelled documents suggest them.
LEXICON = ("idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "clown")
#: Patterns that serve as voters if labels show that they go with toxicity.
PATTERNS = {
    b"#shouting": re.compile(rb"[A-Z]{4,}[!?., ]+[A-Z]{4,}"),
    b"#exclaiming": re.compile(rb"!!"),
    b"#masked": re.compile(rb"[A-Za-z][*#@$]{2,}[A-Za-z]"),
}
#: Turns ASCII punctuation and digits into blanks.
TO_WORDS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
#: Bytes of a word that make its stem; endings and compounds then count with the word.
STEM = 4
VOTERS = 128
#: Hash buckets for what is no voter.
BUCKETS = 1024
#: Documents on which the classifier is trained, and labelled ones that propose voters; both are
#: drawn by a hash of their ids.
SAMPLE, LABELLED = 10_000, 15_000


def signs(text: str | None) -> set[bytes]:
    """What voters can see in a text: its words, their stems and the names of patterns that occur."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    found = set(text.lower().encode("utf-8", "surrogatepass").translate(TO_WORDS).split())
    found.update([w[:STEM] for w in found])
    found.update(name for name, pattern in PATTERNS.items() if pattern.search(raw))
    return found


def choose_voters(labelled: DataFrame, most: int = VOTERS, lift: float = 60.0, share: float = 0.03) -> dict[bytes, tuple[float, float]]:
    """Voters with how often they fire in toxic and in clean documents, as far as labels tell.

    These are the lexicon and the signs that are ``lift`` times as common in toxic documents.  A sign
    needs a ``share`` of the toxic documents: less may come from copies of one of them.
    ``labelled`` has (text, label); all of its rows are counted.
    """
    ship_by_value()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = Counter((label, sign) for text, label in zip(b["text"], b["label"].to_pylist(), strict=True) for sign in signs(text.as_py()))
            toxic = [n if label else 0 for (label, _), n in seen.items()]
            yield pa.RecordBatch.from_pydict(
                {"sign": pa.array([s for _, s in seen], pa.binary()), "toxic": pa.array(toxic, pa.int64()), "total": pa.array(list(seen.values()), pa.int64())}
            )

    rows = labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
    size = rows.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("*").alias("total")).first()
    counts = (
        rows.mapInArrow(count, "sign binary, toxic long, total long")
        .groupBy("sign")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .where(F.col("toxic") >= max(3, share * size.toxic))
        .select("sign", ((F.col("toxic") + 0.25) / (size.toxic + 1)).alias("toxic"), ((F.col("total") - F.col("toxic") + 0.25) / (size.total - size.toxic + 1)).alias("clean"))
        .where(F.col("toxic") >= F.col("clean") * lift)
        .orderBy((F.col("toxic") * F.log(F.col("toxic") / F.col("clean"))).desc(), "sign")
        .limit(most)
    )
    # Without labels an insult is taken to fire in a tenth of toxic and hardly any clean documents.
    found = {w.encode(): (0.1, 0.001) for w in LEXICON}
    found.update((bytes(r.sign), (r.toxic, r.clean)) for r in counts.collect())
    return dict(sorted(found.items()))


def agreement(docs: DataFrame, voters: dict[bytes, tuple[float, float]]) -> np.ndarray:
    """How many documents make voters i and j both fire; the corner holds the number of documents."""
    ship_by_value()
    place, n = {v: k for k, v in enumerate(voters)}, len(voters) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((n, n), np.int64)
        for b in batches:
            for text in b["text"]:
                fired = [place[s] for s in signs(text.as_py()) if s in place] + [n - 1]
                both[np.ix_(fired, fired)] += 1
        at = np.flatnonzero(both)
        yield pa.RecordBatch.from_pydict({"pair": at, "docs": both.ravel()[at]})

    out = np.zeros(n * n)
    for r in docs.select("text").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")).collect():
        out[r.pair] = r.docs
    return out.reshape(n, n)


@dataclass
class LabelModel:
    """Each voter's evidence, in log-odds, when it fires; ``prior`` are the odds before any vote."""

    prior: float
    evidence: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.prior + fired @ self.evidence, -30, 30)))


def fit_label_model(both: np.ndarray, labelled: np.ndarray, toxic_share: float) -> LabelModel:
    """Accuracies and correlations of the voters from their agreement counts.

    Given the hidden state, voters are independent, so the covariance of two voters is the product
    of their skills.  Skills are fitted to all pairs but those that stick out as correlated.  The
    annotators count as one more voter, known from ``labelled`` (firing rates if toxic, if clean):
    this ties together voters that never meet, as those of different languages.
    """
    share = float(np.clip(toxic_share, 0.01, 0.5))
    spread = np.sqrt(share * (1 - share))
    by_label = (labelled[:, 0] - labelled[:, 1]) * spread
    total = max(1.0, both[-1, -1])
    rate = both[:-1, -1] / total
    covariance = both[:-1, :-1] / total - np.outer(rate, rate)
    scale = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    use = (covariance > 0) & ~np.eye(len(rate), dtype=bool)
    skill, extra = by_label.copy(), np.zeros_like(covariance)
    for _ in range(4):
        for _ in range(50):
            fitted = ((use * covariance) @ skill + by_label * spread**2) / (use @ skill**2 + spread**2)
            skill = (skill + np.clip(fitted, 0, scale)) / 2
        extra = (covariance - np.outer(skill, skill)) / np.outer(scale, scale)
        np.fill_diagonal(extra, 0)
        use &= extra < 0.4
    shared = 1 + np.where(extra >= 0.4, extra, 0).sum(axis=1)
    if_toxic = np.clip(rate + skill * (1 - share) / spread, 1e-3, 0.999)
    if_clean = np.clip(rate - skill * share / spread, 1e-4, 0.999)
    return LabelModel(float(np.log(share / (1 - share))), np.maximum(0, np.log(if_toxic / if_clean)) / shared)


def fit_linear(rows: list[np.ndarray], y: np.ndarray, start: np.ndarray, steps: int = 150, rate: float = 0.05, decay: float = 1e-6) -> np.ndarray:
    """Logistic regression on soft labels over sets of features; the last weight is the bias."""
    weights, width, mean, spread = start.astype(float), len(start) - 1, 0.0, 0.0
    row, at = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int64)
    for step in range(1, steps + 1 if len(rows) else 0):
        margin = np.bincount(row, weights[at], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
        slope = np.append(np.bincount(at, error[row], width), error.sum()) + decay * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
    return weights


def observed(voters: dict[bytes, tuple[float, float]]) -> Callable[[str | None], np.ndarray]:
    """A function from a text to what fires on it: the voters, then the buckets of its other signs."""
    place, n = {v: k for k, v in enumerate(voters)}, len(voters)

    def of(text: str | None) -> np.ndarray:
        return np.unique([place[s] if s in place else n + zlib.crc32(s) % BUCKETS for s in signs(text)]).astype(np.int32)

    return of


def train(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> tuple[dict[bytes, tuple[float, float]], np.ndarray]:
    """Voters and the classifier's weights.

    ``labelled`` (text, label) proposes voters and tells how common toxicity is; ``docs``
    (doc_id, text) are the texts to learn from, of which at most ``sample`` train the classifier.
    """
    voters = choose_voters(labelled)
    share = labelled.agg(F.avg("label")).first()[0]
    model = fit_label_model(agreement(docs, voters), np.array(list(voters.values())), 0.1 if share is None else float(share))
    see = observed(voters)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": b["doc_id"], "fired": pa.array([see(t.as_py()).tobytes() for t in b["text"]], pa.binary())})

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id").mapInArrow(scan, "doc_id long, fired binary")
    got = sorted(tuple(r) for r in rows.collect())
    rows = [np.frombuffer(fired, np.int32) for _, fired in got]
    votes = np.zeros((len(rows), len(voters)), bool)
    for votes_of, fired in zip(votes, rows, strict=True):
        votes_of[fired[fired < len(voters)]] = True
    # Voters start from their evidence, so that a rare one needs few examples.
    start = np.concatenate((model.evidence, np.zeros(BUCKETS), [model.prior]))
    return voters, fit_linear(rows, model.posterior(votes), start)


def scored(docs: DataFrame, voters: dict[bytes, tuple[float, float]], weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row: the chance that its text is toxic."""
    ship_by_value()
    see = observed(voters)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            margin = np.fromiter((weights[see(t.as_py())].sum() + weights[-1] for t in b["text"]), float, len(b))
            yield pa.RecordBatch.from_pydict({"doc_id": b["doc_id"], "score": 1 / (1 + np.exp(-np.clip(margin, -30, 30)))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, score double")


def toxic_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score; ``held_out`` marks those whose labels were not learned from."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    known = labels.where(fold("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    labelled = labelled_sample(docs, known, LABELLED).select("text", "label")
    result = scored(docs, *train(docs.select("doc_id", "text"), labelled))
    return result.select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
