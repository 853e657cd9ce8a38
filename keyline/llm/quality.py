"""Quality classifier: a factorisation machine over hashed words and the shape of the text.

The machine gives every feature a weight and a short vector; each pair of features interacts by
the product of their vectors.  Summing over all pairs takes linear time, since
``sum_{i<j} <v_i,v_j> x_i x_j = 1/2 * sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)``.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from keyline.llm.tables import read, saved, unused
from keyline.session import ship_by_value

#: Hash buckets for words.
BUCKETS = 512
#: Labelled documents that the model is fitted on, drawn by a hash of their ids.
SAMPLE = 10_000

UPPER, DIGITS, LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"abcdefghijklmnopqrstuvwxyz"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
STATISTICS = 16


def statistics(raw: bytes, words: list[bytes], counts: Counter) -> list[float]:
    """Shape of a text as numbers of order one."""
    size, n = max(1, len(raw)), max(1, len(words))
    def without(drop: bytes) -> float:
        return (len(raw) - len(raw.translate(None, drop))) / size

    lines = [x for x in raw.split(b"\n") if x.strip()]
    sentence_marks = raw.count(b".") + raw.count(b",") + raw.count(b"?")
    marks = without(MARKS)
    return [
        np.log1p(len(words)) / 5,
        np.log1p(len(raw)) / 7,
        size / n / 10,
        without(UPPER) * 3,
        without(DIGITS) * 5,
        without(LETTERS),
        marks * 3,
        (marks - sentence_marks / size) * 5,
        min(3.0, raw.count(b"!") / n * 2),
        min(3.0, raw.count(b"|") / n * 2),
        len(counts) / n,
        max(counts.values(), default=0) / n * 5,
        1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(len(raw) / max(1, len(lines))) / 5,
        min(3.0, max(map(len, words), default=0) / 20),
        min(3.0, sentence_marks / n * 5),
    ]


def features(text: str | None) -> np.ndarray:
    """Statistics, then one value per word bucket; the bucket part has length one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    counts = Counter(words)
    x = np.zeros(STATISTICS + BUCKETS, np.float32)
    if counts:
        at = np.fromiter((zlib.crc32(w.lower()) % BUCKETS for w in counts), np.int64, len(counts))
        bag = np.sqrt(np.bincount(at, np.fromiter(counts.values(), float, len(counts)), BUCKETS))
        x[STATISTICS:] = bag / np.linalg.norm(bag)
    x[:STATISTICS] = statistics(raw, words, counts)
    return x


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        crossed = (x @ self.factors) ** 2 - (x**2) @ self.factors**2
        return self.bias + x @ self.weights + crossed.sum(axis=1) / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, rounds: int = 30, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by Adam on the logistic loss, in mini-batches; the same rows give the same model."""
    draw = np.random.default_rng(11)
    share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(x.shape[1]), draw.normal(0, 0.01, (x.shape[1], rank)))
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (model.weights, model.factors, np.zeros(1))]
    step = 0
    for _ in range(rounds if len(y) else 0):
        for rows in np.array_split(draw.permutation(len(y)), max(1, len(y) // 256)):
            step += 1
            part = x[rows].astype(float)
            error = (model.score(part) - y[rows]) / len(rows)
            summed = part @ model.factors
            slopes = (
                part.T @ error + decay * model.weights,
                part.T @ (error[:, None] * summed) - model.factors * ((part**2).T @ error)[:, None] + decay * model.factors,
                np.array([error.sum()]),
            )
            moves = []
            for (mean, spread), slope in zip(state, slopes, strict=True):
                mean += 0.1 * (slope - mean)
                spread += 0.001 * (slope**2 - spread)
                moves.append(rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8))
            model.weights -= moves[0]
            model.factors -= moves[1]
            model.bias -= float(moves[2][0])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """(doc_id, text, label) of at most ``sample`` labelled documents, chosen by a hash of the id.

    The sample is drawn from the labels alone, so that only its own texts are fetched.
    """
    known = labels.where("label is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).distinct()
    chosen = saved(known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample), "labelled-sample")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id")


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most ``sample`` of the documents (doc_id, text) that have a label (doc_id, label).

    Rows without a label are left out.  Without any labelled row the model answers one half.
    """
    ship_by_value()
    rows = labelled_sample(docs, labels, sample)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict(
                {"doc_id": b["doc_id"], "label": b["label"], "x": pa.array([features(t.as_py()).astype(np.float16).tobytes() for t in b["text"]], pa.binary())}
            )

    got = sorted(tuple(r) for r in rows.mapInArrow(scan, "doc_id long, label int, x binary").collect())
    x = np.array([np.frombuffer(r[2], np.float16) for r in got], np.float32).reshape(-1, STATISTICS + BUCKETS)
    return fit(x, np.array([r[1] for r in got], float))


def scored(docs: DataFrame, model: FactorisationMachine, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` without its ``text`` column, with ``score``: the chance that a document is good.

    A null text scores like an empty one.
    """
    ship_by_value()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            chance = np.concatenate([model.score(np.array([features(t.as_py()) for t in b[text].slice(at, 512)])) for at in range(0, len(b), 512)] or [[]])
            keep = [c for c in b.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*[b[c] for c in keep], pa.array(chance, pa.float64())], [*keep, score])

    columns = [f for f in docs.schema if f.name != text]
    return docs.mapInArrow(scan, StructType([*columns, StructField(score, DoubleType())]))


def fold(id_col: str, folds: int) -> Column:
    """Which fold an id belongs to, from the CRC-32 of its digits."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def trained_on(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """The model learned from every fold of the labelled documents but number 0 of 5."""
    known = labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return train(docs, known)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns as they were."""
    model = trained_on(docs, labels)
    text, chance = unused("judged_text", docs.columns), unused("chance", docs.columns)
    judged = scored(docs.withColumn(text, F.col("text")), model, text, chance)
    return judged.where(F.col(chance) >= threshold).select(*docs.columns)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score; ``held_out`` marks those whose labels were not learned from."""
    docs = read(spark, base_dir, "documents")
    result = scored(docs.select("doc_id", "text"), trained_on(docs, read(spark, base_dir, "labels")))
    return result.select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
