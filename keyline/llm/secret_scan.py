"""Secret scanning through a trigram index.

Each rule's pattern is turned into a Boolean query: trigrams that every match must contain.  The
index lists the documents of each trigram; intersecting its lists leaves few candidates, and only
those meet the pattern itself.  A rule without mandatory trigrams is matched against every text.
"""

from __future__ import annotations

import re._constants as op
import re._parser as regex
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import keyed, of_row, packed, read, same_doc, saved


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
)

SPANS = "array<struct<start:int,rule:int,end:int>>"


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams; a match contains all trigrams of at least one set."""
    return sorted({frozenset(run[i : i + 3].lower() for run in runs for i in range(len(run) - 2)) for runs in _runs(regex.parse(pattern))}, key=sorted)


def _runs(parsed) -> list[tuple[str, ...]]:
    """The literal runs of each way through a pattern; "" separates what need not be adjacent."""
    ways = [("",)]
    for kind, value in parsed:
        if kind is op.LITERAL:
            step = [(chr(value),)]
        elif kind is op.SUBPATTERN:
            step = _runs(value[3])
        elif kind is op.BRANCH:
            step = [run for branch in value[1] for run in _runs(branch)]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            step = [("", *run, "") for run in _runs(value[2])]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
            step = [("",), *_runs(value[2])]
        else:
            step = [("", "")]
        ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a in ways for b in step]
    return ways


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc, text_key, rules): the rules whose trigram query a document satisfies."""
    spark = docs.sparkSession
    clauses = [(n, c, len(grams), gram) for n, r in enumerate(rules) for c, grams in enumerate(trigram_query(r.pattern)) for gram in grams]
    grams = sorted({x[3] for x in clauses})
    # The one-element array has each text lower-cased once and not once per trigram.
    listed = F.array(*[F.lit(g) for g in grams]).cast("array<string>")
    present = F.transform(F.array(F.lower("text")), lambda text: F.filter(listed, lambda gram: F.contains(text, gram)))[0]
    postings = docs.select("doc", "text_key", F.explode(present).alias("gram"))
    query = spark.createDataFrame(clauses, "rule int, clause int, needed int, gram string")
    return (
        postings.distinct()
        .join(query, "gram")
        .groupBy("doc", "text_key", "rule", "clause")
        .agg(F.count("*").alias("held"), F.max("needed").alias("needed"))
        .where("held = needed")
        .groupBy("doc", "text_key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _spans(rule: Rule, number: int) -> Column:
    """All spans of a rule in ``text``, found from the lengths of its matches and what lies between."""
    between, match = F.split("text", rule.pattern), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else match

    def step(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + F.length(x["between"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        return F.struct(
            end.alias("at"), F.when(F.length(x["value"]) >= rule.least, F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans")
        )

    zipped = F.arrays_zip(between.alias("between"), match.alias("match"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(zipped, start, step, lambda x: x["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (keyed) with ``spans``: (start, rule, end) in code points, by start, then rule.

    Spans of different rules may overlap; those of one rule don't.  A null text is empty.
    """
    found = saved(candidates(docs, rules), "secret-candidates")
    joined = docs.join(found, same_doc(docs, found), "left").select(docs["doc"], docs["text_key"], "text", "rules")
    none = F.array().cast(SPANS)
    spans = [
        F.when(F.array_contains("rules", n), _spans(r, n)).otherwise(none) if all(trigram_query(r.pattern)) else F.when(F.regexp_like("text", F.lit(r.pattern)), _spans(r, n)).otherwise(none)
        for n, r in enumerate(rules)
    ]
    return joined.select("doc", "text_key", "text", F.array_sort(F.concat(*spans)).alias("spans"))


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars`` brought up to date."""

    def step(so_far: Column, span: Column) -> Column:
        gap = F.array(F.substring("text", so_far["at"] + 1, span["start"] - so_far["at"]), F.lit(mark))
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"),
            F.when(span["start"] >= so_far["at"], F.concat(so_far["parts"], gap)).otherwise(so_far["parts"]).alias("parts"),
        )

    def end(so_far: Column) -> Column:
        return F.concat(F.array_join(so_far["parts"], ""), F.substring("text", so_far["at"] + 1, F.length("text")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = saved(
        find_secrets(keyed(docs), rules)
        .where(F.size("spans") > 0)
        .select("doc", "text_key", F.aggregate("spans", start, step, end).alias("clean"))
        .dropDuplicates(["doc", "text_key"]),
        "redacted",
    )
    rows = packed(docs)
    text = F.coalesce(clean["clean"], rows["row"]["text"])
    new = {"text": text.alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return rows.join(clean, of_row(rows, clean), "left").select(*[new.get(c, rows["row"][c].alias(c)) for c in docs.columns])


def _count(rule: int) -> Column:
    """How many of a document's spans one rule found."""
    return F.size(F.filter("spans", lambda span: span["rule"] == rule)).cast("long")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind its text holds, and where."""
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    shown = F.array_join(
        F.transform("spans", lambda x: F.concat_ws(":", kinds[x["rule"]], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    return (
        find_secrets(keyed(read(spark, base_dir, "documents")))
        .withColumn("shown", shown)
        .select(
            F.col("doc").alias("doc_id"),
            *[_count(n).alias(f"n_{r.kind}") for n, r in enumerate(RULES)],
            F.sha2("shown", 256).alias("base_sha256"),
            F.col("shown").alias("spans"),
        )
    )
