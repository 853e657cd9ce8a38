"""Helpers shared by the corpus operators: input columns, row keys, saved intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.session import checkpoint_root

#: A word of running text: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as (doc, text_key, text).

    A document is known by its id and a hash of its text, so rows without an id, and rows that
    repeat an id with another text, stay apart; exact repeats of a row share one key.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def same_doc(a: DataFrame, b: DataFrame) -> Column:
    """Join condition on the key of :func:`keyed`."""
    return a["text_key"].eqNullSafe(b["text_key"]) & a["doc"].eqNullSafe(b["doc"])


def packed(docs: DataFrame) -> DataFrame:
    """(row, row_doc, row_key): whole rows beside their key of :func:`keyed`.

    Nothing that is joined to them can clash with a column of ``docs``; ``select("row.*")`` unpacks them.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("row_doc"), F.xxhash64(text).alias("row_key"))


def of_row(rows: DataFrame, docs: DataFrame) -> Column:
    """Join condition between :func:`packed` rows and the (doc, text_key) of keyed documents."""
    return rows["row_doc"].eqNullSafe(docs["doc"]) & (rows["row_key"] == docs["text_key"])


def unused(name: str, columns: list[str]) -> str:
    """``name``, lengthened until no column is called so."""
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: what follows neither recomputes ``df`` nor depends on the executors
    that made it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
