"""Exact duplicates: one document of each text stays.

Rows are grouped by a 128-bit hash of their text and, inside a hash, by the
text's bytes, so different texts that share a hash stay apart. Equal texts
are merged before the shuffle, so a text that fills a third of the table costs
one row a task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NO_ID = -(2**63)


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and all else unchanged; null is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row, which document of its text stays.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty. Returns doc_id, keep_id (the largest doc_id of the text),
    group_size, kept and text_sha256 for every row. Rows without doc_id are
    kept only if no row of their text has one. If several rows of a text share
    the doc_id that stays, one of them is kept. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("body"))
    texts = rows.groupBy(F.md5("body").alias("hash"), "body").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    texts = texts.select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    rows = rows.select("doc_id", F.md5("body").alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    rows = rows.withColumn("twin", F.row_number().over(Window.partitionBy("hash", "doc_id").orderBy("text_sha256")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("twin") == 1)
    return rows.join(texts, ["hash", "text_sha256"]).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that exact_duplicates keeps, with all their columns."""
    id_or_none = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id")
    kept = exact_duplicates(docs).where("kept").select(id_or_none, F.col("text_sha256").alias("sha"))
    rows = docs.select(id_or_none, F.sha2(normalised(F.col("text")), 256).alias("sha"), F.struct("*").alias("row"))
    return rows.join(kept, ["id", "sha"], "left_semi").dropDuplicates(["id", "sha"]).select("row.*")
