"""From raw documents to training tokens: quality, exact and near duplicates, source mix, tokens.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but
the last return the columns of docs. `run` writes every stage's result to
shared storage and reads it again, so a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from callscope.llm.bpe import encode_and_decode
from callscope.llm.exact_dedup import drop_exact_duplicates
from callscope.llm.jobs import TOKENIZER
from callscope.llm.mixing import mixed_documents
from callscope.llm.near_dedup import drop_near_duplicates
from callscope.llm.quality import drop_low_quality
from callscope.session import checkpoint_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [("quality", quality), ("exact dedup", exact_dedup), ("near dedup", near_dedup), ("source mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
