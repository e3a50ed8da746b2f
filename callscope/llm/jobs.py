"""Jobs over a folder of tables: each applies one operator to a whole table and returns a digest of what it gives."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.blocks import in_blocks
from callscope.llm.bpe import encode_and_decode
from callscope.llm.exact_dedup import exact_duplicates
from callscope.llm.html_text import extract_text
from callscope.llm.language_id import predict_language, train
from callscope.llm.mixing import mix_sources
from callscope.llm.near_dedup import near_duplicate_classes
from callscope.llm.periodic_runs import collapse_runs
from callscope.llm.quality import quality_verdicts
from callscope.llm.substring_dedup import remove_repeated_passages
from callscope.llm.suffix_dedup import remove_repeated_bytes
from callscope.llm.suffix_tree_lm import score_documents
from callscope.llm.token_alignment import align_tokens, count_links
from callscope.llm.warc import read_archives, write_archives
from callscope.session import checkpoint_dir

TOKENIZER = "word_bpe_49k.json"
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(count: int, part: int) -> Column:
    """Whether a document falls in one of `count` parts, by the CRC-32 of its id as text; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % count == part, F.lit(False))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every web page."""
    return extract_text(_table(spark, tables_dir, "pages"))


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier documents have said, and a hash of what is left."""
    kept = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each text stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under models of four fifths of the documents."""
    return score_documents(_table(spark, tables_dir, "documents"), fold(5, 1))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of sources by weight takes of every document."""
    return mix_sources(_table(spark, tables_dir, "documents")).drop("order_key")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model of three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = train(docs.where(~fold(4, 2) & F.col("doc_id").isNotNull()))
    return predict_language(docs, model).select("doc_id", fold(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and hash of every document's token ids, and a hash of the text decoded from them.

    tokenizer: a tokenizer file; by default one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return digest_tokens(encode_and_decode(_table(spark, tables_dir, "documents"), path))


def digest_tokens(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages as WARC archives on shared storage and list the records that reading them gives."""
    folder = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4()}"
    records = read_archives(write_archives(_table(spark, tables_dir, "pages"), folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, and which one of it stays."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents")).drop("row_key")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = quality_verdicts(_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.col("passed").alias("kept"), "class_distance", "word_distance")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Number and hash of every document's periodic runs, the run with most periods, and a hash of the text without the repeats.

    Ties go to the run that starts first, then to the shorter period. The four
    columns of the run are null for documents without one.
    """
    found = collapse_runs(docs)
    times = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    top = F.array_max(times)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-top.start).alias("start"), top.length.alias("length"), (-top.period).alias("period"),
        F.floor(1000 * top.length / -top.period).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how common their links are in the corpus.

    tokenizers: a byte-level vocabulary and a SentencePiece model; by default
    those of ALIGNED in the folder that TOKENIZER_DIR names.
    """
    files = tokenizers or tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED)
    docs = _table(spark, tables_dir, "documents")
    return link_digests(in_blocks(docs, [F.col("doc_id").cast("long").alias("doc_id"), "text"])[0], *files)


def link_digests(rows: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Counts of tokens, groups and links of every row (doc_id, text, block), and a hash of its groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = count_links(align_tokens(rows, byte_file, piece_file).withColumn("groups", digest))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands anywhere else too, and a hash of the bytes left."""
    kept = remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
