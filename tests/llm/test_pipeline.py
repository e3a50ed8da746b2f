"""The stages follow one another on made-up documents and on the sample tables."""

import random

import corpus_pipeline
from callscope.llm import jobs
from callscope.llm.exact_dedup import drop_exact_duplicates
from callscope.llm.mixing import mixed_documents
from callscope.llm.near_dedup import drop_near_duplicates
from callscope.llm.quality import drop_low_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(6)
    def prose():
        return " ".join(rng.choice(["the", "of", "and", "to", "in", *["".join(rng.choices("abcdefgho", k=7)) for _ in range(6)]]) for _ in range(300))
    texts = [prose() for _ in range(60)]
    near = [t.replace(t.split()[150], "changed", 1) for t in texts[:10]]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate([*texts, *texts[:5], *near, "too short", "x " * 400])]
    rows += [(None, None, None, None, None), (3, texts[3], "en", "b", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        left.append(docs.count())
    assert left[:3] == [76, 70, 60] and 80 <= left[3] <= 100
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == left[3]


def test_further_columns_pass_unchanged(spark):
    """Columns named like those that the operators add for themselves come through with their own values."""
    text = " ".join(f"word{i} of the" for i in range(200))
    names = ["row_key", "order_key", "row", "times", "id", "sha", "size", "taken", "kept", "passed", "n_words", "_words"]
    docs = spark.createDataFrame([(1, text, "en", "a", *names)], "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    for stage in (drop_low_quality, drop_exact_duplicates, drop_near_duplicates, mixed_documents):
        got = stage(docs)
        assert got.columns == docs.columns and set(got.collect()) == set(docs.collect())


def test_jobs_on_odd_rows(spark):
    from conftest import data_dir
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").count()
    pages = spark.read.parquet(f"{data_dir('odd')}/pages.parquet").count()
    for job in (jobs.page_texts, jobs.archive_records):
        assert job(spark, data_dir("odd")).count() == pages
    for job in (jobs.unrepeated_text, jobs.exact_duplicate_groups, jobs.text_scores, jobs.source_mix, jobs.languages, jobs.token_digests, jobs.near_duplicate_groups, jobs.text_quality):
        assert job(spark, data_dir("odd")).count() == docs
