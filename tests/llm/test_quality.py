"""Counts against a plain count; verdicts on ordinary and unusable text."""

import random
from collections import Counter

import pytest

from callscope.llm import quality
from callscope.llm.quality import drop_low_quality, language_references, quality_verdicts

FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"], "de": ["der", "die", "und", "den", "von", "zu", "das", "mit"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los"], "ru": ["и", "в", "не", "на", "что", "я", "с", "он"],
}
SCHEMA = "doc_id long, text string, lang string, n_words string, classes long"


def plain_counts(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_ones(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "\n\n", "a", "a b", "a b c", "a b c a b c", "x " * 500, "é ü   a\rb\x0bc\x0cd", "ab c ab c a bc a bc"]
    texts += [rng.choice([" ", "\n"]).join(rng.choice(["a", "b", "<c>", "dé", "", "e\n"]) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    for r in quality_verdicts(docs).collect():
        n, chars, symbols, lines, repeated = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n) and r.passed == (not r.base_failed)


def test_verdicts(spark):
    rng = random.Random(2)
    def prose():
        return " ".join(rng.choice(["the", "of", "and", "to", "in", *["".join(rng.choices("abcdefgho", k=7)) for _ in range(6)]]) for _ in range(300)) + "."
    rows = [(i, prose(), "en", "x", 1) for i in range(40)]
    bad = [(100, " ".join(w + "%%%$$$" for w in prose().split()), "en", "x", 1), (101, prose().upper(), None, "x", 1), (102, None, "en", "x", 1), (None, " ".join(str(rng.random()) for _ in range(200)), "en", "x", 1)]
    docs = spark.createDataFrame(rows + bad, SCHEMA)
    references = language_references(spark.createDataFrame(rows, SCHEMA))
    passed = {r.doc_id for r in quality_verdicts(docs, references).where("passed").collect()}
    assert passed == set(range(40))
    left = drop_low_quality(docs)
    assert left.columns == docs.columns and {tuple(r) for r in left.collect()} == set(rows)
    assert drop_low_quality(docs.limit(0)).count() == 0


def test_references_come_from_every_labelled_document(spark):
    rng = random.Random(9)
    words = [w + "é" * (k % 2) for k, w in enumerate("".join(rng.choices("abcdeXY7,$", k=4)) for _ in range(400))]
    texts = [" ".join(rng.choices(words, weights=range(1, 401), k=rng.randint(90, 140))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "de" if i % 3 else "en", "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r["lang"]: r for r in language_references(docs)}
    listed = sorted({w for r in found.values() for w in r["words"]})
    for lang, r in found.items():
        own = [t.split() for i, t in enumerate(texts) if ("de" if i % 3 else "en") == lang and len(t.split()) >= 100]
        times = Counter(w for t in own for w in set(t))
        assert r["words"] == sorted(sorted(times, key=lambda w: (-times[w], w))[:15])
        shares = [sum(t.count(w) / len(t) for t in own) / len(own) for w in listed]
        assert r["word_shares"] == pytest.approx([*shares, 1 - sum(shares)])
        classes = [sum(sum(c in k for c in "".join(t)) / len("".join(t)) for t in own) / len(own) for k in quality.CLASSES]
        assert r["class_shares"] == pytest.approx([*classes, 1 - sum(classes)])


def test_rare_language_has_its_own_reference(spark):
    rng = random.Random(5)
    def prose(lang, size=200):
        return " ".join(rng.choice([*FUNCTION_WORDS[lang], *["".join(rng.choices("abcdefgho", k=7)) for _ in range(8)]]) for _ in range(size)) + "."
    many = [(i, prose("en"), "en", "x", 1) for i in range(400)]
    short = [(1000 + i, prose("de", 60), "de", "x", 1) for i in range(400)]
    rare = [(2000, prose("es"), "es", "x", 1), (2001, prose("es"), "es", "x", 1), (2002, prose("de"), "de", "x", 1)]
    docs = spark.createDataFrame(many + short + rare, SCHEMA)
    references = language_references(docs)
    assert [r["lang"] for r in references] == ["de", "en", "es"]
    assert quality_verdicts(docs, references).where("doc_id >= 2000 and passed").count() == len(rare)


def test_languages_are_learned(spark):
    rng = random.Random(6)
    def prose(lang):
        return " ".join(rng.choice([*FUNCTION_WORDS[lang], *["".join(rng.choices("авгдежзик" if lang == "ru" else "abcdefgho", k=7)) for _ in range(8)]]) for _ in range(300)) + "."
    rows = [(i, prose(lang), lang, "x", 1) for i, lang in enumerate(["en", "de", "es", "ru"] * 30)]
    odd = [(900, " ".join(rng.choice(["foo", "bar", *["".join(rng.choices("abcdefgho", k=7)) for _ in range(2)]]) for _ in range(300)), None, "x", 1), (901, prose("ru"), None, "x", 1)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    references = language_references(docs)
    assert {r["lang"]: set(FUNCTION_WORDS[r["lang"]]) - set(r["words"]) for r in references} == {lang: set() for lang in FUNCTION_WORDS}
    assert {r.doc_id for r in quality_verdicts(docs, references).where("not passed").collect()} == {900}
    # Documents of a language that no label names are like no reference.
    known = language_references(docs.where("lang != 'ru'"))
    assert quality_verdicts(docs, known).where("passed and lang = 'ru'").count() == 0


def test_learning_runs_no_python_on_executors(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "the end " * 60, "en", "x", 1)], SCHEMA)
    monkeypatch.setattr(type(docs), "mapInArrow", None)
    [found] = language_references(docs)
    assert found["words"] == ["end", "the"] and found["word_shares"] == [0.5, 0.5, 0.0]
