"""Quality rules: a document must look like some language's ordinary text.

Counts of words, symbols and repetition reject the plainly unusable. For the
rest, two histograms of a document, its character classes and its most common
words, are compared with those of each language by Jensen-Shannon distance.
Languages, their common words and their histograms are learned from all labelled
documents. All of it is built-in Spark functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.words import SPACES, WORD

#: Character classes that are counted one by one: capitals, digits, punctuation and symbols. All else is one class.
CLASSES = [string.ascii_uppercase, string.digits, ".,;:!?'\"()-", "#*$%&|<>"]
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: A histogram is compared only from this many characters or words on.
LEAST_CHARS, LEAST_COMPARED = 200, 100
FARTHEST_CLASSES, FARTHEST_WORDS = 0.3, 0.3

#: Words that the most documents of a language have.
COMMON_WORDS = 15

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_shares", "word_shares"]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACES}+"), "")


def _repeated_words(words: str) -> str:
    """SQL for the words in three-word windows that stand twice or more in the array.

    Each window is one number. If any repeats, the low bits are replaced by
    the window's place, so that sorting brings equal windows together.
    """
    windows = f"transform(slice({words}, 1, greatest(size({words}) - 2, 0)), (v, i) -> xxhash64(v, get({words}, i + 1), get({words}, i + 2)))"
    low = f"coalesce(cast(pow(2, ceil(log2(size({words}) + 1))) as bigint) - 1, 0L)"
    placed = "sort_array(transform(x, (k, i) -> (k & ~m) | i))"
    # Only the upper bits are sorted, so that the whole numbers are compared at both places.
    equal = lambda other: f"(k ^ {other}) between 0 and m and x[cast(k & m as int)] = x[cast({other} & m as int)]"
    same = f"filter(y, (k, i) -> {equal('get(y, i - 1)')} or {equal('get(y, i + 1)')})"
    covered = f"transform(array(transform({same}, k -> k & m)), p -> size(array_union(array_union(p, transform(p, k -> k + 1)), transform(p, k -> k + 2))))[0]"
    counted = f"transform(array({low}), m -> transform(array({placed}), y -> {covered})[0])[0]"
    return f"transform(array({windows}), x -> if(size(array_distinct(x)) = size(x), 0, {counted}))[0]"


def text_counts(docs: DataFrame, listed_words: list[str], wanted: Sequence[str] = COUNTS) -> DataFrame:
    """Add counts of words, symbols and repetition and both histograms (arrays of shares) to the rows.

    The histogram of words has one share for each of listed_words and one for all others.
    wanted: which of COUNTS to add; no others are made.
    """
    body = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({
        "_words": _words(body), "_lines": F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD)),
        # Every character of a class becomes the class's first one, so that one pass over the text serves all classes.
        "_marked": F.translate(body, "".join(CLASSES), "".join(c[0] * len(c) for c in CLASSES)),
    })
    listed = F.array(*[F.lit(f" {w} ") for w in listed_words]).cast("array<string>")
    classes = [F.octet_length("_marked") - F.octet_length(F.replace("_marked", F.lit(c[0]), F.lit(""))) for c in CLASSES]
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr(_repeated_words("_words")).cast("long"),
        "_classes": F.array(*classes),
        # Each word between two spaces of its own, so that counting it is a matter of string lengths.
        "_common": F.concat(F.lit(" "), F.array_join(F.filter("_words", lambda w: w.isin(listed_words)), "  "), F.lit(" ")),
    })
    rows = rows.withColumn("_listed", F.transform(listed, lambda w: F.floor((F.octet_length("_common") - F.octet_length(F.replace("_common", w, F.lit("")))) / F.octet_length(w))))
    counts = {name: F.col(name) for name in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")} | {
        "n_symbols": F.get("_classes", F.lit(3)).cast("long"),
        "class_shares": F.expr("transform(concat(_classes, array(word_chars - aggregate(_classes, 0L, (a, b) -> a + b))), k -> k / greatest(word_chars, 1))"),
        "word_shares": F.expr("transform(concat(_listed, array(n_words - aggregate(_listed, 0L, (a, b) -> a + b))), k -> k / greatest(n_words, 1))"),
    }
    # As the rows of a generator, the counts are made once, whatever filters and expressions use them later.
    return rows.select(*[c for c in docs.columns if c not in COUNTS], F.inline(F.array(F.struct(*[counts[name].alias(name) for name in wanted]))))


def listed_words(references: list[dict]) -> list[str]:
    """The common words of all languages, in the order in which histograms hold them."""
    return sorted({w for r in references for w in r["words"]})


def _common_words(known: DataFrame) -> dict[str, list[str]]:
    """The COMMON_WORDS words that the most texts of each language have."""
    texts = known.select("lang", _words(F.col("text")).alias("words"))
    # No list, no rows: a filter would split each text once more.
    compared = F.when(F.size("words") >= LEAST_COMPARED, F.array_distinct("words"))
    counts = texts.select("lang", F.explode(compared).alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common: dict[str, list[str]] = {}
    for r in counts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= COMMON_WORDS).collect():
        common.setdefault(r.lang, []).append(r.word)
    return {lang: sorted(common[lang]) for lang in sorted(common)}


def language_references(docs: DataFrame) -> list[dict]:
    """Common words and mean histograms of each language that documents are labelled with.

    All labelled documents that are long enough to compare count. What comes
    back is a few dozen words and numbers a language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    found = [{"lang": lang, "words": words} for lang, words in _common_words(known).items()]
    if not found:
        return []
    listed = listed_words(found)
    compared = text_counts(known, listed, ["n_words", "class_shares", "word_shares"]).where(F.col("n_words") >= LEAST_COMPARED)
    mean = lambda shares, size: F.array(*[F.avg(F.get(shares, F.lit(k))) for k in range(size)]).alias(shares)
    means = {r.lang: r for r in compared.groupBy("lang").agg(mean("class_shares", len(CLASSES) + 1), mean("word_shares", len(listed) + 1)).collect()}
    # Rounded, since the order in which texts are added moves the last digits.
    return [r | {shares: [round(v, 12) for v in means[r["lang"]][shares]] for shares in ("class_shares", "word_shares")} for r in found]


def divergence(shares: str, references: list[list[float]]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram from the nearest reference; 0 if there is none."""
    if not references:
        return F.lit(0.0)
    part = lambda p, q: f"if({p} > 0, {p} * log2(2 * {p} / ({p} + {q})), 0D)"
    listed = ", ".join(f"array({', '.join(f'{v!r}D' for v in r)})" for r in references)
    total = f"aggregate(zip_with({shares}, r, (p, q) -> {part('p', 'q')} + {part('q', 'p')}), 0D, (a, b) -> a + b)"
    return F.expr(f"sqrt(greatest(array_min(transform(array({listed}), r -> {total})) / 2, 0D))")


def quality_verdicts(docs: DataFrame, references: list[dict] | None = None) -> DataFrame:
    """Add counts, distances and the verdict to every row.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words in
    three-word windows that the text holds twice or more), class_distance,
    word_distance, base_failed (under LEAST_WORDS words, or more than half of
    them repeated) and passed. Columns of these names and of _words, _lines,
    _marked, _classes, _common and _listed are replaced; doc_id, text and lang are needed. Null counts as empty text, which fails. Short
    texts aren't compared with the references; without any labelled document of
    some length, none is.
    """
    references = language_references(docs) if references is None else references
    rows = text_counts(docs, listed_words(references))
    rows = rows.withColumns({
        "class_distance": F.when(F.col("word_chars") >= LEAST_CHARS, divergence("class_shares", [r["class_shares"] for r in references])).otherwise(0.0),
        "word_distance": F.when(F.col("n_words") >= LEAST_COMPARED, divergence("word_shares", [r["word_shares"] for r in references])).otherwise(0.0),
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
    }).drop("class_shares", "word_shares")
    near = (F.col("class_distance") <= FARTHEST_CLASSES) & (F.col("word_distance") <= FARTHEST_WORDS)
    return rows.withColumn("passed", ~F.col("base_failed") & near)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows that pass, with their own columns."""
    own = {f"_own_{c}": F.col(c) for c in docs.columns}
    return quality_verdicts(docs.withColumns(own)).where("passed").select(*[F.col(f"_own_{c}").alias(c) for c in docs.columns])
