"""Quality rules: repetition within a text, and how far its letters and words are from usual language.

Every document has a histogram of character classes and one of common words. Their means by language are
the references; a document is rejected when the Jensen-Shannon distance to the nearest reference is too
large. All of it is computed row by row in SQL functions, without moving any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import written

# Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in that is was for with "
    "der die und das den von ist für mit sich "
    "le la les de des et une que qui dans "
    "el los las en y un por con para su"
).split()
# Characters outside each class; what is in no class counts as plain lower-case text.
CLASSES = {"upper": "[^A-Z]+", "digit": "[^0-9]+", "space": "[^\\x20\\x09-\\x0D]+", "mark": "[^!-/:-@\\[-`{-~]+", "other": "[\\x00-\\x7F]+"}

WINDOW_WORDS = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
MIN_CHARS_FOR_CLASSES, MAX_CLASS_DISTANCE = 150, 0.25
MIN_WORDS_FOR_COMMON, MAX_COMMON_DISTANCE = 60, 0.45
BOTH_DISTANCES = 0.11, 0.25  # usual text goes beyond one of them at times, not beyond both


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, outside: str) -> Column:
    return F.length(F.regexp_replace(text, outside, ""))


def repeated_words(words: Column) -> Column:
    """Words that lie in windows of five words found twice or more in the array."""

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            again = F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]))
            return F.array_sort(F.transform(again, lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
        return F.aggregate(
            _let(ranked, places), start,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW_WORDS), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    def count(w: Column) -> Column:
        windows = F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS)
        hashes = F.transform(windows, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW_WORDS)]))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(count(words))


def text_measures(text: Column) -> Column:
    """A struct with the counts of the quality rules; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit("[^\\x20\\x09-\\x0D]")))

    def of_words(w: Column) -> Column:
        common = F.filter(w, lambda x: x.isin(COMMON_WORDS))
        counts = _let(common, lambda c: F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda x: F.size(F.filter(c, lambda y: y == x))))
        return F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"), counts.alias("common"))

    return F.struct(
        _let(F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), ""), of_words).alias("words"),
        F.length(text).alias("n_chars"),
        F.array(*[_count(text, outside) for outside in CLASSES.values()]).alias("classes"),
        _count(text, "[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def _base_failed(m: Column) -> Column:
    words = m["words"]
    return (words["n_words"] < MIN_WORDS) | (100 * words["n_repeat_words"] > MAX_REPEATED_PERCENT * words["n_words"])


def _shares(counts: Column, total: Column) -> Column:
    """Shares of the total, the last one of what none of the counts has."""
    every = F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0), lambda a, x: a + x)))
    return F.transform(every, lambda x: x / F.greatest(total, F.lit(1)))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1."""

    def term(a: Column, b: Column) -> Column:
        part = lambda x: F.when(x > 0, x * F.log2(2 * x / (a + b))).otherwise(0.0)
        return (part(a) + part(b)) / 2

    return F.sqrt(F.greatest(F.aggregate(F.zip_with(p, q, term), F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def _profiles(m: Column) -> tuple[Column, Column]:
    return _shares(m["classes"], m["n_chars"]), _shares(m["words"]["common"], m["words"]["n_words"].cast("int"))


def language_references(measured: DataFrame) -> list[tuple[list[float], list[float]]]:
    """Mean histograms of the documents of each language that pass the base rules; one row per language."""
    classes, common = _profiles(F.col("m"))
    shares = measured.filter("lang IS NOT NULL").filter(~_base_failed(F.col("m"))).select("lang", classes.alias("classes"), common.alias("common"))
    means = [F.avg(F.col(name)[i]).alias(f"{name}{i}") for name, n in (("classes", len(CLASSES) + 1), ("common", len(COMMON_WORDS) + 1)) for i in range(n)]
    rows = shares.groupBy("lang").agg(*means).orderBy("lang").collect()
    return [(list(r[1 : len(CLASSES) + 2]), list(r[len(CLASSES) + 2 :])) for r in rows]


def with_verdicts(measured: DataFrame) -> DataFrame:
    """Adds ``base_failed``, ``class_distance``, ``common_distance`` and ``kept`` to rows of ``lang`` and measures ``m``."""
    references = language_references(measured)
    m, profiles = F.col("m"), _profiles(F.col("m"))

    def nearest(which: int) -> Column:
        if not references:
            return F.lit(0.0)
        known = [F.array(*map(F.lit, r[which])) for r in references]
        return _let(profiles[which], lambda p: F.array_min(F.array(*[_distance(p, q) for q in known])))

    usual = (F.col("class_distance") <= MAX_CLASS_DISTANCE) | (m["n_chars"] < MIN_CHARS_FOR_CLASSES)
    known = (F.col("common_distance") <= MAX_COMMON_DISTANCE) | (m["words"]["n_words"] < MIN_WORDS_FOR_COMMON)
    far = (F.col("class_distance") > BOTH_DISTANCES[0]) & (F.col("common_distance") > BOTH_DISTANCES[1])
    return (
        measured.withColumns({"base_failed": _base_failed(m), "class_distance": nearest(0), "common_distance": nearest(1)})
        .withColumn("kept", ~F.col("base_failed") & usual & known & (~far | (m["words"]["n_words"] < MIN_WORDS_FOR_COMMON)))
    )


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Counts, distances and verdict for every row of ``docs``.

    Null and empty texts have no words and fail. Texts too short for a histogram to mean anything are
    judged by the base rules alone, as is everything while no document gives a reference.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(lang_column).alias("lang"), text_measures(F.col(text_column)).alias("m"))
    return with_verdicts(written(texts, "text-measures")).select(
        "doc_id", "m.words.n_words", (F.col("m.n_chars") - F.col("m.classes")[2]).cast("long").alias("word_chars"), "m.n_symbols", "m.n_dup_lines",
        "m.words.n_repeat_words", "base_failed", "kept", "class_distance", "common_distance",
    )


def good_documents(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(lang_column).alias("lang"), text_measures(F.col(text_column)).alias("m"))
    return with_verdicts(written(rows, "measured-rows")).filter("kept").select("row.*")


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality counts and verdicts of all ``documents``."""
    return quality_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
