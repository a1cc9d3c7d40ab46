"""Quality rules whose thresholds follow the data of each language and source.

A few measures are taken of every text.  Their distribution in each (language, source) is
kept as a mergeable quantile sketch, and a document is an outlier when a measure lies far
beyond the middle half of its own group.  Groups too small to judge by themselves use the
merged sketch of all groups.  Everything is column expressions; the sketches are partial
aggregates, so a source with most of the rows is no single task's work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.documents import read_documents
from quarry.sources.paths import staged

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Measure -> least distance between quartiles that counts, so that a group of nearly equal
# texts does not reject a text for a trifle.
MEASURES = {"symbol_share": 0.02, "duplicate_line_share": 0.2, "word_length": 1.5}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of ``text`` between blanks and the control characters 0x09-0x0D."""
    return F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")


def repeated_words(tokens: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

        def starts(pairs: Column) -> Column:
            same = F.filter(pairs, lambda x, k: F.coalesce(
                x["h"] == F.get(pairs, k - 1)["h"], F.lit(False)) | F.coalesce(
                x["h"] == F.get(pairs, k + 1)["h"], F.lit(False)))
            return F.sort_array(F.transform(same, lambda x: x["k"]))

        return _with(_with(ordered, starts), lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.coalesce(
                F.least(F.lit(width), p - F.get(at, k - 1)), F.lit(width))),
            F.lit(0), lambda total, step: total + step))

    def count(tokens: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(tokens) - width + 1),
                             lambda k: F.xxhash64(F.slice(tokens, k, width)))
        repeats = _with(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
        return F.when(F.size(tokens) <= width, F.lit(0)).otherwise(repeats)

    return _with(tokens, count)


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of whole texts; null is an empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    counts = _with(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    return {
        "counts": counts,
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "lines": _with(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup"))),
    }


def quality_verdicts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     lang: str = "lang", source: str = "source", min_words: int = 10,
                     max_repeat_percent: int = 20, reach: float = 3.0, min_group: int = 100
                     ) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated windows.  The other documents of a (language, source) set its
    thresholds: a measure fails beyond the quartiles by ``reach`` times their distance.
    Groups of fewer than ``min_group`` such documents use those of all documents.  A null
    language or source is a group like any other; null and empty texts fail.
    """
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"),
                          F.col(source).alias("source"),
                          *[c.alias(name) for name, c in text_measures(F.col(text)).items()])
    flat = counted.select(
        "doc_id", "lang", "source", "counts.n_words", "word_chars", "n_symbols",
        F.col("lines.n_dup").alias("n_dup_lines"), "counts.n_repeat_words",
        (F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbol_share"),
        (F.col("lines.n_dup") / F.greatest("lines.n", F.lit(1))).alias("duplicate_line_share"),
        (F.col("word_chars") / F.greatest("counts.n_words", F.lit(1))).alias("word_length"))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = staged(flat.withColumn("base_failed", failed), "text_measures")

    sketches = staged(measured.where("NOT base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]),
        "quality_sketches")
    merged = sketches.agg(F.count(F.lit(1)).alias("groups"), *[
        F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES]).where("groups > 0")
    quartiles = F.array(F.lit(0.25), F.lit(0.75))
    own = sketches.where(F.col("n") >= min_group).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        *[F.kll_sketch_get_quantile_double(m, quartiles).alias(f"_{m}") for m in MEASURES])
    # One row with three pairs of numbers.
    overall = merged.select(*[F.kll_sketch_get_quantile_double(f"all_{m}", quartiles).alias(m)
                              for m in MEASURES]).first()
    joined = measured.join(own, F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    outlier = F.lit(False)
    for measure, least in MEASURES.items():
        every = F.lit(overall[measure] if overall else None).cast("array<double>")
        q = F.coalesce(F.col(f"_{measure}"), every)
        margin = reach * F.greatest(q[1] - q[0], F.lit(least))
        outlier = outlier | F.coalesce(
            (F.col(measure) > q[1] + margin) | (F.col(measure) < q[0] - margin), F.lit(False))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~outlier).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(read_documents(spark, data_dir))
