"""Full-text search in comments, answered from a stored index of their words.

The index is three tables: the words of each comment (sorted by word), the comments themselves
with their words counted (sorted by id) and one row of totals.  A search reads only the files that hold its words, and then
those that hold the comments found.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import word_tokens
from quarry.operators.relational import top_n_ties
from quarry.plans.comments import load_comments
from quarry.sources import keyed
from quarry.sources.paths import staged
from quarry.sources.tables import spread, table_path

DEFAULT_INDEX = "comments.search"
# Up to this many comments found are looked up by their ids; more are joined.
LOOKUPS = 1000


def word_counts(text: Column) -> Column:
    """Array of (word, times) for the different words of ``text``.

    Equal words are neighbours once sorted, so each text is counted by itself and no task has
    to hold the words of many.
    """
    def runs(words: Column) -> Column:
        bounds = F.filter(F.sequence(F.lit(0), F.size(words)), lambda k: (k == 0) | (k == F.size(words)) | (
            F.get(words, k) != F.get(words, k - 1)))
        return F.flatten(F.transform(F.array(bounds), lambda b: F.zip_with(
            F.slice(b, 1, F.size(b) - 1), F.slice(b, 2, F.size(b) - 1), lambda start, end: F.struct(
                F.get(words, start).alias("word"), (end - start).cast("long").alias("times")))))

    # What a lambda is given is computed once, however often it is used.
    return F.flatten(F.transform(F.array(F.array_sort(word_tokens(text))), runs))


def index_comments(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> None:
    """Store the word index of all comments as tables whose names start with ``index``.

    ``version`` tells apart comments with the same id and different texts.
    """
    source = keyed.source_state(spark, table_path(data_dir, "comment_dump"))
    seen = Observation()

    def counted(texts: DataFrame) -> DataFrame:
        length = F.aggregate("words", F.lit(0).cast("long"), lambda n, found: n + found.times).cast("int")
        return texts.withColumn("words", word_counts(F.col("body"))).withColumn("length", length).observe(
            seen, F.count(F.lit(1)).alias("comments"), F.avg("length").alias("mean_length"))

    texts = spread(load_comments(spark, data_dir).select("id", "body")).distinct().select(
        "id", F.xxhash64("body").alias("version"), "body")
    texts = keyed.replace_keyed_table(texts, f"{index}_texts", ["id"],
                                      keyed.table_folder(spark, f"{index}_texts"), finish=counted)
    words = texts.select("id", "version", "length", F.explode("words").alias("found")).select(
        "found.word", "id", "version", "length", "found.times")
    keyed.replace_keyed_table(words, f"{index}_words", ["word", "id"],
                              keyed.table_folder(spark, f"{index}_words"))
    # Without comments, nothing is observed.
    totals = spark.range(1).select(F.lit(seen.get.get("comments", 0)).cast("long").alias("comments"),
                                   F.lit(seen.get.get("mean_length")).cast("double").alias("mean_length"))
    # Written last: the index counts as loaded only when it is whole.
    keyed.replace_keyed_table(totals, f"{index}_totals", ["comments"],
                              keyed.table_folder(spark, f"{index}_totals"), 1, source)


def search_index(spark: SparkSession, query: str, n: int = 20, index: str = DEFAULT_INDEX) -> DataFrame:
    """(id, body, score): the ``n`` comments that match ``query`` best, and all tied with the last.

    Scores are BM25 with k1 = 1.2 and b = 0.75.  Best first, ties by id and text.
    """
    asked = spark.range(1).select(F.array_sort(F.array_distinct(word_tokens(F.lit(query)))).alias("words"))
    words = asked.first().words
    totals = spark.table(f"{index}_totals").first()
    found = spark.table(f"{index}_words").where(F.col("word").isin(words))
    holders = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    size = F.lit(0.25) + 0.75 * F.col("length") / F.lit(totals.mean_length)
    part = 2.2 * F.col("times") / (F.col("times") + 1.2 * size)
    # Words are added up in a fixed order, so that equal comments get equal scores.
    parts = [F.coalesce(F.sum(F.when(F.col("word") == w, part)), F.lit(0.0)) * F.log1p(
        F.lit((totals.comments - held + 0.5) / (held + 0.5))) for w, held in sorted(holders.items())]
    scored = found.groupBy("id", "version").agg(reduce(add, parts, F.lit(0.0)).alias("score"))
    best = staged(top_n_ties(scored, "score", n, within=1e-9), "search_hits")
    texts = spark.table(f"{index}_texts")
    ids = [r.id for r in best.select("id").distinct().limit(LOOKUPS + 1).collect()]
    if len(ids) <= LOOKUPS:
        texts = texts.where(F.col("id").isin(ids))
    # Sorting first samples what it sorts, which must not search the stored comments again.
    return staged(texts.join(best, ["id", "version"]).select("id", "body", "score"), "found_comments").orderBy(
        F.desc("score"), "id", "body")


def comment_search(spark: SparkSession, data_dir: str, query: str = "lol link", n: int = 20,
                   index: str = DEFAULT_INDEX) -> DataFrame:
    """Search all comments for the words of ``query``; see ``search_index``.

    The index is built on first use and again when the files of the comments have changed.
    """
    source = keyed.source_state(spark, table_path(data_dir, "comment_dump"))
    if not keyed.loaded_from(spark, f"{index}_totals", source):
        index_comments(spark, data_dir, index)
    return search_index(spark, query, n, index)


# --- the same result in plain SQL over the raw ``comment_dump`` table (DuckDB dialect) ------

BEST_MATCHES_SQL = r"""
WITH d AS (
  SELECT id, body, list_transform(list_filter(regexp_split_to_array(body,
    '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+'),
    lambda t: t <> ''), lambda t: lower(t)) AS words
  FROM (SELECT DISTINCT id, body FROM comment_dump)),
t AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM d),
w AS (SELECT id, body, len(words) AS size, word, len(list_filter(words, lambda t: t = word)) AS tf
      FROM d CROSS JOIN (VALUES ('lol'), ('link')) q(word) WHERE list_contains(words, word)),
i AS (SELECT word, count(*) AS df FROM w GROUP BY word),
s AS (SELECT id, body, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
                           / (tf + 1.2 * (0.25 + 0.75 * size / mean))) AS score
      FROM w JOIN i USING (word) CROSS JOIN t GROUP BY id, body)
SELECT id, body, score FROM s
WHERE score >= (SELECT min(score) FROM (SELECT score FROM s ORDER BY score DESC LIMIT 20)) - 1e-9
"""
