"""Forums that share their comment authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.comments import load_comments
from quarry.sources.paths import staged


def _top(pairs: DataFrame, group: str, value: str, n: int) -> DataFrame:
    """The ``n`` rows of each group with the largest ``value``, and all tied with the last."""
    place = F.rank().over(Window.partitionBy(group).orderBy(F.desc(value)))
    return pairs.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def _shared_share(shared, size, other):
    return shared / (size + other - shared)


def _pairs_by_busy_authors(forums: DataFrame, n: int) -> DataFrame:
    """(subreddit, related): pairs that may be among the ``n`` best by busy authors alone.

    Forums with the same busy authors and the same size are one kind.  Kinds are compared, and
    for each the best others are kept until they hold ``n`` forums.  What other authors add to a
    pair only makes it better, so no pair outside can pass those ``n`` by busy authors alone.
    """
    kinds = staged(forums.where(F.size("busy") > 0).groupBy("busy", "authors").agg(
        F.count("*").alias("forums")).withColumn("kind", F.xxhash64("busy", "authors")), "forum_kinds")
    by_author = kinds.select("kind", "authors", "busy", "forums", F.explode("busy").alias("author"))
    other = by_author.select("author", F.col("kind").alias("other"), F.col("authors").alias("size"),
                             F.col("forums").alias("held"))
    shared = by_author.join(other, "author").groupBy("kind", "other", "authors", "size", "held").agg(
        F.count("*").alias("shared"))
    # A forum is not related to itself.
    held = F.col("held") - (F.col("kind") == F.col("other")).cast("int")
    rated = shared.select("kind", "other", held.alias("held"), _shared_share(
        F.col("shared"), F.col("authors"), F.col("size")).alias("similarity")).where("held > 0")
    levels = rated.groupBy("kind", "similarity").agg(F.sum("held").alias("held"))
    better = F.sum("held").over(Window.partitionBy("kind").orderBy(F.desc("similarity"))) - F.col("held")
    least = levels.withColumn("better", better).where(F.col("better") < n).groupBy("kind").agg(
        F.min("similarity").alias("least"))
    chosen = rated.join(least, "kind").where("similarity >= least").select("kind", "other")
    members = forums.select("subreddit", F.xxhash64("busy", "authors").alias("kind"))
    return members.join(chosen, "kind").join(
        members.select(F.col("subreddit").alias("related"), F.col("kind").alias("other")), "other").where(
        "subreddit != related").select("subreddit", "related")


def forum_overlaps(members: DataFrame, n: int, busy: int = 1000) -> DataFrame:
    """(subreddit, related, shared, similarity) from distinct ``members`` (subreddit, author).

    For each forum, the ``n`` others with the largest share of common authors among the authors
    of either, and all tied with the last.  An author of at most ``busy`` forums pairs these
    forums.  A busier one, such as the name that stands for all deleted accounts, would pair
    nearly all forums; see ``_pairs_by_busy_authors`` for those.  The result is exact either way.
    """
    members = staged(members, "forum_members")
    counts = members.groupBy("author").agg((F.count("*") > busy).alias("is_busy"))
    marked = staged(members.join(counts, "author"), "forum_members")
    forums = staged(marked.groupBy("subreddit").agg(
        F.count("*").alias("authors"),
        F.array_sort(F.collect_list(F.when(F.col("is_busy"), F.col("author")))).alias("busy")), "forums")
    quiet = marked.where("NOT is_busy").select("author", "subreddit")
    met = quiet.join(quiet.select("author", F.col("subreddit").alias("related")), "author").where(
        "subreddit < related").groupBy("subreddit", "related").agg(F.count("*").alias("quiet"))
    both_ways = F.explode(F.array(F.struct("subreddit", "related"), F.struct(
        F.col("related").alias("subreddit"), F.col("subreddit").alias("related"))))
    met = met.select("quiet", both_ways.alias("pair")).select("pair.*", "quiet")
    pairs = met.unionByName(_pairs_by_busy_authors(forums, n).withColumn("quiet", F.lit(0).cast("long"))).groupBy(
        "subreddit", "related").agg(F.max("quiet").alias("quiet"))
    other = forums.select(F.col("subreddit").alias("related"), F.col("authors").alias("size"),
                          F.col("busy").alias("other_busy"))
    shared = F.col("quiet") + F.size(F.array_intersect("busy", "other_busy"))
    rated = pairs.join(forums, "subreddit").join(other, "related").withColumn("shared", shared).select(
        "subreddit", "related", "shared",
        _shared_share(F.col("shared"), F.col("authors"), F.col("size")).alias("similarity"))
    return _top(rated, "subreddit", "similarity", n)


def related_forums(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Forums to recommend to the readers of each forum: those that share most of its authors."""
    return forum_overlaps(load_comments(spark, data_dir).select("subreddit", "author").distinct(), n)


# --- the same result in plain SQL over the raw ``comment_dump`` table (DuckDB dialect) ------

FORUMS_SHARING_AUTHORS_SQL = """
WITH m AS (SELECT DISTINCT subreddit, author FROM comment_dump),
s AS (SELECT subreddit, count(*) AS authors FROM m GROUP BY subreddit),
p AS (SELECT a.subreddit, b.subreddit AS related, count(*) AS shared
      FROM m a JOIN m b ON a.author = b.author AND a.subreddit <> b.subreddit GROUP BY 1, 2)
SELECT p.subreddit, related, shared, shared / (x.authors + y.authors - shared) AS similarity
FROM p JOIN s x ON p.subreddit = x.subreddit JOIN s y ON p.related = y.subreddit
QUALIFY rank() OVER (PARTITION BY p.subreddit ORDER BY similarity DESC) <= 10
"""
