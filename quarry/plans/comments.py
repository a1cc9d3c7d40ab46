"""Forum comment jobs over the comment dump.

The dump is one row per crawled comment; ids repeat (exact copies and re-crawls), scores
may be NULL, and one forum and one author hold a large share of the rows.  Every job
below aggregates with map-side partial aggregation before any shuffle, so the hot forum
and the hot author cost one pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.functions.text import word_tokens
from quarry.operators.relational import (latest_by_key, route_label, rows_missing_from, top_n_ties,
                                         top_ties)
from quarry.operators.trees import depths
from quarry.sources import keyed, sinks
from quarry.sources.paths import fresh_path, output_path, staged
from quarry.sources.tables import read_table, spread

# Crawl-recency order used to pick the surviving row of a repeated comment id.
RECENCY = ["retrieved_on", "score", "ups"]


def load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment dump, read with its fixed schema."""
    return read_table(spark, data_dir, "comment_dump")


# --- averages and relative scores ----------------------------------------------------

def forum_means(comments: DataFrame) -> DataFrame:
    """(subreddit, average): mean of the non-NULL scores per forum (NULL when none)."""
    return comments.groupBy("subreddit").agg(F.avg("score").alias("average"))


def subreddit_average(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mean comment score per forum, written as headerless CSV (subreddit, average)."""
    path = output_path(spark, out, "subreddit_average")
    means = staged(forum_means(load_comments(spark, data_dir)), "forum_means")
    sinks.write_csv(means, path)
    return means


def relative_scores(comments: DataFrame, means: DataFrame) -> DataFrame:
    """score / forum mean for every scored comment of a forum with a positive mean."""
    positive = means.where(F.col("average") > 0)
    scored = comments.where(F.col("score").isNotNull()).select("subreddit", "score", "author")
    return scored.join(positive, "subreddit").select(
        (F.col("score") / F.col("average")).alias("relative_score"), "author")


RELATIVE_SCORE_SCHEMA = "relative_score DOUBLE, author STRING"


# Largest first.  Equal scores may come in any order; sorting them by author as well
# lets range partitioning split a value shared by a large share of the rows (common in
# a hot forum) over several tasks instead of one.
def _score_order() -> list:
    return [F.desc("relative_score"), F.asc("author")]


def _write_sorted_scores(spark: SparkSession, scores: DataFrame, path: str) -> DataFrame:
    sinks.write_json(scores.orderBy(*_score_order()), path)
    return spark.read.schema(RELATIVE_SCORE_SCHEMA).json(path).orderBy(*_score_order())


def relative_score(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each comment's score over its forum's mean, largest first, as JSON lines.

    The per-forum means are a partial aggregate; adaptive execution then picks the join
    from their measured size (broadcast when small, otherwise a shuffle join whose skewed
    partitions, such as the hottest forum's, are split).
    """
    comments = load_comments(spark, data_dir)
    scores = relative_scores(comments, forum_means(comments))
    return _write_sorted_scores(spark, scores, output_path(spark, out, "relative_score"))


def relative_score_broadcast(spark: SparkSession, data_dir: str, out: str | None = None,
                             max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """``relative_score`` with the per-forum means shipped whole to every task.

    The means are first written to a shared scratch table and measured: the bytes of each
    forum name, and 64 more for its mean and its place in the hash table.  Up to
    ``max_broadcast_bytes`` they are broadcast; beyond that the shuffle join takes over.
    """
    comments = load_comments(spark, data_dir)
    means = staged(forum_means(comments), "forum_means")
    name_bytes = F.coalesce(F.octet_length("subreddit"), F.lit(0))
    if (means.agg(F.sum(name_bytes + 64)).first()[0] or 0) <= max_broadcast_bytes:
        means = F.broadcast(means)
    scores = relative_scores(comments, means)
    return _write_sorted_scores(spark, scores,
                                output_path(spark, out, "relative_score_broadcast"))


# --- routing --------------------------------------------------------------------------

def comment_split(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Comments of forums whose name contains a lower-case 'e', labelled by score sign.

    ``score > 0`` is positive and ``score <= 0`` negative.  One scan writes both outputs
    as JSON lines: ``<out>/polarity=positive`` and ``<out>/polarity=negative``.
    """
    path = output_path(spark, out, "comment_split")
    kept = (load_comments(spark, data_dir)
            .where(F.col("subreddit").contains("e") & F.col("score").isNotNull())
            .select("subreddit", "score", "author"))
    polarity = route_label({"positive": F.col("score") > 0, "negative": F.col("score") <= 0})
    sinks.write_routed(kept, path, polarity, name="polarity")
    return (spark.read.schema("subreddit STRING, score INT, author STRING, polarity STRING")
            .json(path))


# --- summaries ------------------------------------------------------------------------

def subreddit_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forum: rows, scored rows, and mean / min / max / total of the scores."""
    return load_comments(spark, data_dir).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count("score").alias("scored"),
        F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum(F.col("score").cast("bigint")).alias("total_score"),
    )


def top_authors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` authors with most comments (plus ties with the n-th), with total score."""
    per_author = load_comments(spark, data_dir).groupBy("author").agg(
        F.count(F.lit(1)).alias("comments"),
        F.coalesce(F.sum(F.col("score").cast("bigint")), F.lit(0).cast("bigint"))
        .alias("total_score"))
    return top_n_ties(per_author, "comments", n).orderBy(F.desc("comments"), "author")


# Days since 1970-01-01 of 0001-01-01 and 9999-12-31, the range of a DATE.
FIRST_DAY, LAST_DAY = -719162, 2932896


def creation_day(created_utc: Column) -> Column:
    """UTC calendar date of an epoch-seconds string.

    NULL when the text is not an integer or names a second outside the DATE range, so
    one bad row cannot fail the job.
    """
    days = F.floor(created_utc.try_cast("bigint") / F.lit(86400))
    in_range = days.between(FIRST_DAY, LAST_DAY)
    return F.when(in_range, F.date_from_unix_date(days.cast("int")))


def subreddit_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and mean score per forum per UTC day of creation.

    Comments whose creation second lies outside the range of a DATE count under a NULL day.
    """
    comments = (load_comments(spark, data_dir)
                .where(F.col("created_utc").try_cast("bigint").isNotNull())
                .withColumn("day", creation_day(F.col("created_utc"))))
    return comments.groupBy("subreddit", "day").agg(
        F.count(F.lit(1)).alias("comments"), F.avg("score").alias("avg_score"))


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comment ids and distinct authors per discussion thread (link_id)."""
    return load_comments(spark, data_dir).groupBy("link_id").agg(
        F.count_distinct("id").alias("comments"),
        F.count_distinct("author").alias("authors"))


def author_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who answers whom: replies from each author to each author they answered.

    Re-crawls of a reply count once, and so do those of the comment it answers.
    """
    comments = load_comments(spark, data_dir)
    replies = comments.where(F.col("parent_id").startswith("t1_")).select(
        "author", F.col("id").alias("reply"), F.expr("substring(parent_id, 4)").alias("id"))
    answered = comments.select("id", F.col("author").alias("replied_to")).distinct()
    return replies.distinct().join(answered, "id").groupBy("author", "replied_to").agg(
        F.count_distinct("reply").alias("replies"))


def approx_distinct_authors(spark: SparkSession, data_dir: str,
                            relative_error: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per forum.

    Each task keeps one fixed-size sketch per forum and only sketches are shuffled, so
    the cost does not depend on how many authors a forum has.
    """
    return load_comments(spark, data_dir).groupBy("subreddit").agg(
        F.approx_count_distinct("author", relative_error).cast("double")
        .alias("authors_estimate"))


def subreddit_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent normalized body word(s) per forum, with all ties."""
    bodies = spread(load_comments(spark, data_dir).select("subreddit", "body"))
    words = bodies.select("subreddit", F.explode(word_tokens(F.col("body"))).alias("word"))
    counts = words.groupBy("subreddit", "word").agg(F.count(F.lit(1)).alias("count"))
    return top_ties(counts, ["subreddit"], "count")


# --- repeated crawls ------------------------------------------------------------------

def dedup_latest(comments: DataFrame) -> DataFrame:
    """One row per comment id: the latest crawl (greatest retrieved_on, score, ups)."""
    return latest_by_key(comments, ["id"], RECENCY)


def comment_dedup_latest(spark: SparkSession, data_dir: str, out: str | None = None
                         ) -> DataFrame:
    """Latest crawl of every comment, written as Parquet (replacing earlier output)."""
    path = output_path(spark, out, "comment_dedup_latest")
    sinks.write_parquet(dedup_latest(load_comments(spark, data_dir)), path)
    return spark.read.schema(schemas.COMMENTS).parquet(path)


def store_comments(comments: DataFrame, table: str, path: str) -> DataFrame:
    """Replace keyed table ``table`` with the latest crawl of each comment in ``comments``."""
    return keyed.replace_keyed_table(dedup_latest(comments), table, ["id"], path)


def upsert_comments(spark: SparkSession, batch: DataFrame, table: str, path: str
                    ) -> DataFrame:
    """Merge a batch of crawls into keyed table ``table``; a batch row replaces its id.

    The batch is first reduced to its latest crawl per id.  Re-applying the same batch
    leaves the table as it is.
    """
    return keyed.upsert_keyed_table(spark, table, dedup_latest(batch), ["id"], path)


def comment_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """What ``batch`` brings to the ``stored`` crawls: new comments and changed versions.

    A version is a comment's row without its crawl time, so a re-crawl that found nothing
    different is no change.  ``change`` is 'new' for an id that is not stored yet.
    """
    columns = [c for c in schemas.COMMENT_COLUMNS if c != "retrieved_on"]
    versions = rows_missing_from(batch.select(*columns), stored)
    known = stored.select("id").distinct().withColumn("_known", F.lit(True))
    return versions.join(known, "id", "left").select(
        F.when(F.col("_known"), "changed").otherwise("new").alias("change"), *columns)


def rebalance_comments(spark: SparkSession, data_dir: str, n: int = 32,
                       out: str | None = None) -> DataFrame:
    """Rewrite the dump as exactly ``n`` near-equal Parquet files, rows unchanged."""
    path = output_path(spark, out, "rebalance_comments")
    sinks.rebalance(load_comments(spark, data_dir), n).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.COMMENTS).parquet(path)


# --- reply trees ----------------------------------------------------------------------

def reply_depths(spark: SparkSession, comments: DataFrame, work: str) -> DataFrame:
    """(id, depth) for every distinct id: 1 under a thread, 1 + parent's depth below.

    An id with several parent links gets its smallest depth, and ids that no chain connects to
    a thread (missing parents, loops, other prefixes) get NULL.
    """
    comments.select("id", "parent_id").distinct().write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    parent = F.when(F.col("parent_id").startswith("t1_"), F.substring("parent_id", 4, 1 << 30))
    links = pairs.where(F.col("parent_id").startswith("t1_") | F.col("parent_id").startswith("t3_")).select(
        F.col("id").alias("node"), parent.alias("parent")).distinct()
    found = depths(links, work).select(F.col("node").alias("id"), F.col("depth").cast("int").alias("depth"))
    return pairs.select("id").distinct().join(found, "id", "left")


def comment_reply_depth(spark: SparkSession, data_dir: str, work: str | None = None
                        ) -> DataFrame:
    """Depth of every comment in its reply tree (NULL when no chain reaches a thread)."""
    return reply_depths(spark, load_comments(spark, data_dir),
                        output_path(spark, work, "comment_reply_depth"))


def comment_depth_profile(spark: SparkSession, data_dir: str, work: str | None = None
                          ) -> DataFrame:
    """Distinct comments at each reply depth per forum (depth NULL: not reachable).

    Sizes discussion trees: how many comments sit at each level below the threads.
    """
    comments = load_comments(spark, data_dir)
    found = reply_depths(spark, comments, output_path(spark, work, "comment_depth_profile"))
    forum_ids = comments.select("subreddit", "id").distinct()
    return (forum_ids.join(found, "id")
            .groupBy("subreddit", "depth").agg(F.count(F.lit(1)).alias("comments")))


# --- the same results in plain SQL over the raw ``comment_dump`` table ------------------
# (DuckDB dialect; used by the tests as an independent statement of each result)

MEAN_SCORE_PER_FORUM_SQL = """
SELECT subreddit, avg(score) AS average FROM comment_dump GROUP BY subreddit
"""

COMMENTS_ROUTED_BY_POLARITY_SQL = """
SELECT subreddit, score, author,
       CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS polarity
FROM comment_dump WHERE contains(subreddit, 'e') AND score IS NOT NULL
"""

SCORE_OVER_FORUM_MEAN_SQL = """
WITH m AS (SELECT subreddit, avg(score) AS m FROM comment_dump GROUP BY subreddit)
SELECT c.score / m.m AS relative_score, c.author
FROM comment_dump c JOIN m ON c.subreddit = m.subreddit
WHERE m.m > 0 AND c.score IS NOT NULL
ORDER BY relative_score DESC
"""

FORUM_SCORE_SUMMARY_SQL = """
SELECT subreddit, count(*) AS comments, count(score) AS scored, avg(score) AS avg_score,
       min(score) AS min_score, max(score) AS max_score,
       CAST(sum(score) AS BIGINT) AS total_score
FROM comment_dump GROUP BY subreddit
"""

MOST_ACTIVE_AUTHORS_SQL = """
WITH a AS (SELECT author, count(*) AS comments,
                  CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score
           FROM comment_dump GROUP BY author)
SELECT author, comments, total_score FROM a
WHERE comments >= (SELECT min(comments)
                   FROM (SELECT comments FROM a ORDER BY comments DESC LIMIT 20))
ORDER BY comments DESC, author
"""

DAILY_FORUM_ACTIVITY_SQL = """
SELECT subreddit,
       DATE '1970-01-01' + CAST(floor(TRY_CAST(created_utc AS BIGINT) / 86400) AS INTEGER)
         AS day,
       count(*) AS comments, avg(score) AS avg_score
FROM comment_dump WHERE TRY_CAST(created_utc AS BIGINT) IS NOT NULL
GROUP BY 1, 2
"""

THREAD_SIZE_SQL = """
SELECT link_id, count(DISTINCT id) AS comments, count(DISTINCT author) AS authors
FROM comment_dump GROUP BY link_id
"""

LATEST_CRAWL_PER_COMMENT_SQL = """
SELECT id, archived, author, body, controversiality, created_utc, downs, edited, gilded,
       link_id, name, parent_id, retrieved_on, score, score_hidden, subreddit,
       subreddit_id, ups, month
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
        retrieved_on DESC NULLS LAST, score DESC NULLS LAST, ups DESC NULLS LAST,
        archived DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST,
        controversiality DESC NULLS LAST, created_utc DESC NULLS LAST,
        downs DESC NULLS LAST, edited DESC NULLS LAST, gilded DESC NULLS LAST,
        link_id DESC NULLS LAST, name DESC NULLS LAST, parent_id DESC NULLS LAST,
        score_hidden DESC NULLS LAST, subreddit DESC NULLS LAST,
        subreddit_id DESC NULLS LAST, month DESC NULLS LAST) AS rn
      FROM comment_dump)
WHERE rn = 1
"""

ALL_COMMENT_ROWS_SQL = """
SELECT id, archived, author, body, controversiality, created_utc, downs, edited, gilded,
       link_id, name, parent_id, retrieved_on, score, score_hidden, subreddit,
       subreddit_id, ups, month
FROM comment_dump
"""

TOP_BODY_WORDS_PER_FORUM_SQL = r"""
WITH w AS (
  SELECT subreddit, lower(t) AS word
  FROM (SELECT subreddit,
               unnest(regexp_split_to_array(body,
                 '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+'))
                 AS t
        FROM comment_dump)
  WHERE t <> ''),
c AS (SELECT subreddit, word, count(*) AS count FROM w GROUP BY subreddit, word)
SELECT subreddit, word, count FROM c
WHERE count = (SELECT max(count) FROM c c2 WHERE c2.subreddit = c.subreddit)
"""

REPLY_DEPTH_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT id, parent_id FROM comment_dump),
d(id, depth) AS (
  SELECT id, 1 FROM p WHERE starts_with(parent_id, 't3_')
  UNION
  SELECT p.id, d.depth + 1 FROM p JOIN d ON p.parent_id = 't1_' || d.id
  WHERE d.depth < (SELECT count(*) FROM p))
SELECT i.id, CAST(min(d.depth) AS INTEGER) AS depth
FROM (SELECT DISTINCT id FROM p) i LEFT JOIN d ON i.id = d.id
GROUP BY i.id
"""

DEPTH_PROFILE_SQL = f"""
WITH d AS ({REPLY_DEPTH_SQL})
SELECT f.subreddit, d.depth, count(*) AS comments
FROM (SELECT DISTINCT subreddit, id FROM comment_dump) f JOIN d ON f.id = d.id
GROUP BY f.subreddit, d.depth
"""

REPLIES_BETWEEN_AUTHORS_SQL = """
SELECT x.author, y.author AS replied_to, count(DISTINCT x.id) AS replies
FROM (SELECT DISTINCT author, id, parent_id FROM comment_dump) x
JOIN (SELECT DISTINCT author, id FROM comment_dump) y ON x.parent_id = 't1_' || y.id
GROUP BY 1, 2
"""
