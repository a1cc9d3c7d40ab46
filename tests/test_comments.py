# Every row built in this module (comments, log lines, page counts, messages,
# readings, orders) is made up for the tests.
import os

from pyspark.sql import functions as F

from quarry.operators.relational import latest_by_key, top_n_ties, upsert_by_key
from quarry.plans import comments
from quarry.sources.paths import fresh_path
from tests.oracle import assert_same
from tests.tables import comment_row, write_table


def small_dump(spark, data):
    rows = [comment_row("a1", "news", 6, "a"), comment_row("b1", "news", -2, "b"),
            comment_row("c1", "art", 0, "c"), comment_row("d1", "news", 0, "d"),
            comment_row("e1", "NEWS", 5, "e"), comment_row("f1", "quiet", None, "f")]
    return write_table(spark, data, "comment_dump", rows)


def test_average_split_and_relative_score(spark, tmp_path):
    data = str(tmp_path / "data")
    small_dump(spark, data)
    avg = {r.subreddit: r.average for r in comments.subreddit_average(spark, data).collect()}
    assert avg == {"news": 4 / 3, "art": 0.0, "NEWS": 5.0, "quiet": None}
    split = comments.comment_split(spark, data, str(tmp_path / "split"))
    assert sorted((r.author, r.polarity) for r in split.collect()) == \
        [("a", "positive"), ("b", "negative"), ("d", "negative")]
    assert os.path.isdir(tmp_path / "split" / "polarity=positive")
    assert os.path.isdir(tmp_path / "split" / "polarity=negative")
    rel = [tuple(r) for r in comments.relative_score(spark, data).collect()]
    bcast = [tuple(r) for r in comments.relative_score_broadcast(spark, data).collect()]
    assert rel[0] == (6 / (4 / 3), "a") and rel[-1] == (-2 / (4 / 3), "b")
    assert sorted(rel) == sorted(bcast)
    assert [r[0] for r in rel] == sorted((r[0] for r in rel), reverse=True)
    # A forum whose mean is not positive (art) or unknown (quiet) is dropped, not an error.
    assert {a for _, a in rel} == {"a", "b", "d", "e"}
    # The broadcast path and its fallback give the same rows.
    fallback = comments.relative_score_broadcast(spark, data, max_broadcast_bytes=0)
    assert sorted(tuple(r) for r in fallback.collect()) == sorted(rel)


def test_latest_by_key_prefers_recent_then_score_then_ups(spark):
    rows = [("x", 1, None, 5, "old"), ("x", 2, None, 1, "nullscore"), ("x", 2, 3, None, "best"),
            ("x", 2, 3, None, "best"), ("y", 1, 1, 1, "only")]
    df = spark.createDataFrame(rows, "id STRING, retrieved_on INT, score INT, ups INT, v STRING")
    got = {r.id: r.v for r in latest_by_key(df, ["id"], ["retrieved_on", "score", "ups"]).collect()}
    assert got == {"x": "best", "y": "only"}


def test_latest_by_key_with_one_hot_key(spark):
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("id"),
        (F.col("id") % 1000).alias("retrieved_on"), F.col("id").alias("payload"))
    got = latest_by_key(df, ["id"], ["retrieved_on"])
    assert got.count() == 20001
    hot = got.where("id = 'hot'").first()
    assert hot.retrieved_on == 999 and hot.payload % 1000 == 999


def test_upsert_by_key(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    updates = spark.createDataFrame([(2, "c"), (3, "d")], "k INT, v STRING")
    merged = upsert_by_key(table, updates, ["k"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a"), (2, "c"), (3, "d")]
    twice = upsert_by_key(merged, updates, ["k"])
    assert sorted(tuple(r) for r in twice.collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_keyed_comment_table_upsert(spark, tmp_path):
    data = str(tmp_path / "data")
    rows = [comment_row("a", "s", 1, retrieved_on=10), comment_row("a", "s", 1, retrieved_on=10),
            comment_row("b", "s", 2, retrieved_on=10)]
    later = [comment_row("b", "s", 9, retrieved_on=20), comment_row("c", "s", 3, retrieved_on=20)]
    base = write_table(spark, data, "comment_dump", rows)
    batch = spark.createDataFrame(later, base.schema)
    comments.store_comments(base, "test_forum.comments", fresh_path(spark, "t0"))
    stored = comments.upsert_comments(spark, batch, "test_forum.comments", fresh_path(spark, "t1"))
    assert sorted((r.id, r.score) for r in stored.collect()) == [("a", 1), ("b", 9), ("c", 3)]
    again = comments.upsert_comments(spark, batch, "test_forum.comments", fresh_path(spark, "t2"))
    assert sorted((r.id, r.score) for r in again.collect()) == [("a", 1), ("b", 9), ("c", 3)]


def test_top_n_ties_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 1)], "k STRING, n INT")
    assert sorted(r.k for r in top_n_ties(df, "n", 2).collect()) == ["a", "b", "c"]
    assert sorted(r.k for r in top_n_ties(df, "n", 10).collect()) == ["a", "b", "c", "d"]


def test_reply_depth_handles_missing_parents_and_loops(spark, tmp_path):
    data = str(tmp_path / "data")
    rows = [comment_row("r", "s", 1, parent_id="t3_t"), comment_row("c", "s", 1, parent_id="t1_r"),
            comment_row("g", "s", 1, parent_id="t1_c"), comment_row("g", "s", 1, parent_id="t3_t"),
            comment_row("o", "s", 1, parent_id="t1_gone"), comment_row("l1", "s", 1, parent_id="t1_l2"),
            comment_row("l2", "s", 1, parent_id="t1_l1"), comment_row("x", "s", 1, parent_id="zz")]
    write_table(spark, data, "comment_dump", rows)
    got = {r.id: r.depth for r in comments.comment_reply_depth(spark, data).collect()}
    assert got == {"r": 1, "c": 2, "g": 1, "o": None, "l1": None, "l2": None, "x": None}


def test_rebalance_writes_exactly_n_even_files(spark, sf001, tmp_path):
    out = str(tmp_path / "even")
    df = comments.rebalance_comments(spark, sf001, n=7, out=out)
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) == 7
    counts = [spark.read.parquet(os.path.join(out, f)).count() for f in files]
    mean = sum(counts) / 7
    assert all(mean / 2 <= c <= 2 * mean for c in counts)
    assert df.count() == comments.load_comments(spark, sf001).count()


def test_approximate_authors_within_ten_percent(spark, sf001):
    exact = {r.subreddit: r.n for r in comments.load_comments(spark, sf001)
             .groupBy("subreddit").agg(F.count_distinct("author").alias("n")).collect()}
    approx = {r.subreddit: r.authors_estimate
              for r in comments.approx_distinct_authors(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_jobs_on_odd_rows(spark, odd):
    assert_same(comments.subreddit_score_stats(spark, odd), odd, comments.FORUM_SCORE_SUMMARY_SQL)
    assert_same(comments.comment_dedup_latest(spark, odd), odd,
                comments.LATEST_CRAWL_PER_COMMENT_SQL)
    assert_same(comments.relative_score(spark, odd), odd, comments.SCORE_OVER_FORUM_MEAN_SQL)


def test_number_rows_is_a_total_numbering(spark):
    from quarry.operators.relational import number_rows
    df = spark.range(5000).select((F.col("id") % 37).alias("k"), F.col("id").alias("v"))
    numbered = number_rows(df, [F.desc("k"), F.asc("v")], "n").collect()
    assert sorted(r.n for r in numbered) == list(range(1, 5001))
    by_n = sorted(numbered, key=lambda r: r.n)
    assert [(r.k, r.v) for r in by_n] == sorted(((r.k, r.v) for r in numbered),
                                                key=lambda kv: (-kv[0], kv[1]))


def test_rerun_replaces_partitioned_output(spark, tmp_path):
    out = str(tmp_path / "split")
    first = str(tmp_path / "first")
    write_table(spark, first, "comment_dump",
                [comment_row("a", "news", 5, "x"), comment_row("b", "news", -1, "y")])
    comments.comment_split(spark, first, out)
    second = str(tmp_path / "second")
    write_table(spark, second, "comment_dump", [comment_row("c", "news", 3, "z")])
    rows = comments.comment_split(spark, second, out).collect()
    assert [(r.author, r.polarity) for r in rows] == [("z", "positive")]
    assert not os.path.exists(os.path.join(out, "polarity=negative"))
