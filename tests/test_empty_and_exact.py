"""Inputs that leave an output empty, and texts that must come back as they are."""

# Every row built in this module (comments, log lines, page counts, messages,
# readings, orders) is made up for the tests.
import datetime

from pyspark.sql import functions as F

from quarry.plans import comments, pageviews, weather, weblogs, words
from quarry.streaming import weblogs as stream_weblogs
from tests.tables import comment_row, write_table


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reply_depth_without_replies_or_without_threads(spark, tmp_path):
    flat, lost = str(tmp_path / "flat"), str(tmp_path / "lost")
    write_table(spark, flat, "comment_dump", [comment_row("a", "s", 1), comment_row("b", "s", 1)])
    assert rows_of(comments.comment_reply_depth(spark, flat)) == [("a", 1), ("b", 1)]
    write_table(spark, lost, "comment_dump", [comment_row("a", "s", 1, parent_id="t1_gone")])
    assert rows_of(comments.comment_reply_depth(spark, lost)) == [("a", None)]
    assert comments.comment_depth_profile(spark, lost).count() == 1


def test_split_and_page_counts_with_an_empty_side(spark, tmp_path):
    data, out = str(tmp_path), str(tmp_path / "out")
    write_table(spark, data, "comment_dump", [comment_row("a", "art", 1)])
    assert rows_of(comments.comment_split(spark, data)) == []
    name = "pagecounts-20160801-120000.gz"
    write_table(spark, data, "pagecount_lines", [(name, "bad")], "file_name STRING, line STRING")
    assert rows_of(pageviews.pagecount_parse(spark, data, out)) == []
    assert rows_of(pageviews.pagecount_quarantine(spark, out)) == [(name, "bad")]
    write_table(spark, data, "pagecount_lines", [(name, "en A 1 2")],
                "file_name STRING, line STRING")
    assert rows_of(pageviews.pagecount_parse(spark, data, out)) == \
        [("20160801-12", "en", "A", 1, 2)]
    assert rows_of(pageviews.pagecount_quarantine(spark, out)) == []


def test_texts_come_back_unchanged(spark, tmp_path):
    data = str(tmp_path)
    names = [" pics ", "pics", "", "two\nlines", 'a\\"b', "\ufeffx", None]
    write_table(spark, data, "comment_dump",
                [comment_row(str(i), n, i) for i, n in enumerate(names)])
    assert {r.subreddit: r.average for r in comments.subreddit_average(spark, data).collect()} \
        == {n: float(i) for i, n in enumerate(names)}
    spark.createDataFrame([("\ufeffab \ufeffab b",)], "text STRING") \
        .write.parquet(f"{data}/documents.parquet")
    assert rows_of(words.word_count(spark, data)) == [("\ufeffab", 2), ("b", 1)]
    assert rows_of(words.word_count_normalized(spark, data)) == [("\ufeffab", 2), ("b", 1)]
    spark.createDataFrame([(" S1 ", " d", "TMAX", 30), (" S1 ", " d", "TMIN", 10)],
                          "station STRING, date STRING, observation STRING, value INT") \
        .selectExpr("*", "CAST(NULL AS STRING) AS mflag", "CAST(NULL AS STRING) AS qflag",
                    "CAST(NULL AS STRING) AS sflag", "CAST(NULL AS STRING) AS obstime") \
        .write.parquet(f"{data}/weather_daily.parquet")
    assert rows_of(weather.temp_range(spark, data)) == [(" d", " S1 ", 2.0)]
    assert rows_of(weather.temp_range_sql(spark, data)) == [(" d", " S1 ", 2.0)]


LINE = '{} - - [{} -0500] "GET /a HTTP/1.0" 200 {}'


def test_log_times_do_not_depend_on_the_session_zone(spark, tmp_path):
    data = str(tmp_path)
    # 02:30 does not exist on this day in New York.
    write_table(spark, data, "access_lines", [(LINE.format("h", "11/Mar/2018:02:30:05", 1), "f"),
                                              (LINE.format("h", "31/Feb/2018:02:30:05", 1), "f")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert {r.datetime for r in weblogs.parsed_logs(spark, data).collect()} == \
                {datetime.datetime(2018, 3, 11, 2, 30, 5), None}
            hours = weblogs.hourly_log_stats(spark, data).where(F.col("hour").isNotNull())
            assert rows_of(hours) == [(datetime.datetime(2018, 3, 11, 2), 1, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stored_tables_are_reused_for_their_own_data_only(spark, tmp_path):
    one, two, table = str(tmp_path / "one"), str(tmp_path / "two"), "test_exact.logs"
    time = "11/Mar/2018:02:30:05"
    write_table(spark, one, "access_lines", [(LINE.format("h", time, 1), "f")])
    write_table(spark, two, "access_lines", [(LINE.format("h", time, 2 ** 63 - 1), "f")] * 2)
    assert rows_of(weblogs.bytes_per_host(spark, one, table)) == [("h", 1)]
    files = spark.table(table).inputFiles()
    assert rows_of(weblogs.host_traffic(spark, one, "h", table)) == [("h", 1, 1, 1)]
    assert spark.table(table).inputFiles() == files
    # A total beyond 64 bits is unknown, not zero.
    assert rows_of(weblogs.host_traffic(spark, two, "h", table)) == [("h", 2, 2, None)]
    assert rows_of(weblogs.host_traffic(spark, two, "none", table)) == [("none", 0, 0, 0)]
    assert rows_of(weblogs.host_traffic(spark, one, "h", table, rebuild=True)) == [("h", 1, 1, 1)]


def test_streamed_log_batches_are_visible_while_the_stream_runs(spark, tmp_path):
    data, table = str(tmp_path / "data"), "test_exact.stream"
    folder = f"{data}/access_lines.parquet"

    def add(host):
        row = (LINE.format(host, "11/Mar/2018:02:30:05", 1), "f")
        spark.createDataFrame([row], "line STRING, file_name STRING").coalesce(1) \
            .write.mode("append").parquet(folder)

    add("h1")
    lines = spark.readStream.schema("line STRING, file_name STRING").parquet(folder)
    query = stream_weblogs.start_log_load(lines, str(tmp_path / "out"), table,
                                          available_now=False)
    try:
        query.processAllAvailable()
        assert [r.host for r in spark.table(table).collect()] == ["h1"]
        add("h2")
        query.processAllAvailable()
        assert sorted(r.host for r in spark.table(table).collect()) == ["h1", "h2"]
    finally:
        query.stop()
    add("h3")
    stream_weblogs.start_log_load(lines, str(tmp_path / "out"), table, available_now=False,
                                  seconds=8)
    assert sorted(r.host for r in spark.table(table).collect()) == ["h1", "h2", "h3"]
