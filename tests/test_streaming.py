"""Streaming jobs: the final state must not depend on batching, stops or restarts."""

# Every row built in this module (comments, log lines, page counts, messages,
# readings, orders) is made up for the tests.

import datetime
import os

from pyspark.sql import functions as F

from quarry.plans import points, weblogs
from quarry.streaming import points as stream
from quarry.streaming import weblogs as stream_logs
from tests.oracle import assert_same

T0 = datetime.datetime(2020, 11, 12, 9, 0, 0)


def add_messages(spark, data, rows, part):
    """Append one more file of messages to the table folder."""
    df = spark.createDataFrame(
        [(i, topic, T0 + datetime.timedelta(seconds=i), text.encode()) for i, topic, text in rows],
        "msg_id BIGINT, topic STRING, arrived TIMESTAMP_NTZ, value BINARY")
    df.coalesce(1).write.mode("append").parquet(os.path.join(data, "xy_messages.parquet"))


def test_regression_example_in_any_batching_with_restart(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    add_messages(spark, data, [(1, "xy-1", "1 3"), (2, "xy-1", "2 5")], 0)
    add_messages(spark, data, [(3, "xy-1", "bad"), (4, "xy-1", "3 7"), (4, "xy-1", "3 7")], 1)
    first = stream.stream_regression(spark, data, "xy-1", out, max_files_per_trigger=1).first()
    assert first.n == 4
    # A stop, new input, and a restart from the kept progress.
    add_messages(spark, data, [(5, "xy-1", "4 10"), (6, "xy-5", "9 9"), (7, "xy-1", "5,0 1")], 2)
    fit = stream.stream_regression(spark, data, "xy-1", out, max_files_per_trigger=1).first()
    # Repeated delivery of message 4 counts twice: points 1,3 2,5 3,7 3,7 4,10.
    xs, ys = [1, 2, 3, 3, 4], [3, 5, 7, 7, 10]
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    beta = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    assert fit.n == 5 and abs(fit.beta - beta) < 1e-9 and abs(fit.alpha - (my - beta * mx)) < 1e-9
    batch = points.xy_batch_fit(spark, data).where("topic = 'xy-1'").first()
    assert batch.n == fit.n and abs(batch.beta - fit.beta) < 1e-9


def test_worked_regression_example(spark, tmp_path):
    data = str(tmp_path / "data")
    add_messages(spark, data, [(1, "t", "1 3"), (2, "t", "2 5"), (3, "t", "bad"), (4, "t", "3 7"),
                               (5, "t", "4 10")], 0)
    fit = stream.stream_regression(spark, data, "t").first()
    assert fit.n == 4 and abs(fit.beta - 2.3) < 1e-9 and abs(fit.alpha - 0.5) < 1e-9
    single = str(tmp_path / "single")
    add_messages(spark, single, [(1, "t", "2 3"), (2, "t", "2 5")], 0)
    fit = stream.stream_regression(spark, single, "t").first()
    assert fit.n == 2 and fit.beta is None and fit.alpha is None


def test_parse_and_dedup_survive_restarts(spark, tmp_path):
    data, parse_out, dedup_out = (str(tmp_path / p) for p in ("data", "parse", "dedup"))
    msgs = [(1, "a", "1.5e1 2"), (2, "a", " 1 2"), (3, "a", "1,5 2"), (4, "a", "-3 +4 extra"),
            (5, "a", ""), (6, "a", "7")]
    add_messages(spark, data, msgs[:3], 0)
    stream.stream_parse_xy(spark, data, parse_out)
    stream.stream_message_dedup(spark, data, dedup_out)
    add_messages(spark, data, msgs[3:] + [msgs[0]], 1)
    pts = stream.stream_parse_xy(spark, data, parse_out)
    assert sorted(tuple(r) for r in pts.collect()) == \
        [(1, "a", 15.0, 2.0), (1, "a", 15.0, 2.0), (4, "a", -3.0, 4.0)]
    bad = stream.stream_quarantine(spark, parse_out)
    assert pts.count() + bad.count() == 7
    unique = stream.stream_message_dedup(spark, data, dedup_out)
    assert sorted(r.msg_id for r in unique.collect()) == [1, 2, 3, 4, 5, 6]


def test_stream_jobs_equal_batch_sql(spark, sf001, tmp_path):
    assert_same(stream.stream_regression_per_topic(spark, sf001), sf001, points.FIT_PER_TOPIC_SQL)
    assert_same(stream.stream_running_sums(spark, sf001), sf001, points.SUMS_OF_FIRST_TOPIC_SQL)
    assert_same(stream_logs.stream_log_bytes_per_host(spark, sf001), sf001,
                weblogs.REQUESTS_AND_BYTES_PER_HOST_SQL)


def test_log_stream_load_resumes_without_loss_or_repeats(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    folder = os.path.join(data, "access_lines.parquet")
    ok = '{} - - [01/Jul/2018:10:20:30 -0400] "GET /a HTTP/1.0" 200 {}'
    first = [(ok.format("h1", 5), "f1"), (ok.format("h1", 5), "f1"), ("junk", "f1")]
    spark.createDataFrame(first, "line STRING, file_name STRING").coalesce(1) \
        .write.mode("append").parquet(folder)
    stream_logs.log_stream_load(spark, data, "test_stream.logs", out)
    spark.createDataFrame([(ok.format("h2", 7), "f2")], "line STRING, file_name STRING") \
        .coalesce(1).write.mode("append").parquet(folder)
    table = stream_logs.log_stream_load(spark, data, "test_stream.logs", out)
    rows = table.collect()
    assert sorted((r.host, r.bytes) for r in rows) == [("h1", 5), ("h1", 5), ("h2", 7)]
    assert len({r.id for r in rows}) == 3
    assert table.where(F.col("datetime").isNull()).count() == 0


def test_invalid_utf8_is_replaced_not_fatal(spark, tmp_path):
    data = str(tmp_path / "data")
    df = spark.createDataFrame(
        [(1, "t", T0, bytearray(b"1 \xff 2")), (2, "t", T0, bytearray(b"3 4")),
         (3, "t", T0, bytearray(b"\xc3\xa9 5"))],
        "msg_id BIGINT, topic STRING, arrived TIMESTAMP_NTZ, value BINARY")
    df.coalesce(1).write.parquet(os.path.join(data, "xy_messages.parquet"))
    pts = points.xy_batch_fit(spark, data).first()
    assert pts.n == 1
    unique = {r.msg_id: r.value for r in stream.stream_message_dedup(spark, data).collect()}
    assert unique == {1: "1 � 2", 2: "3 4", 3: "é 5"}


def test_dedup_of_a_message_delivered_very_often(spark, tmp_path):
    data = str(tmp_path / "data")
    rows = [(7 if i % 3 == 0 else i, "t", f"{i} {i}") for i in range(3000)]
    add_messages(spark, data, rows[:1500], 0)
    out = str(tmp_path / "out")
    stream.stream_message_dedup(spark, data, out)
    add_messages(spark, data, rows[1500:], 1)
    unique = stream.stream_message_dedup(spark, data, out).collect()
    ids = [r.msg_id for r in unique]
    assert len(ids) == len(set(ids)) == len({r[0] for r in rows})
    late = stream.stream_message_dedup(spark, data, str(tmp_path / "late"))
    assert late.count() == len({r[0] for r in rows})


def test_host_totals_resume_after_a_stop(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    folder = os.path.join(data, "access_lines.parquet")
    ok = '{} - - [01/Jul/2018:10:20:30 -0400] "GET /a HTTP/1.0" 200 {}'

    def add(rows):
        spark.createDataFrame(rows, "line STRING, file_name STRING").coalesce(1) \
            .write.mode("append").parquet(folder)

    add([(ok.format("h1", 5), "f"), (ok.format("h2", 1), "f"), ("junk", "f")])
    first = {r.host: (r.requests, r.total_bytes)
             for r in stream_logs.stream_log_bytes_per_host(spark, data, out).collect()}
    assert first == {"h1": (1, 5), "h2": (1, 1)}
    add([(ok.format("h1", 7), "g"), (ok.format("h3", 0), "g")])
    again = {r.host: (r.requests, r.total_bytes)
             for r in stream_logs.stream_log_bytes_per_host(spark, data, out).collect()}
    assert again == {"h1": (2, 12), "h2": (1, 1), "h3": (1, 0)}
