"""Round trips through the sinks and raw readers."""

# Every row built in this module (comments, log lines, page counts, messages,
# readings, orders) is made up for the tests.

import gzip
import os

from pyspark.sql import functions as F

from quarry.functions.formatting import delimited, json_array
from quarry.functions.parsing import parse_access_log
from quarry.plans import pageviews, weather
from quarry.sources import raw, sinks
from quarry.sources.tables import read_csv, read_json_lines, read_text


def test_sink_and_source_round_trips(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 1.5, None), ('q"x', -2.0, "z")],
                               "s STRING, d DOUBLE, n STRING")
    sinks.write_csv(df, str(tmp_path / "csv"))
    assert sorted(read_csv(spark, str(tmp_path / "csv"), "s STRING, d DOUBLE, n STRING")
                  .collect()) == sorted(df.collect())
    sinks.write_json(df, str(tmp_path / "json"), compression="gzip")
    assert sorted(read_json_lines(spark, str(tmp_path / "json"), "s STRING, d DOUBLE, n STRING")
                  .collect()) == sorted(df.collect())
    sinks.write_text(df, str(tmp_path / "text"), delimited(F.col("s"), F.col("d")))
    assert sorted(r.value for r in read_text(spark, str(tmp_path / "text")).collect()) == \
        sorted(["a,b\t1.5", 'q"x\t-2.0'])


def test_json_array_rows(spark):
    df = spark.createDataFrame([("news", 2.0, 3)], "s STRING, a DOUBLE, n INT")
    assert df.select(json_array(F.col("s"), F.col("a"), F.col("n"))).first()[0] == \
        '["news",2.0,3]'


def test_page_counts_from_gzip_files_take_the_hour_from_the_name(spark, tmp_path):
    folder = tmp_path / "pagecounts"
    folder.mkdir()
    with gzip.open(folder / "pagecounts-20160801-120003.gz", "wt") as f:
        f.write('en A 5 10\nen "Foo 9 3000000000\nfr C 70 1\n')
    with gzip.open(folder / "pagecounts-20160801-130000.gz", "wt") as f:
        f.write("en B 2 1\n")
    lines = raw.pagecount_files(spark, str(folder))
    rows = pageviews.english_articles(
        pageviews.parse_pagecount_lines(lines).where("valid").select(*pageviews.PARSED_COLUMNS))
    got = sorted((r.hour, r.title, r.views, r.bytes) for r in rows.collect())
    assert got == [("20160801-12", '"Foo', 9, 3000000000), ("20160801-12", "A", 5, 10),
                   ("20160801-13", "B", 2, 1)]


def test_observations_from_csv_and_logs_from_text(spark, tmp_path):
    (tmp_path / "obs.csv").write_text(
        "A,1,TMAX,100,,,C,\nA,1,TMIN,-20,,,C,0800\nB,1,TMAX,120,,I,C,\nB,1,TMIN,0,,,C,\n")
    ranges = weather.widest_daily_ranges(raw.observations_csv(spark, str(tmp_path / "obs.csv")))
    assert [tuple(r) for r in ranges.collect()] == [("1", "A", 12.0)]
    log = tmp_path / "logs"
    log.mkdir()
    (log / "access.log").write_text(
        'h1 - - [01/Jul/2018:00:00:01 -0400] "GET /a HTTP/1.0" 200 10\nbad line\n')
    parsed = parse_access_log(raw.access_log_files(spark, str(log)))
    assert [(r.host, r.bytes) for r in parsed.collect()] == [("h1", 10)]
    assert os.path.basename(raw.access_log_files(spark, str(log)).first().file_name) == \
        "access.log"


def test_gzip_inputs_are_spread_over_slots(spark, tmp_path):
    folder = tmp_path / "gz"
    folder.mkdir()
    with gzip.open(folder / "pagecounts-20160801-120000.gz", "wt") as f:
        f.write("".join(f"en T{i} {i} 1\n" for i in range(2000)))
    lines = raw.pagecount_files(spark, str(folder))
    assert lines.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert lines.count() == 2000
    plain = tmp_path / "plain"
    plain.mkdir()
    (plain / "a.txt").write_text("1: 2\n")
    assert raw.adjacency_text(spark, str(plain)).count() == 1
