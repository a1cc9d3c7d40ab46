"""Visits, trends, failing requests and changed comments on hand-worked rows."""

# Every row built in this module is made up for the tests.
from datetime import datetime

import pytest

from quarry import schemas
from quarry.plans import comments, pageviews, weblogs
from quarry.streaming import weblogs as stream_weblogs
from tests.tables import comment_row, write_table


def _line(time, host="h", status=200, size=10):
    return (f'{host} - - [{time} -0400] "GET /a HTTP/1.1" {status} {size}', "f")


def test_visits_end_at_long_pauses_only(spark, tmp_path):
    data = str(tmp_path)
    write_table(spark, data, "access_lines", [
        _line("01/Jul/2018:10:30:00"), _line("01/Jul/2018:10:00:00"), _line("01/Jul/2018:11:00:01"),
        _line("01/Jul/2018:23:50:00", "H"), _line("02/Jul/2018:00:10:00", "H"),
        _line("02/Jul/2018:00:10:00", "H")])
    found = sorted(tuple(r) for r in weblogs.host_visits(spark, data).collect())
    assert found == [
        ("H", datetime(2018, 7, 1, 23, 50), datetime(2018, 7, 2, 0, 10), 3, 30),
        ("h", datetime(2018, 7, 1, 10), datetime(2018, 7, 1, 10, 30), 2, 20),
        ("h", datetime(2018, 7, 1, 11, 0, 1), datetime(2018, 7, 1, 11, 0, 1), 1, 10)]
    assert weblogs.host_visits(spark, data, gap=0).count() == 5


def test_hourly_errors_go_on_from_kept_progress(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_table(spark, data, "access_lines", [
        _line("01/Jul/2018:10:00:00", status=404), _line("01/Jul/2018:10:59:59", status=500),
        _line("01/Jul/2018:11:00:00", status=399), ("bad", "f")])

    def counts(**options):
        return {tuple(r) for r in stream_weblogs.stream_hourly_errors(
            spark, data, out=out, **options).collect()}

    ten, eleven = datetime(2018, 7, 1, 10), datetime(2018, 7, 1, 11)
    assert counts() == {(ten, 2, 1, 1), (eleven, 1, 0, 0)}
    assert counts() == {(ten, 2, 1, 1), (eleven, 1, 0, 0)}
    late = spark.createDataFrame([_line("01/Jul/2018:10:00:00", status=499)], schemas.ACCESS_LINES)
    late.write.mode("append").parquet(f"{data}/access_lines.parquet")
    assert counts(seconds=12) == {(ten, 3, 2, 1), (eleven, 1, 0, 0)}


def test_trending_articles_include_ties(spark, tmp_path):
    data = str(tmp_path)
    write_table(spark, data, "pagecount_lines", [
        (f"x/pagecounts-201607{day}-050000.gz", f"en {title} {views} 1") for day, title, views in [
            (30, "A", 5), (30, "B", 9), (31, "A", 3), (31, "A", 5), (31, "B", 10), (31, "C", 3),
            (31, "Main_Page", 99)]] + [("x/pagecounts-20160802-050000.gz", "en D 7 1")])
    found = [tuple(r) for r in pageviews.trending_articles(spark, data, n=1).collect()]
    assert found == [("20160731", "A", 8, 5, 3), ("20160731", "C", 3, 0, 3)]


def test_comment_changes_leave_out_equal_recrawls(spark):
    def crawls(*rows):
        return spark.createDataFrame(list(rows), schemas.COMMENTS)

    stored = crawls(comment_row("c1", "s", 5), comment_row("c2", "s", None))
    new = comment_row("c3", "s", 1, retrieved_on=9)
    batch = crawls(comment_row("c1", "s", 7), comment_row("c2", "s", None, retrieved_on=9), new, new)
    found = comments.comment_changes(stored, batch)
    assert "retrieved_on" not in found.columns
    assert sorted((r.change, r.id, r.score) for r in found.collect()) == [
        ("changed", "c1", 7), ("new", "c3", 1)]


def test_page_rank_is_the_same_with_sliced_hubs(spark):
    from quarry.operators.ranking import page_rank

    edges = spark.createDataFrame([(1, k) for k in range(2, 9)] + [(k, 1) for k in range(2, 6)],
                                  "source long, node long")
    nodes = spark.range(1, 9).toDF("node")
    whole, sliced = ({r.node: r["rank"] for r in page_rank(nodes, edges, slice_edges=n).collect()}
                     for n in (1000, 2))
    assert sliced == pytest.approx(whole, rel=1e-9) and sum(whole.values()) == pytest.approx(1)
