"""Raw files become typed tables with their texts unchanged."""

# Every row built in this module is made up for the tests.
import gzip
import json

from quarry.plans import imports
from quarry.plans.comments import subreddit_average
from quarry.sources.tables import read_table


def test_raw_files_become_tables(spark, tmp_path):
    raw, out = tmp_path / "raw", str(tmp_path / "tables")
    for folder in ("comments", "weather", "pagecounts"):
        (raw / folder).mkdir(parents=True)
    body = ' a "quote", \\ and\r\nbreaks \u00e9'
    (raw / "comments" / "day1.json").write_text("\n".join(json.dumps(r) for r in [
        {"id": "c1", "subreddit": " pics ", "score": 3, "body": body},
        {"id": "c1", "subreddit": " pics ", "score": 3, "body": body}, {"id": "c2", "score": None}]))
    (raw / "weather" / "2016.csv").write_bytes(
        b'CA1,20160101,TMAX,-5,,,S,0700\n" a ""b""\r\n",20160101,TMIN,7,"",G,,\n')
    for hour in ("00", "01"):
        with gzip.open(raw / "pagecounts" / f"pagecounts-20160801-{hour}0000.gz", "wb") as f:
            f.write("en Z\u00fcrich 5 9\nen cut 1 2\r\n".encode())
    report = {(r.table_name, r.column_name): (r.rows, r.filled)
              for r in imports.raw_import(spark, str(raw), out).collect()}
    assert report["comment_dump", "subreddit"] == (3, 2)
    assert report["comment_dump", "ups"] == (3, 0)
    assert report["weather_daily", "mflag"] == (2, 0)
    assert report["weather_daily", "qflag"] == (2, 1)
    assert report["pagecount_lines", "line"] == (4, 4)
    assert [r.body for r in read_table(spark, out, "comment_dump").orderBy("id").collect()] == [
        body, body, None]
    assert {(r.station, r.value) for r in read_table(spark, out, "weather_daily").collect()} == {
        ("CA1", -5), (' a "b"\r\n', 7)}
    assert sorted(tuple(r) for r in read_table(spark, out, "pagecount_lines").collect()) == [
        (f"pagecounts-20160801-{hour}0000.gz", line)
        for hour in ("00", "01") for line in ("en Z\u00fcrich 5 9", "en cut 1 2\r")]
    assert {tuple(r) for r in subreddit_average(spark, out).collect()} == {(" pics ", 3.0), (None, None)}
