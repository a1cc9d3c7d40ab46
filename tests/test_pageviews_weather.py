# Every row built in this module (comments, log lines, page counts, messages,
# readings, orders) is made up for the tests.
import gzip
import os

from quarry.plans import pageviews, weather
from tests.oracle import assert_same
from tests.tables import write_table

F12 = "/data/pagecounts-20160801-120003.gz"
F13 = "/data/pagecounts-20160801-130000.gz"


def test_hourly_jobs_follow_the_worked_example(spark, tmp_path):
    data = str(tmp_path / "data")
    lines = ["en A 5 10", "en B 5 10", "en Main_Page 99 1", "en Special:X 50 1", "fr C 70 1",
             "en special:y 3 1", "EN Big 500 1", "en.b Big 500 1", "en  Dbl 900 1",
             "en Cr 800 1\r", "en Neg -5 1", "en Three 4", "en A 5 10", "",
             "en \"Foo 5 10", "en Bar 7 3000000000", "en Huge 99999999999999999999 1"]
    write_table(spark, data, "pagecount_lines", [(F12, l) for l in lines] + [(F13, "en B 2 1")])
    assert [tuple(r) for r in pageviews.hourly_max_views(spark, data).collect()] == \
        [("20160801-12", 7), ("20160801-13", 2)]
    assert [tuple(r) for r in pageviews.hourly_top_page(spark, data).collect()] == \
        [("20160801-12", "Bar", 7), ("20160801-13", "B", 2)]
    out = str(tmp_path / "top")
    top = [tuple(r) for r in pageviews.hourly_top_pages(spark, data, out).collect()]
    assert top == [("20160801-12", "Bar", 7), ("20160801-13", "B", 2)]
    assert any(f.startswith("part-") for f in os.listdir(out))
    parsed = pageviews.pagecount_parse(spark, data, str(tmp_path / "parsed"))
    titles = {r.title: (r.views, r.bytes) for r in parsed.collect()}
    assert titles['"Foo'] == (5, 10) and titles["Bar"] == (7, 3000000000)
    assert "Huge" not in titles and "Dbl" not in titles and "Cr" not in titles
    quarantine = pageviews.pagecount_quarantine(spark, str(tmp_path / "parsed"))
    assert parsed.count() + quarantine.count() == len(lines) + 1


def test_pagecount_jobs_on_odd_rows(spark, odd):
    assert_same(pageviews.hourly_top_pages(spark, odd), odd, pageviews.HOURLY_TIED_TOP_PAGES_SQL)
    assert_same(pageviews.hourly_top_page(spark, odd), odd, pageviews.HOURLY_TOP_PAGE_SQL)
    assert_same(pageviews.language_daily_views(spark, odd), odd,
                pageviews.LANGUAGE_DAY_TOTALS_SQL)


def obs(station, date, element, value, qflag=None):
    return (station, date, element, value, None, qflag, None, None)


def test_weather_etl_and_ranges(spark, tmp_path):
    data = str(tmp_path / "data")
    write_table(spark, data, "weather_daily", [
        obs("CA1", "d1", "TMAX", 53), obs("CA1", "d1", "TMAX", 99, "I"),
        obs("US1", "d1", "TMAX", 10), obs("CA1", "d1", "TMIN", 1), obs("CA1", "d1", "tmax", 7)])
    out = str(tmp_path / "etl")
    assert [tuple(r) for r in weather.weather_etl(spark, data, out).collect()] == \
        [("CA1", "d1", 5.3)]
    assert all(f.endswith(".json.gz") for f in os.listdir(out) if f.startswith("part-"))
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    assert b'"tmax":5.3' in gzip.open(os.path.join(out, part)).read()

    data2 = str(tmp_path / "data2")
    write_table(spark, data2, "weather_daily", [
        obs("A", "1", "TMAX", 100), obs("A", "1", "TMIN", -20), obs("B", "1", "TMAX", 120),
        obs("B", "1", "TMIN", 0), obs("A", "2", "TMAX", 70), obs("A", "2", "TMAX", 70),
        obs("C", "2", "TMAX", 500, "X"), obs("C", "2", "TMIN", -500, "X"),
        obs("C", "2", "PRCP", 900)])
    expected = [("1", "A", 12.0), ("1", "B", 12.0), ("2", "A", 0.0)]
    assert [tuple(r) for r in weather.temp_range(spark, data2).collect()] == expected
    assert [tuple(r) for r in weather.temp_range_sql(spark, data2).collect()] == expected


def test_yearly_monthly_and_quality_summaries(spark, tmp_path):
    data = str(tmp_path)
    write_table(spark, data, "weather_daily", [
        obs("A", "20160101", "TMAX", 100), obs("A", "20160101", "TMIN", -20),
        obs("A", "20160102", "TMAX", 250), obs("A", "20160102", "TMIN", 200),
        obs("A", "20160102", "TMIN", 200), obs("A", "20160102", "TMIN", 200),
        obs("A", "20160102", "TMIN", -900, "X"),
        obs("A", "20170101", "TMAX", 5), obs("B", "20160201", "PRCP", 12)])

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    # The widest single day, not the span of the whole year.
    assert rows(weather.station_yearly_range(spark, data)) == [("A", "2016", 12.0),
                                                               ("A", "2017", 0.0)]
    months = {(r.station, r.month): tuple(r)[2:]
              for r in weather.weather_monthly_summary(spark, data).collect()}
    assert months == {("A", "201601"): (17.5, 14.5, None, 2),
                      ("A", "201701"): (0.5, None, None, 1),
                      ("B", "201602"): (None, None, 1.2, 1)}
    report = {(r.observation, r.qflag): tuple(r)[2:]
              for r in weather.weather_quality_report(spark, data).collect()}
    assert report == {("TMAX", None): (3, 5, 250), ("TMIN", None): (4, -20, 200),
                      ("TMIN", "X"): (1, -900, -900), ("PRCP", None): (1, 12, 12)}


def test_weather_jobs_on_odd_rows(spark, odd):
    assert_same(weather.station_yearly_range(spark, odd), odd,
                weather.STATION_YEAR_WIDEST_DAY_SQL)
    assert_same(weather.temp_range(spark, odd), odd, weather.WIDEST_DAILY_RANGE_SQL)
    assert_same(weather.weather_monthly_summary(spark, odd), odd,
                weather.STATION_MONTH_SUMMARY_SQL)
    assert_same(weather.weather_quality_report(spark, odd), odd, weather.ELEMENT_FLAG_REPORT_SQL)
