"""Daily weather observation jobs.

A NULL ``qflag`` marks a reading that passed quality checks.  Element names and station
ids are compared exactly.  Temperatures are stored in tenths of a degree; ranges are
compared as integers and divided by ten last, so ties are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import top_ties
from quarry.sources import sinks
from quarry.sources.paths import output_path, staged
from quarry.sources.tables import read_table


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations, read with their fixed schema."""
    return read_table(spark, data_dir, "weather_daily")


def weather_etl(spark: SparkSession, data_dir: str, out: str | None = None,
                country: str = "CA") -> DataFrame:
    """Quality-checked daily maxima of one country's stations in degrees, as gzip JSON."""
    path = output_path(spark, out, "weather_etl")
    rows = (load_observations(spark, data_dir)
            .where(F.col("qflag").isNull() & F.col("station").startswith(country)
                   & (F.col("observation") == "TMAX"))
            .select("station", "date", (F.col("value") / 10).alias("tmax")))
    sinks.write_json(rows, path, compression="gzip")
    return spark.read.schema("station STRING, date STRING, tmax DOUBLE").json(path)


def daily_spans(observations: DataFrame) -> DataFrame:
    """(date, station, span): highest less lowest checked reading of a day, in tenths."""
    readings = observations.where(F.col("qflag").isNull()
                                  & F.col("observation").isin("TMAX", "TMIN"))
    value = F.col("value").cast("bigint")
    return readings.groupBy("date", "station").agg((F.max(value) - F.min(value)).alias("span"))


def widest_daily_ranges(observations: DataFrame) -> DataFrame:
    """(date, station, range) of the stations with the widest range on each day."""
    widest = top_ties(daily_spans(observations), ["date"], "span")
    return widest.select("date", "station", (F.col("span") / 10).alias("range"))


def _write_ranges(ranges: DataFrame, path: str) -> DataFrame:
    ranges = staged(ranges, "temperature_ranges").orderBy("date", "station")
    sinks.write_csv(ranges, path)
    return ranges


def temp_range(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stations with the widest temperature range each day, as headerless CSV."""
    ranges = widest_daily_ranges(load_observations(spark, data_dir))
    return _write_ranges(ranges, output_path(spark, out, "temp_range"))


# One Spark SQL statement over the registered ``observations`` view.
WIDEST_RANGE_STATEMENT = """
WITH readings AS (
  SELECT date, station, value FROM observations
  WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')),
spans AS (
  SELECT date, station, max(CAST(value AS BIGINT)) - min(CAST(value AS BIGINT)) AS span
  FROM readings
  GROUP BY date, station),
widest AS (
  SELECT date, max(span) AS span FROM spans GROUP BY date)
SELECT s.date, s.station, s.span / 10 AS range
FROM spans s LEFT SEMI JOIN widest w ON s.date = w.date AND s.span = w.span
"""


def temp_range_sql(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """``temp_range`` computed by one SQL statement over the ``observations`` view."""
    load_observations(spark, data_dir).createOrReplaceTempView("observations")
    ranges = spark.sql(WIDEST_RANGE_STATEMENT)
    return _write_ranges(ranges, output_path(spark, out, "temp_range_sql"))


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: mean TMAX and TMIN (degrees), PRCP total (mm), days."""
    good = load_observations(spark, data_dir).where(F.col("qflag").isNull())
    obs, value = F.col("observation"), F.col("value")
    return good.groupBy("station", F.substring("date", 1, 6).alias("month")).agg(
        (F.avg(F.when(obs == "TMAX", value)) / 10).alias("tmax_avg"),
        (F.avg(F.when(obs == "TMIN", value)) / 10).alias("tmin_avg"),
        (F.sum(F.when(obs == "PRCP", value.cast("bigint"))) / 10).alias("prcp_total"),
        F.count_distinct("date").alias("days"))


def station_yearly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widest temperature range within one day, per station and year, in degrees."""
    spans = daily_spans(load_observations(spark, data_dir))
    return spans.groupBy("station", F.substring("date", 1, 4).alias("year")).agg(
        (F.max("span") / 10).alias("range"))


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and value range per (element, quality flag); NULL flag is its own group."""
    return load_observations(spark, data_dir).groupBy("observation", "qflag").agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


# --- the same results in plain SQL over the raw ``weather_daily`` table ----------------

CANADIAN_DAILY_MAXIMA_SQL = """
SELECT station, date, value / 10 AS tmax FROM weather_daily
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""

WIDEST_DAILY_RANGE_SQL = """
WITH s AS (SELECT date, station, max(value) - min(value) AS span FROM weather_daily
           WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN') GROUP BY date, station)
SELECT date, station, span / 10 AS range FROM s
WHERE span = (SELECT max(span) FROM s s2 WHERE s2.date = s.date)
ORDER BY date, station
"""

STATION_YEAR_WIDEST_DAY_SQL = """
WITH s AS (SELECT date, station, max(value) - min(value) AS span FROM weather_daily
           WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN') GROUP BY date, station)
SELECT station, substr(date, 1, 4) AS year, max(span) / 10 AS range FROM s GROUP BY 1, 2
"""

STATION_MONTH_SUMMARY_SQL = """
SELECT station, substr(date, 1, 6) AS month,
       avg(CASE WHEN observation = 'TMAX' THEN value END) / 10 AS tmax_avg,
       avg(CASE WHEN observation = 'TMIN' THEN value END) / 10 AS tmin_avg,
       sum(CASE WHEN observation = 'PRCP' THEN value END) / 10 AS prcp_total,
       count(DISTINCT date) AS days
FROM weather_daily WHERE qflag IS NULL GROUP BY 1, 2
"""

ELEMENT_FLAG_REPORT_SQL = """
SELECT observation, qflag, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value
FROM weather_daily GROUP BY observation, qflag
"""
