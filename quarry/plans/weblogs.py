"""Web server log jobs.

Lines are parsed by one whole-line pattern (host, wall-clock time, path, bytes); lines
that do not match are dropped.  ``load_logs`` stores the parsed rows as a catalog table
keyed by (host, id), range-clustered by that key; the "stored" jobs read that table back,
so a lookup of one host prunes files by the Parquet statistics of ``host``.  One crawler
host writes a large share of the lines: per-host aggregates are partially aggregated
in each task, and range clustering splits the hot host over several files.  Byte totals
are exact 64-bit sums taken with ``try_sum``: a total that would overflow is NULL for its
group instead of failing the whole job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import hour_of, parse_access_log
from quarry.operators.relational import top_n_ties
from quarry.operators.stats import correlation
from quarry.sources import keyed
from quarry.sources.paths import staged
from quarry.sources.tables import read_table, table_path

DEFAULT_TABLE = "weblogs.access_log"
LOG_KEY = ["host", "id"]
SIZES_TABLE = "weblogs.path_sizes"
SKETCH_SIZE = 4000


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(host, datetime, path, bytes) of every matching line, repeats kept."""
    return parse_access_log(read_table(spark, data_dir, "access_lines"))


def with_row_ids(rows: DataFrame, run_id: str | None = None) -> DataFrame:
    """Prefix every row with a table-unique string id.

    The id is '<run>-<n>' where ``n`` comes from ``monotonically_increasing_id``: unique
    per row within one write, stable when a lost task is recomputed from the same input
    split, and different for identical lines.
    """
    run = run_id or uuid.uuid4().hex[:16]
    ident = F.concat_ws("-", F.lit(run), F.monotonically_increasing_id().cast("string"))
    return rows.select(ident.alias("id"), *rows.columns)


def _log_files(spark: SparkSession, data_dir: str) -> str:
    return keyed.source_state(spark, table_path(data_dir, "access_lines"))


def load_logs(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE,
              out: str | None = None) -> DataFrame:
    """Parse the log lines and replace keyed table ``table`` with them.

    Creates the namespace when missing.  Returns the loaded table:
    id, host, datetime, path, bytes.
    """
    path = out or keyed.table_folder(spark, table)
    rows = with_row_ids(parsed_logs(spark, data_dir))
    return keyed.replace_keyed_table(rows, table, LOG_KEY, path, source=_log_files(spark, data_dir)).select(
        "id", "host", "datetime", "path", "bytes")


def stored_logs(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE,
                rebuild: bool = False) -> DataFrame:
    """The log table that ``load_logs`` stored from ``data_dir``.

    It is loaded first when it is missing or the log files are others or have changed
    since, or on ``rebuild``.
    """
    if rebuild or not keyed.loaded_from(spark, table, _log_files(spark, data_dir)):
        load_logs(spark, data_dir, table)
    return spark.table(table)


def busiest_host(logs: DataFrame) -> str | None:
    """The host with most requests (smallest name among ties)."""
    top = (logs.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "host").limit(1).collect())
    return top[0]["host"] if top else None


def traffic_of_host(logs: DataFrame, host: str) -> DataFrame:
    """One row: host, requests, nonzero_requests, total_bytes (0, 0, 0 when absent)."""
    rows = logs.where(F.col("host") == F.lit(host))
    return rows.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("bytes") > 0).alias("nonzero_requests"),
        F.when(F.count(F.lit(1)) == 0, F.lit(0).cast("bigint")).otherwise(F.try_sum("bytes"))
        .alias("total_bytes"),
    ).select(F.lit(host).alias("host"), "requests", "nonzero_requests", "total_bytes")


def host_traffic(spark: SparkSession, data_dir: str, host: str | None = None,
                 table: str = DEFAULT_TABLE, rebuild: bool = False) -> DataFrame:
    """Request count, non-empty request count and total bytes of one host.

    Read from the stored log table (see ``stored_logs``).  Without a ``host`` the busiest
    host of the table is reported.
    """
    logs = stored_logs(spark, data_dir, table, rebuild)
    return traffic_of_host(logs, host if host is not None else busiest_host(logs))


def bytes_per_host(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE,
                   rebuild: bool = False) -> DataFrame:
    """Total bytes served to every host, read from the stored log table."""
    logs = stored_logs(spark, data_dir, table, rebuild)
    return logs.groupBy("host").agg(F.try_sum("bytes").alias("total_bytes"))


def request_bytes_correlation(logs: DataFrame) -> DataFrame:
    """Pearson r and r2 across hosts of (requests, total bytes)."""
    per_host = logs.groupBy("host").agg(F.count(F.lit(1)).alias("x"),
                                        F.sum(F.col("bytes").cast("double")).alias("y"))
    return correlation(per_host, "x", "y")


def log_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation across hosts between request count and total bytes."""
    return request_bytes_correlation(parsed_logs(spark, data_dir))


def log_correlation_stored(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE,
                           rebuild: bool = False) -> DataFrame:
    """``log_correlation`` read from the stored log table."""
    return request_bytes_correlation(stored_logs(spark, data_dir, table, rebuild))


def daily_path_sizes(logs: DataFrame) -> DataFrame:
    """(path, day, requests, sizes): a quantile sketch of the response bytes per path and day.

    Sketches merge, and with ``SKETCH_SIZE`` the rank of a quantile stays within 0.5 % however
    many are merged.  Up to about that many responses a sketch holds them all.
    """
    return logs.groupBy("path", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.kll_sketch_agg_bigint("bytes", F.lit(SKETCH_SIZE)).alias("sizes"))


def path_size_percentiles(spark: SparkSession, data_dir: str, first_day: str | None = None,
                          last_day: str | None = None, table: str = SIZES_TABLE,
                          rebuild: bool = False) -> DataFrame:
    """Requests, median and 99th percentile of response bytes per path, from one day to another.

    Answered from the stored daily summaries, both days included.  These are made first when they
    are missing or the log files are others or have changed since, or on ``rebuild``.
    """
    files = _log_files(spark, data_dir)
    if rebuild or not keyed.loaded_from(spark, table, files):
        keyed.replace_keyed_table(daily_path_sizes(parsed_logs(spark, data_dir)), table,
                                  ["day", "path"], keyed.table_folder(spark, table), source=files)
    days = spark.table(table)
    if first_day is not None:
        days = days.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        days = days.where(F.col("day") <= F.lit(last_day).cast("date"))
    merged = days.groupBy("path").agg(
        F.sum("requests").alias("requests"),
        F.kll_merge_agg_bigint("sizes", F.lit(SKETCH_SIZE)).alias("sizes"))
    return merged.select("path", "requests", *[
        F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)).alias(name)
        for q, name in ((0.5, "p50"), (0.99, "p99"))])


def host_traffic_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0
                          ) -> DataFrame:
    """Hosts sent far more or fewer bytes than their number of requests suggests.

    ``score`` is a host's distance from the least-squares line of bytes on requests over
    all hosts, in standard errors; hosts beyond ``threshold`` either way are returned.
    There are none with fewer than three hosts, equal request counts, or all on the line.
    """
    x, y = F.col("requests"), F.col("_bytes")
    hosts = staged(parsed_logs(spark, data_dir).groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.try_sum("bytes").alias("total_bytes"),
        F.sum(F.col("bytes").cast("double")).alias("_bytes")), "host_totals")
    line = hosts.where(y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"),
        F.max(y).alias("top"), F.regr_slope(y, x).alias("slope")).first()
    if line["n"] < 3 or line["slope"] is None:
        return hosts.select("host", "requests", "total_bytes", F.lit(0.0).alias("score")).limit(0)
    residual = (y - line["y"]) - (x - line["x"]) * line["slope"]
    squares = hosts.agg(F.sum(residual * residual)).first()[0]
    error = (squares / (line["n"] - 2)) ** 0.5
    on_line = error <= 1e-9 * line["top"]
    score = residual / F.lit(1.0 if on_line else error)
    return hosts.select("host", "requests", "total_bytes", score.alias("score")).where(
        (F.abs("score") > threshold) & F.lit(not on_line))


def hourly_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and distinct hosts per hour (wall-clock hour of the line)."""
    logs = parsed_logs(spark, data_dir)
    return logs.groupBy(hour_of(F.col("datetime")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.try_sum("bytes").alias("total_bytes"),
        F.count_distinct("host").alias("hosts"))


def top_paths(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most requested paths (plus ties with the n-th), with bytes."""
    per_path = parsed_logs(spark, data_dir).groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"), F.try_sum("bytes").alias("total_bytes"))
    return top_n_ties(per_path, "requests", n).orderBy(F.desc("requests"), "path")


def host_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per host per calendar day (wall-clock date of the line)."""
    logs = parsed_logs(spark, data_dir)
    return logs.groupBy("host", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.try_sum("bytes").alias("total_bytes"))


def host_visits(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Visits of each host: its requests, split wherever it pauses for over ``gap`` seconds.

    Requests in one slot of at most ``gap`` seconds always belong to the same visit, so
    they are first aggregated per slot, in every task.  What is put in order per host is
    then a few rows a day, also for a host that sends most of the requests.
    """
    time = F.col("datetime")
    second = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    slots = parsed_logs(spark, data_dir).groupBy(
        "host", F.to_date(time).alias("_day"), F.floor(second / max(gap, 1)).alias("_slot")).agg(
        F.min(time).alias("started"), F.max(time).alias("ended"),
        F.count(F.lit(1)).alias("requests"), F.try_sum("bytes").alias("total_bytes"))
    in_order = Window.partitionBy("host").orderBy("started")
    pause = F.col("started") - F.lag("ended").over(in_order)
    # The first slot has none before it; requests without a valid time are a visit of their own.
    begins = F.coalesce(pause > F.make_dt_interval(secs=F.lit(gap)), F.lit(True))
    numbered = slots.withColumn("_begins", begins.cast("int")).withColumn(
        "_visit", F.sum("_begins").over(in_order))
    return numbered.groupBy("host", "_visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("requests").alias("requests"), F.try_sum("total_bytes").alias("total_bytes")
    ).drop("_visit")


# --- the same results in plain SQL over the raw ``access_lines`` table -----------------

PARSED_ACCESS_LOG_SQL = r"""
SELECT regexp_extract(line, '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$', 1)
         AS host,
       strptime(regexp_extract(line, '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$', 2),
                '%d/%b/%Y:%H:%M:%S') AS datetime,
       regexp_extract(line, '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$', 3)
         AS path,
       CAST(regexp_extract(line, '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$', 4)
         AS BIGINT) AS bytes
FROM access_lines
WHERE regexp_full_match(line, '(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)')
"""

BUSIEST_HOST_TRAFFIC_SQL = f"""
WITH l AS ({PARSED_ACCESS_LOG_SQL}),
h AS (SELECT host FROM l GROUP BY host ORDER BY count(*) DESC, host LIMIT 1)
SELECT h.host, count(l.host) AS requests, count(l.host) FILTER (WHERE l.bytes > 0)
         AS nonzero_requests,
       CAST(coalesce(sum(l.bytes), 0) AS BIGINT) AS total_bytes
FROM h LEFT JOIN l ON l.host = h.host GROUP BY h.host
"""

BYTES_PER_HOST_SQL = f"""
SELECT host, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM ({PARSED_ACCESS_LOG_SQL})
GROUP BY host
"""

REQUESTS_BYTES_CORRELATION_SQL = f"""
WITH h AS (SELECT host, count(*)::DOUBLE AS x, sum(bytes)::DOUBLE AS y
           FROM ({PARSED_ACCESS_LOG_SQL}) GROUP BY host),
c AS (SELECT CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0
                  THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r FROM h)
SELECT r, r * r AS r2 FROM c
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', datetime) AS hour, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT host) AS hosts
FROM ({PARSED_ACCESS_LOG_SQL}) GROUP BY 1
"""

MOST_REQUESTED_PATHS_SQL = f"""
WITH p AS (SELECT path, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
           FROM ({PARSED_ACCESS_LOG_SQL}) GROUP BY path)
SELECT path, requests, total_bytes FROM p
WHERE requests >= (SELECT min(requests)
                   FROM (SELECT requests FROM p ORDER BY requests DESC LIMIT 20))
ORDER BY requests DESC, path
"""

REQUESTS_AND_BYTES_PER_HOST_SQL = f"""
SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({PARSED_ACCESS_LOG_SQL}) GROUP BY host
"""

HOST_DAY_TRAFFIC_SQL = f"""
SELECT host, CAST(datetime AS DATE) AS day, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({PARSED_ACCESS_LOG_SQL}) GROUP BY 1, 2
"""

HALF_HOUR_VISITS_SQL = f"""
WITH l AS (SELECT *, coalesce(datetime - lag(datetime) OVER w > INTERVAL 30 MINUTE, true) AS b
           FROM ({PARSED_ACCESS_LOG_SQL}) WINDOW w AS (PARTITION BY host ORDER BY datetime)),
v AS (SELECT *, sum(b::INT) OVER (PARTITION BY host ORDER BY datetime
                                  RANGE UNBOUNDED PRECEDING) AS visit FROM l)
SELECT host, min(datetime) AS started, max(datetime) AS ended, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM v GROUP BY host, visit
"""

HOURLY_ERRORS_SQL = f"""
SELECT date_trunc('hour', datetime) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM ({PARSED_ACCESS_LOG_SQL.replace("AS host,", r"""AS host,
       TRY_CAST(regexp_extract(line, '" (\d+) \d+$', 1) AS BIGINT) AS status,""")}) GROUP BY 1
"""
