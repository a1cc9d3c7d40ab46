"""Batch least-squares fit per topic over the whole message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.streaming.points import counting_points, fit_columns


def xy_batch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, n, beta, alpha) over every counting delivery of the message table."""
    points = counting_points(read_table(spark, data_dir, "xy_messages"))
    return points.groupBy("topic").agg(*fit_columns(F.col("x"), F.col("y")))


# --- the same results in plain SQL over the raw ``xy_messages`` table ------------------

COUNTING_POINTS_SQL = r"""
SELECT msg_id, topic, CAST(f[1] AS DOUBLE) AS x, CAST(f[2] AS DOUBLE) AS y
FROM (SELECT msg_id, topic, string_split(decode(value), ' ') AS f FROM xy_messages)
WHERE len(f) >= 2
  AND regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
"""

FIT_PER_TOPIC_SQL = f"""
SELECT topic, count(x) AS n,
       CASE WHEN max(x) > min(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN max(x) > min(x) THEN regr_intercept(y, x) END AS alpha
FROM ({COUNTING_POINTS_SQL}) GROUP BY topic
"""

FIT_OF_FIRST_TOPIC_SQL = f"""
SELECT count(x) AS n,
       CASE WHEN max(x) > min(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN max(x) > min(x) THEN regr_intercept(y, x) END AS alpha
FROM ({COUNTING_POINTS_SQL}) WHERE topic = 'xy-1'
"""

SUMS_OF_FIRST_TOPIC_SQL = f"""
SELECT count(x) AS n, sum(x) AS sum_x, sum(y) AS sum_y, sum(x * y) AS sum_xy,
       sum(x * x) AS sum_xx
FROM ({COUNTING_POINTS_SQL}) WHERE topic = 'xy-1'
"""

UNIQUE_MESSAGES_SQL = """
SELECT DISTINCT msg_id, topic, arrived, decode(value) AS value FROM xy_messages
"""
