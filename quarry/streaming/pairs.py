"""Points of two stream topics, matched in time.

Each batch stores its points by day.  It then matches anew the days that its points can change,
against everything stored so far, and writes the pairs in which a new point takes part.  A late
point is therefore matched like any other, and a pair that it improves is written again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.parsing import parse_xy
from quarry.sources.paths import output_path
from quarry.streaming.points import delivery_salt, unique_messages
from quarry.streaming.runner import latest_updates, run_stream, write_batch
from quarry.streaming.sources import table_stream

# Time is cut into this many slices per matching distance; one task matches a slice.
SLICES = 60
POINT = "msg_id BIGINT, topic STRING, arrived TIMESTAMP_NTZ, x DOUBLE, y DOUBLE, day DATE, batch BIGINT"


def micros(time: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, whatever the session's zone."""
    seconds = F.datediff(time, F.lit("1970-01-01")).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def latest_before(left: DataFrame, right: DataFrame, within: int) -> DataFrame:
    """(time, match): for each distinct ``time`` of ``left``, the latest row of ``right``.

    ``right`` has ``time`` and a struct ``match``; of rows with the same time the largest counts.
    It may be up to ``within`` earlier (times are whole numbers), or at the same time.

    Rows with the same time are reduced to one first.  A slice of time also gets the last row of
    each slice before it that is near enough, so slices are matched on their own.
    """
    width = max(1, within // SLICES)
    reach = within // width + 1
    piece = F.floor(F.col("time") / width)
    rows = right.groupBy("time").agg(F.max("match").alias("match")).withColumn("slice", piece)
    last = rows.groupBy("slice").agg(F.max(F.struct("time", "match")).alias("last")).select(
        "last.*", F.explode(F.sequence(F.col("slice") + 1, F.col("slice") + reach)).alias("slice"))
    asked = left.select("time").distinct().withColumn("slice", piece)
    found = F.struct(F.col("time").alias("at"), "match")
    events = rows.unionByName(last).select("slice", "time", found.alias("found"), F.lit(False).alias("asks")).unionByName(
        asked.select("slice", "time", F.lit(True).alias("asks")), allowMissingColumns=True)
    before = F.last("found", ignorenulls=True).over(Window.partitionBy("slice").orderBy("time", "asks").rowsBetween(
        Window.unboundedPreceding, 0))
    return events.withColumn("found", before).where("asks").where(
        F.col("time") - F.col("found.at") <= within).select("time", "found.match")


def match_points(points: DataFrame, left: str, right: str, within: int) -> DataFrame:
    """Pairs of each point of topic ``left`` with the latest of ``right`` up to ``within`` seconds earlier.

    ``points`` has msg_id, topic, arrived, x, y and batch, one row per message.
    """
    timed = points.withColumn("time", micros(F.col("arrived")))
    asked = timed.where(F.col("topic") == left)
    rows = timed.where(F.col("topic") == right).select("time", F.struct("msg_id", "x", "y", "batch").alias("match"))
    return asked.join(latest_before(asked, rows, within * 1_000_000), "time").select(
        F.col("msg_id").alias("left_id"), F.col("match.msg_id").alias("right_id"),
        F.col("x").alias("left_x"), F.col("y").alias("left_y"),
        F.col("match.x").alias("right_x"), F.col("match.y").alias("right_y"),
        F.greatest("batch", "match.batch").alias("changed"))


def start_topic_pairs(messages: DataFrame, out: str, left: str, right: str, within: int,
                      available_now: bool = True) -> StreamingQuery:
    """Write the new and changed pairs of each batch of ``messages`` to ``out/pairs``."""
    # Kept with the messages' own columns, so that each message counts once.
    wanted = unique_messages(messages.where(F.col("topic").isin(left, right)))
    ok, x, y = parse_xy(F.col("value"))
    points = wanted.where(ok).select("msg_id", "topic", "arrived", x.alias("x"), y.alias("y"),
                                     F.to_date("arrived").alias("day"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = f"{out}/points"
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{stored}/batch={batch_id}")
        # A batch that was stored and then stopped runs again, so later folders are left out.
        known = spark.read.schema(POINT).option("basePath", stored).parquet(stored).where(F.col("batch") <= batch_id)
        new_days = [r.day for r in known.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        near = range(-(within // 86400) - 1, within // 86400 + 2)
        days = sorted({day + timedelta(days=k) for day in new_days for k in near})
        pairs = match_points(known.where(F.col("day").isin(days)), left, right, within)
        write_batch(pairs.where(F.col("changed") == batch_id).drop("changed"), f"{out}/pairs", batch_id)

    return run_stream(points, f"{out}/_checkpoint", sink, available_now=available_now)


def stream_topic_pairs(spark: SparkSession, data_dir: str, left: str = "xy-1", right: str = "xy-5",
                       within: int = 60, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each point of topic ``left`` with the point of ``right`` that arrived last before it.

    At most ``within`` seconds lie between them.  Called again with the same ``out``, it goes on
    where it stopped.
    """
    path = output_path(spark, out, "stream_topic_pairs")
    messages = table_stream(spark, data_dir, "xy_messages", max_files_per_trigger)
    start_topic_pairs(messages.withColumn("_salt", delivery_salt()), path, left, right, within)
    return latest_updates(spark.read.parquet(f"{path}/pairs"), ["left_id"])


# --- the same result in plain SQL over the raw ``xy_messages`` table (DuckDB dialect) -------

POINTS_PAIRED_IN_TIME_SQL = r"""
WITH p AS (
  SELECT DISTINCT msg_id, topic, arrived, CAST(f[1] AS DOUBLE) AS x, CAST(f[2] AS DOUBLE) AS y
  FROM (SELECT *, string_split(decode(value), ' ') AS f FROM xy_messages)
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
SELECT l.msg_id AS left_id, r.msg_id AS right_id, l.x AS left_x, l.y AS left_y, r.x AS right_x, r.y AS right_y
FROM p l JOIN p r ON r.arrived BETWEEN l.arrived - INTERVAL 60 SECOND AND l.arrived
WHERE l.topic = 'xy-1' AND r.topic = 'xy-5'
QUALIFY row_number() OVER (PARTITION BY l.msg_id ORDER BY r.arrived DESC, r.msg_id DESC) = 1
"""
