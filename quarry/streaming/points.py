"""Streaming jobs over '<x> <y>' messages: parsing, running sums and least-squares fits.

The running aggregates are Spark streaming aggregations: each micro-batch is partially
aggregated in its tasks and merged with the state store, so the work per batch is
proportional to the batch, never to the history.  State is one row per topic (or one
row), so no watermark is needed.  Malformed deliveries never count.

Each job has a ``start_*`` form that takes any message stream (the table's file stream,
or ``sources.kafka_stream``) and returns the running query, and a job form that runs the
table's stream to the end (available-now trigger) and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.parsing import parse_xy
from quarry.operators.stats import least_squares, running_sums
from quarry.sources.paths import output_path
from quarry.streaming.runner import latest_updates, run_stream, write_batch
from quarry.streaming.sources import table_stream

DEFAULT_TOPIC = "xy-1"


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD instead of failing the job
    (``decode`` raises on malformed input)."""
    return F.make_valid_utf8(value.cast("string"))


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with ``value`` decoded as UTF-8 text (invalid bytes replaced)."""
    return messages.select("msg_id", "topic", "arrived", utf8_text(F.col("value")).alias("text"))


def parsed_points(messages: DataFrame) -> DataFrame:
    """Messages with ``ok`` (counts as a point), ``x`` and ``y``."""
    text = decoded(messages)
    ok, x, y = parse_xy(F.col("text"))
    return text.select("msg_id", "topic", "text", ok.alias("ok"), x.alias("x"), y.alias("y"))


def counting_points(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """(msg_id, topic, x, y) of every counting delivery, optionally of one topic."""
    points = parsed_points(messages).where("ok")
    if topic is not None:
        points = points.where(F.col("topic") == F.lit(topic))
    return points.select("msg_id", "topic", "x", "y")


def fit_columns(x: Column, y: Column) -> list[Column]:
    """Aggregate expressions n, beta and alpha of the least-squares line of y on x."""
    n, beta, alpha = least_squares(x, y)
    return [n.alias("n"), beta.alias("beta"), alpha.alias("alpha")]


def _messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None):
    return table_stream(spark, data_dir, "xy_messages", max_files_per_trigger)


# --- parsing with quarantine ------------------------------------------------------------

def start_parse_xy(messages: DataFrame, out: str, available_now: bool = True
                   ) -> StreamingQuery:
    """Write points and malformed deliveries of ``messages`` under ``out`` per batch."""
    parsed = parsed_points(messages)

    def sink(batch: DataFrame, batch_id: int) -> None:
        routed = batch.select("msg_id", "topic", "x", "y", "text",
                              F.when(F.col("ok"), "points").otherwise("quarantine")
                              .alias("route"))
        (routed.write.mode("overwrite").partitionBy("route")
         .parquet(f"{out}/routed/batch={batch_id}"))

    return run_stream(parsed, f"{out}/_checkpoint", sink, available_now=available_now)


def stream_parse_xy(spark: SparkSession, data_dir: str, out: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Points of every counting delivery; malformed ones go to a quarantine output.

    Both outputs are written per micro-batch from one read of the batch, under
    ``<out>/routed/batch=<id>/route=points|quarantine``; ``stream_points`` and
    ``stream_quarantine`` read them back.
    """
    path = output_path(spark, out, "stream_parse_xy")
    start_parse_xy(_messages(spark, data_dir, max_files_per_trigger), path)
    return stream_points(spark, path)


def stream_points(spark: SparkSession, path: str) -> DataFrame:
    """Parsed points written by ``stream_parse_xy`` to ``path``."""
    rows = spark.read.parquet(f"{path}/routed")
    return rows.where(F.col("route") == "points").select("msg_id", "topic", "x", "y")


def stream_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Malformed deliveries (msg_id, raw text) written by ``stream_parse_xy``."""
    rows = spark.read.parquet(f"{path}/routed")
    return rows.where(F.col("route") == "quarantine").select("msg_id", F.col("text"))


# --- running aggregates -----------------------------------------------------------------

def start_updates(aggregated: DataFrame, out: str, available_now: bool = True,
                  seconds: float | None = None) -> StreamingQuery:
    """Run a streaming aggregate, writing the rows each batch changed to ``out/updates``.

    Without ``available_now`` it runs for ``seconds``, or until it is stopped.
    """
    return run_stream(aggregated, f"{out}/_checkpoint",
                      lambda batch, batch_id: write_batch(batch, f"{out}/updates", batch_id),
                      output_mode="update", available_now=available_now, seconds=seconds)


def final_updates(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """The latest emitted row per ``key`` written by ``start_updates`` to ``out``."""
    return latest_updates(spark.read.parquet(f"{out}/updates"), key)


def running_sums_of(messages: DataFrame, topic: str) -> DataFrame:
    """Streaming n, sum_x, sum_y, sum_xy, sum_xx of one topic's points."""
    return counting_points(messages, topic).agg(*running_sums(F.col("x"), F.col("y")))


def fit_of(messages: DataFrame, topic: str) -> DataFrame:
    """Streaming least-squares fit (n, beta, alpha) of one topic's points."""
    return counting_points(messages, topic).agg(*fit_columns(F.col("x"), F.col("y")))


def fit_per_topic(messages: DataFrame) -> DataFrame:
    """Streaming least-squares fit per topic."""
    return counting_points(messages).groupBy("topic").agg(*fit_columns(F.col("x"), F.col("y")))


def stream_running_sums(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                        out: str | None = None, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Running n, sum_x, sum_y, sum_xy, sum_xx of one topic; updated every batch."""
    path = output_path(spark, out, "stream_running_sums")
    start_updates(running_sums_of(_messages(spark, data_dir, max_files_per_trigger), topic),
                  path)
    return final_updates(spark, path, []).select("n", "sum_x", "sum_y", "sum_xy", "sum_xx")


def stream_regression(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                      out: str | None = None, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Running least-squares line (n, beta, alpha) through one topic's points."""
    path = output_path(spark, out, "stream_regression")
    start_updates(fit_of(_messages(spark, data_dir, max_files_per_trigger), topic), path)
    return final_updates(spark, path, []).select("n", "beta", "alpha")


def stream_regression_per_topic(spark: SparkSession, data_dir: str, out: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running least-squares line per topic; each batch emits the topics it changed."""
    path = output_path(spark, out, "stream_regression_per_topic")
    start_updates(fit_per_topic(_messages(spark, data_dir, max_files_per_trigger)), path)
    return final_updates(spark, path, ["topic"]).select("topic", "n", "beta", "alpha")


# --- deduplication ----------------------------------------------------------------------

# Copies of one message are first deduplicated within this many sub-keys, so a message
# delivered very many times is spread over that many tasks instead of one.
DEDUP_SPREAD = 1024


def delivery_salt(buckets: int = DEDUP_SPREAD) -> Column:
    """A per-delivery number for file streams: a hash of the file and the row's position
    in it, which differs between copies of a message and is the same when a batch is
    replayed."""
    position = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return F.pmod(position, F.lit(buckets))


def unique_messages(messages: DataFrame) -> DataFrame:
    """Each message of a stream once (value decoded as text).

    Every seen id is kept in the state store (sharded by id across tasks), so a message
    is passed on however late it arrives, and only once.

    When ``messages`` carries a ``_salt`` column (``delivery_salt``), copies are first
    deduplicated per (msg_id, _salt) and then per msg_id: the first step spreads a
    message delivered many times over many tasks, and the second sees at most one row
    per salt value for it.
    """
    salted = "_salt" in messages.columns
    text = messages.select("msg_id", "topic", "arrived",
                           utf8_text(F.col("value")).alias("value"),
                           *(["_salt"] if salted else []))
    if salted:
        text = text.dropDuplicates(["msg_id", "_salt"]).drop("_salt")
    return text.dropDuplicates(["msg_id"]).select("msg_id", "topic", "arrived", "value")


def start_message_dedup(messages: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Append each new message of ``messages`` once to ``out/messages``."""
    return run_stream(unique_messages(messages), f"{out}/_checkpoint",
                      lambda batch, batch_id: write_batch(batch, f"{out}/messages", batch_id),
                      available_now=available_now)


def stream_message_dedup(spark: SparkSession, data_dir: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each message once, however often it was delivered (see ``unique_messages``)."""
    path = output_path(spark, out, "stream_message_dedup")
    messages = _messages(spark, data_dir, max_files_per_trigger)
    start_message_dedup(messages.withColumn("_salt", delivery_salt()), path)
    return (spark.read.parquet(f"{path}/messages")
            .select("msg_id", "topic", "arrived", "value"))
