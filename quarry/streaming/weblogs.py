"""Streaming web-log jobs: continuous loading into the keyed log table, running totals.

``log_stream_load`` appends each micro-batch into its own ``batch=<id>`` folder of the
table, with ids '<batch>-<n>' that are unique across the table and identical when Spark
replays a batch, so replays overwrite rather than duplicate.  The table is registered in
the catalog over that folder, partitioned by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.parsing import hour_of, parse_access_log
from quarry.sources import keyed
from quarry.sources.paths import output_path
from quarry.streaming.points import final_updates, start_updates
from quarry.streaming.runner import run_stream, write_batch
from quarry.streaming.sources import table_stream

DEFAULT_TABLE = "weblogs.access_log_stream"
LOG_SCHEMA = "id STRING, host STRING, datetime TIMESTAMP_NTZ, path STRING, bytes BIGINT"
LOG_COLUMNS = ["id", "host", "datetime", "path", "bytes"]


def create_log_table(spark: SparkSession, table: str, out: str) -> None:
    """Register ``table``, keyed by (host, id), over the batches in ``out/table``."""
    folder = f"{out}/table"
    if "." in table:
        keyed.ensure_namespace(spark, table.split(".")[0])
    # An empty batch makes the folder exist before the first lines arrive.
    spark.createDataFrame([], LOG_SCHEMA).write.mode("overwrite").parquet(f"{folder}/batch=-1")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({LOG_SCHEMA}, batch BIGINT) USING parquet "
              f"PARTITIONED BY (batch) LOCATION {keyed.quoted_text(folder)} "
              "TBLPROPERTIES ('quarry.key' = 'host,id')")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def start_log_load(lines: DataFrame, out: str, table: str, available_now: bool = True,
                   seconds: float | None = None) -> StreamingQuery:
    """Append the parsed rows of a stream of (line) rows to ``table``, stored in ``out``.

    The table exists before the stream starts, and each batch can be read from it as soon
    as the batch is written.
    """
    create_log_table(lines.sparkSession, table, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ident = F.concat_ws("-", F.lit(str(batch_id)),
                            F.monotonically_increasing_id().cast("string"))
        keyed.append_to_table(batch.select(ident.alias("id"), *batch.columns),
                              f"{out}/table", "batch", batch_id, ["host", "id"])
        batch.sparkSession.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (batch = {batch_id})")

    return run_stream(parse_access_log(lines), f"{out}/_checkpoint", sink,
                      available_now=available_now, seconds=seconds)


def log_stream_load(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE,
                    out: str | None = None, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Append parsed log lines from the line stream into keyed table ``table``.

    Calling again with the same ``out`` resumes from the recorded progress: lines already
    loaded are neither lost nor loaded twice.  Returns the table.
    """
    path = out or keyed.table_folder(spark, table)
    start_log_load(table_stream(spark, data_dir, "access_lines", max_files_per_trigger),
                   path, table)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*LOG_COLUMNS)


def stream_log_bytes_per_host(spark: SparkSession, data_dir: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running requests and bytes per host; each batch emits the hosts it changed.

    Returns the final totals: the latest emitted row of every host.
    """
    path = output_path(spark, out, "stream_log_bytes_per_host")
    lines = table_stream(spark, data_dir, "access_lines", max_files_per_trigger)
    start_updates(host_totals(lines), path)
    return final_updates(spark, path, ["host"]).select("host", "requests", "total_bytes")


def host_totals(lines: DataFrame) -> DataFrame:
    """Streaming requests and total bytes per host of a stream of (line) rows."""
    rows = parse_access_log(lines)
    return rows.groupBy("host").agg(F.count(F.lit(1)).alias("requests"),
                                    F.try_sum("bytes").alias("total_bytes"))


def hourly_errors(lines: DataFrame) -> DataFrame:
    """Streaming requests, client errors and server errors per hour of (line) rows.

    There is no lateness limit: a line counts for its hour whenever it arrives.
    """
    status = F.col("status")
    return parse_access_log(lines, status=True).groupBy(
        hour_of(F.col("datetime")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"))


def stream_hourly_errors(spark: SparkSession, data_dir: str, seconds: float | None = None,
                         out: str | None = None, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Failing requests per hour of the log; each batch emits the hours it changed.

    The job reads everything there is, or watches the log for ``seconds``.  Calling again
    with the same ``out`` goes on from the recorded progress.  Returns the latest counts.
    """
    path = output_path(spark, out, "stream_hourly_errors")
    lines = table_stream(spark, data_dir, "access_lines", max_files_per_trigger)
    # An empty batch gives the result its columns when no line has arrived yet.
    counts = hourly_errors(lines)
    write_batch(spark.createDataFrame([], counts.schema), f"{path}/updates", -1)
    start_updates(counts, path, available_now=seconds is None, seconds=seconds)
    return final_updates(spark, path, ["hour"]).select(
        "hour", "requests", "client_errors", "server_errors")
