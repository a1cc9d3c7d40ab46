"""Running streaming queries to completion with a durable checkpoint.

Every query writes through ``foreachBatch`` into a folder per micro-batch id
(``<out>/batch=<id>``), replacing that folder.  Spark may re-run a batch after a failure;
re-running it rewrites the same folder, so every batch's output exists exactly once.
The checkpoint (source progress and operator state) lives under the output folder, so
calling the job again with the same ``out`` resumes where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.relational import latest_by_key


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the folder of micro-batch ``batch_id`` under ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def run_stream(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
               output_mode: str = "append", available_now: bool = True,
               query_name: str | None = None, seconds: float | None = None
               ) -> StreamingQuery:
    """Start ``stream`` with ``sink`` per micro-batch; wait when ``available_now``.

    ``available_now`` processes everything present at start, in as many micro-batches
    as the source limits allow, then stops.  Otherwise the query runs for ``seconds``, or
    keeps running when that is None, and is returned to the caller.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    elif seconds is not None:
        query.awaitTermination(seconds)
        query.stop()
    return query


def latest_updates(updates: DataFrame, key: list[str]) -> DataFrame:
    """The most recent emitted row per ``key`` across all micro-batch folders."""
    if not key:
        updates = updates.withColumn("_all", F.lit(0))
        key = ["_all"]
    latest = latest_by_key(updates, key, ["batch"])
    return latest.drop("batch", "_all") if "_all" in latest.columns else latest.drop("batch")
