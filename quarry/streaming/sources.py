"""Streaming sources.

``table_stream`` reads a folder (or file) of Parquet files as an append-only stream: each
micro-batch takes the files that appeared since the last one, and the checkpoint records
which files were consumed, so a restart neither loses nor repeats input.
``kafka_stream`` offers the same interface over a Kafka topic; it needs the Kafka connector
on the classpath, which this library does not ship.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import KNOWN_SCHEMAS, table_path


def _is_single_local_file(path: str) -> bool:
    scheme = urlparse(path).scheme
    return scheme in ("", "file") and os.path.isfile(urlparse(path).path or path)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` as its files appear.

    A table stored as a folder of Parquet files is watched as that folder.  A table
    stored as one local file is watched through its parent folder, filtered to that
    file's name.
    """
    reader = spark.readStream.schema(KNOWN_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_single_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, path: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files dropped into ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Messages of a Kafka topic as (msg_id, topic, arrived, value), value as bytes.

    ``msg_id`` is derived from partition and offset, which identify a message uniquely.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).load())
    msg_id = (F.col("partition").cast("bigint") * F.lit(1 << 40)) + F.col("offset")
    return raw.select(msg_id.alias("msg_id"), "topic",
                      F.col("timestamp").cast("timestamp_ntz").alias("arrived"), "value")
