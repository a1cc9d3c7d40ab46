"""Loading folders of raw files into the typed tables that the jobs read.

A raw folder holds ``comments`` (JSON lines), ``weather`` (headerless CSV) and ``pagecounts``
(plain or gzip text, the hour in each file's name).  Every file may be compressed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.sources import raw, sinks
from quarry.sources.paths import output_path
from quarry.sources.tables import read_csv, read_table, table_path


def raw_observations(spark: SparkSession, path: str) -> DataFrame:
    """Weather observations whose texts may hold any character; an empty text is NULL."""
    rows = read_csv(spark, path, schemas.OBSERVATIONS, line_breaks=True)
    return rows.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c)
                         for c, t in rows.dtypes])


def raw_pagecounts(spark: SparkSession, path: str) -> DataFrame:
    """Lines of page-view files with the base name of their file."""
    return raw.pagecount_files(spark, path).select(
        F.url_decode(F.replace(F.substring_index("file_name", "/", -1), F.lit("+"), F.lit("%2B")))
        .alias("file_name"), "line")


# Table -> its folder of raw files and their reader.
RAW_TABLES = {
    "comment_dump": ("comments", raw.comments_json),
    "weather_daily": ("weather", raw_observations),
    "pagecount_lines": ("pagecounts", raw_pagecounts),
}


def filled_columns(table: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, rows, filled): how many rows have a value, per column."""
    counts = table.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count(c).alias(c) for c in table.columns])
    return counts.unpivot("_rows", table.columns, "column_name", "filled").select(
        F.lit(name).alias("table_name"), "column_name", F.col("_rows").alias("rows"), "filled")


def raw_import(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the raw files under ``data_dir`` into tables under ``out``, replacing those there.

    Jobs can then run with ``out`` as their data folder.  Returns what was loaded, per column.
    """
    path = output_path(spark, out, "raw_import")
    for name, (folder, reader) in RAW_TABLES.items():
        sinks.write_parquet(reader(spark, f"{data_dir.rstrip('/')}/{folder}"), table_path(path, name))
    return reduce(DataFrame.unionByName, [
        filled_columns(read_table(spark, path, name), name) for name in RAW_TABLES])
