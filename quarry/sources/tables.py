"""Readers for the raw inputs.

The raw tables are stored one Parquet file (or folder) per table under a data folder.
``read_table`` applies a fixed schema where one is known so a drifting file never changes
column types silently; Parquet keeps column pruning and filter pushdown intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import schemas

KNOWN_SCHEMAS = {
    "comment_dump": schemas.COMMENTS,
    "pagecount_lines": schemas.PAGECOUNT_LINES,
    "weather_daily": schemas.OBSERVATIONS,
    "access_lines": schemas.ACCESS_LINES,
    "graph_lines": schemas.GRAPH_LINES,
    "xy_messages": schemas.XY_MESSAGES,
    "colour_samples": schemas.COLOUR_SAMPLES,
    "tmax_readings": schemas.TMAX_READINGS,
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` is stored under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               fixed_schema: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its fixed schema when one is known."""
    reader = spark.read
    if fixed_schema and name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain or gzip text files as ``value``; splittable inputs are split."""
    return spark.read.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines read with a fixed schema (no inference pass over the data)."""
    return spark.read.schema(schema).json(path)


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",",
             quote: str | None = None, line_breaks: bool = False) -> DataFrame:
    """Headerless CSV with a fixed schema; an empty field reads as NULL.

    With ``line_breaks``, quoted values may hold line breaks and doubled quotes; each file
    is then read by one task.  Carriage returns inside values stay as they are, unless the
    first line ends in one: then all lines do.
    """
    reader = spark.read.schema(schema).option("header", "false").option("sep", sep)
    if line_breaks:
        reader = (reader.option("multiLine", "true").option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
        first = spark.read.text(path, lineSep="\n").first()
        if not (first and first[0].endswith("\r") and first[0].count('"') % 2 == 0):
            reader = reader.option("lineSep", "\n")
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.csv(path)


def read_lines_with_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files tagged with the path of the file they came from.

    Only a line feed ends a line; a carriage return is part of its text.
    """
    return (spark.read.text(path, lineSep="\n")
            .selectExpr("_metadata.file_path AS file_name", "value AS line"))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than task slots over all slots.

    For CPU-heavy per-row work (regex tokenizing and parsing) on a small file that Spark
    reads as one split.  An input with at least as many splits as slots passes through
    unchanged; one with fewer is shuffled once.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
