"""Readers for the raw exchange formats, giving DataFrames in the shapes the jobs use.

The jobs read Parquet tables by default; these readers turn the raw formats (JSON
lines, headerless CSV, plain or gzip text files) into the same shapes, so every
transform in ``quarry.plans`` applies to them unchanged, for example
``weather.widest_daily_ranges(raw.observations_csv(spark, path))``.  Gzip files cannot
be split, so one large file would be read by one task; the text readers spread the
lines of gzip inputs over all task slots right after reading (``even_out``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.sources.tables import read_csv, read_json_lines, read_lines_with_file, read_text


def comments_json(spark: SparkSession, path: str) -> DataFrame:
    """Comment dump from JSON lines, with the fixed comment schema."""
    return read_json_lines(spark, path, schemas.COMMENTS).select(*schemas.COMMENT_COLUMNS)


def observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily weather observations from headerless CSV (empty fields read as NULL)."""
    return read_csv(spark, path, schemas.OBSERVATIONS)


def even_out(lines: DataFrame) -> DataFrame:
    """Round-robin the rows of gzip inputs over at least as many partitions as task slots.

    A gzip file is read by a single task however large it is; spreading its lines keeps
    the per-line work that follows (parsing, tokenizing) from running in that one task.
    Splittable inputs are returned unchanged.
    """
    files = lines.inputFiles()
    if not any(f.endswith(".gz") for f in files):
        return lines
    slots = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(max(slots, len(files)))


def pagecount_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line) of page-view count files; the hour is in each file's name."""
    return even_out(read_lines_with_file(spark, path))


def access_log_files(spark: SparkSession, path: str) -> DataFrame:
    """(line, file_name) of web server log files."""
    return even_out(read_lines_with_file(spark, path).select("line", "file_name"))


def adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an adjacency-list text file as ``line``."""
    return even_out(read_text(spark, path).select(F.col("value").alias("line")))


def text_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each line of the text files as one document ``text``."""
    return even_out(read_text(spark, path).select(F.col("value").alias("text")))


def colours_csv(spark: SparkSession, path: str) -> DataFrame:
    """Colour samples from headerless CSV rows R,G,B,word,confidence (ids generated)."""
    rows = read_csv(spark, path, "R INT, G INT, B INT, word STRING, confidence STRING")
    return rows.select(F.monotonically_increasing_id().alias("sample_id"), "R", "G", "B",
                       "word", "confidence")


def tmax_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily maximum temperature readings from headerless CSV."""
    return read_csv(spark, path, schemas.TMAX_READINGS)
