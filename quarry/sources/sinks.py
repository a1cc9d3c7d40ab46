"""Writers.  Every writer replaces the target folder (mode overwrite) unless noted.

Writers never collect to the driver: each task writes its own part file, and the output
commit protocol makes a re-run after a lost executor produce the same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, line: Column | str = "value") -> None:
    """One text line per row; ``line`` is the rendered line."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("overwrite").text(path)


def write_json(df: DataFrame, path: str, compression: str | None = None) -> None:
    """JSON lines, optionally compressed (``gzip``)."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV; blanks around a value are part of it."""
    (df.write.mode("overwrite").option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet, optionally in one folder per value of the ``partition_by`` columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_routed(df: DataFrame, path: str, route: Column, name: str = "route",
                 fmt: str = "json") -> None:
    """Route rows to several outputs in one pass: ``route`` names each row's output.

    Rows land in ``<path>/<name>=<route>/``; one scan of the input feeds every output,
    and each task writes at most one file per route.
    """
    (df.withColumn(name, route)
       .write.mode("overwrite").partitionBy(name).format(fmt).save(path))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Even out skewed input into exactly ``n`` partitions of near-equal size.

    Round-robin repartitioning ignores the data's keys, so a hot key or one huge input
    file cannot make one output file larger than the others.
    """
    return df.repartition(n)
