"""Keyed tables in the Spark catalog, stored as Parquet.

Parquet has no primary key, so a key is a layout plus a rule:

* the writer reduces its input to what the key allows (callers dedupe first where the
  key must be unique) and range-clusters rows by the key, so every file covers a narrow
  key range and a lookup by key skips other files and row groups through Parquet
  min/max statistics.  Range partitioning samples the key distribution, so one hot key
  value is spread over several files instead of landing in one task;
* the key columns are recorded in the table properties (``quarry.key``);
* without a chosen folder, a table's files go to its namespace's own location, and the
  property ``quarry.source`` tells which input files the table was loaded from;
* an upsert writes the merged table to a new folder and then repoints the catalog
  table at it, so readers never see a half-written table and re-running the same
  batch after a stop gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import upsert_by_key


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace (database) if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def quoted_name(table: str) -> str:
    """A table name as SQL, each part in backquotes."""
    return ".".join(f"`{part}`" for part in table.split("."))


def quoted_text(value: str) -> str:
    """``value`` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def table_folder(spark: SparkSession, table: str) -> str:
    """A new folder for the files of ``table`` inside its namespace's location."""
    namespace, _, name = table.rpartition(".")
    namespace = namespace or spark.catalog.currentDatabase()
    ensure_namespace(spark, namespace)
    location = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
    return f"{location}/{name}-{uuid.uuid4().hex[:12]}"


def source_state(spark: SparkSession, *paths: str) -> str:
    """The input folders and a digest of the names, sizes and times of their files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    # Without its content, a file is only listed and not read.
    found = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(
        F.count("h"), F.bit_xor("h")).first()
    return " ".join([*paths, *map(str, found)])


def loaded_from(spark: SparkSession, table: str, source: str) -> bool:
    """Whether ``table`` exists and was loaded from files in the state ``source``."""
    if not spark.catalog.tableExists(table):
        return False
    properties = spark.sql(f"SHOW TBLPROPERTIES {quoted_name(table)}").collect()
    return {p["key"]: p["value"] for p in properties}.get("quarry.source") == source


def write_clustered(df: DataFrame, path: str, key: list[str], partitions: int | None = None,
                    finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write ``df`` to ``path`` range-clustered and sorted by ``key``.

    Spark computes ``df`` twice: first to sample its keys, then to move its rows.  Costly
    columns that are no keys belong in ``finish``, which gets the sorted rows once.
    """
    clustered = (df.repartitionByRange(partitions, *key) if partitions
                 else df.repartitionByRange(*key))
    rows = clustered.sortWithinPartitions(*key)
    (finish(rows) if finish else rows).write.mode("overwrite").parquet(path)


def replace_keyed_table(df: DataFrame, table: str, key: list[str], path: str,
                        partitions: int | None = None, source: str = "",
                        finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Replace catalog table ``table`` (``namespace.name``) with ``df`` stored at ``path``.

    The new rows are written to ``path`` first.  An existing table with the same columns
    is then repointed at it, so readers switch from the old rows to the new ones at once
    and a stop before the switch leaves the old table; otherwise the table is created
    (or re-created with the new columns).  ``source`` is the ``source_state`` of the
    rows' files, for ``loaded_from``; ``finish`` is that of ``write_clustered``.  Returns the
    table as read back.
    """
    spark = df.sparkSession
    namespace = table.split(".")[0] if "." in table else None
    if namespace:
        ensure_namespace(spark, namespace)
    write_clustered(df, path, key, partitions, finish)
    written = spark.read.parquet(path).schema
    if spark.catalog.tableExists(table) and spark.table(table).schema == written:
        spark.sql(f"ALTER TABLE {quoted_name(table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quoted_name(table)}")
        spark.catalog.createTable(table, path=path, source="parquet")
    spark.sql(f"ALTER TABLE {quoted_name(table)} SET TBLPROPERTIES "
              f"('quarry.key' = '{','.join(key)}', "
              f"'quarry.source' = {quoted_text(source)})")
    return spark.table(table)


def upsert_keyed_table(spark: SparkSession, table: str, updates: DataFrame, key: list[str],
                       path: str, partitions: int | None = None) -> DataFrame:
    """Merge ``updates`` into ``table``: an update replaces the stored row with its key.

    ``updates`` must hold at most one row per key.  The merged table is written to the
    new folder ``path``; only then is the catalog table repointed, so a stop before the
    switch leaves the old table intact and a re-run of the same batch is a no-op.
    """
    merged = upsert_by_key(spark.table(table), updates, key)
    write_clustered(merged, path, key, partitions)
    spark.sql(f"ALTER TABLE {quoted_name(table)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append_to_table(df: DataFrame, path: str, batch_column: str, batch_id: int,
                    key: list[str]) -> None:
    """Write one batch of rows into its own ``batch_column=batch_id`` folder of ``path``.

    The batch folder is replaced, not appended to, so replaying a batch after a failure
    (as a streaming sink may) leaves exactly one copy of its rows.
    """
    (df.sortWithinPartitions(*key)
       .write.mode("overwrite").parquet(f"{path}/{batch_column}={batch_id}"))
