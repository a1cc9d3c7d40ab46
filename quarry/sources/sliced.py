"""Catalog tables in slices: ranges of the key, each of which can be replaced by itself.

Every slice is a partition of the table with a folder of its own.  A changed slice is written
to a new folder and its partition is then pointed there.  The files of all other slices stay as
they are, readers see a slice before or after the change, and a stop in between leaves every
slice whole, so the same change can be made again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.keyed import ensure_namespace, quoted_name, table_folder

SLICE = "slice"


def _write(df: DataFrame, key: str, path: str) -> None:
    df.sortWithinPartitions(SLICE, key).write.partitionBy(SLICE).parquet(path)


def _cut(df: DataFrame, key: str, count: int, first: int = 0) -> DataFrame:
    return df.repartitionByRange(count, key).withColumn(SLICE, F.spark_partition_id() + F.lit(first))


def store_slices(df: DataFrame, table: str, key: str, slices: int | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` in about ``slices`` ranges of ``key``; return it read back.

    By default there are as many slices as the session has shuffle partitions.
    """
    spark = df.sparkSession
    count = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_namespace(spark, table.split(".")[0])
    path = table_folder(spark, table)
    _write(_cut(df, key, count), key, path)
    columns = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
    spark.sql(f"DROP TABLE IF EXISTS {quoted_name(table)}")
    spark.sql(f"CREATE TABLE {quoted_name(table)} ({columns}, {SLICE} INT) USING parquet "
              f"PARTITIONED BY ({SLICE}) LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {quoted_name(table)}")
    return spark.table(table)


def replace_slices(changed: DataFrame, added: DataFrame, table: str, key: str) -> None:
    """Put ``changed``, whole slices with their number, and ``added`` rows into ``table``.

    Added rows get slices of their own, so they change no stored file.
    """
    spark = changed.sparkSession
    name, path = quoted_name(table), table_folder(spark, table)
    last = spark.table(table).agg(F.max(SLICE)).first()[0]
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _write(changed.repartition(SLICE), key, f"{path}/changed")
    _write(_cut(added, key, count, -1 if last is None else last + 1), key, f"{path}/added")
    for part, statement in (("added", "ADD IF NOT EXISTS PARTITION ({0}) LOCATION '{1}'"),
                            ("changed", "PARTITION ({0}) SET LOCATION '{1}'")):
        schema = f"`{key}` bigint, {SLICE} int"
        written = spark.read.schema(schema).parquet(f"{path}/{part}").select(SLICE).distinct()
        for row in written.collect():  # no more than there are slices
            place = f"{SLICE}={row[0]}"
            spark.sql(f"ALTER TABLE {name} " + statement.format(place, f"{path}/{part}/{place}"))
    spark.catalog.refreshTable(table)
