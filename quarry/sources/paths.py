"""Where jobs put their outputs and intermediate tables.

Every job takes an explicit output location.  When none is given it uses a fresh folder
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so intermediate
tables survive the loss of an executor and nothing lands on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared root for the output ``name``."""
    return f"{shared_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, out: str | None, name: str) -> str:
    """``out`` when the caller chose a location, otherwise a fresh shared folder."""
    return out.rstrip("/") if out else fresh_path(spark, name)


def staged(df, name: str):
    """Write ``df`` to a fresh shared folder and return it read back.

    For a result that several later steps read: they read the written table instead of
    recomputing ``df`` from its inputs, and the lineage is cut there.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
