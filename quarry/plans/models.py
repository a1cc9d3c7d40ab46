"""Shared pieces of the MLlib jobs: reproducible splits and model storage."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import keyed

SPLIT_SEED = 40
TRAIN_SHARE = 0.75
_BUCKETS = 1 << 20


def is_training(key: list[str], seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> Column:
    """True for rows on the training side of a split decided by a hash of ``key``.

    Unlike ``randomSplit`` the side of a row depends only on its key and the seed, not
    on partitioning or row order, so repeated rows land on the same side and a rerun
    gives the same split.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(_BUCKETS))
    return h < F.lit(int(share * _BUCKETS))


def split_by_key(df: DataFrame, key: list[str], seed: int = SPLIT_SEED,
                 share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """(training, validation) rows of ``df``, about ``share`` of them for training."""
    side = is_training(key, seed, share)
    return df.where(side), df.where(~side)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing anything at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """A fitted pipeline saved by ``save_model``."""
    return PipelineModel.load(path)


def model_folder(spark: SparkSession, path: str | None, name: str) -> str:
    """``path`` when the caller chose one, otherwise a new folder beside the catalog's tables."""
    return path.rstrip("/") if path else keyed.table_folder(spark, f"models.{name}")


def remember_model(spark: SparkSession, name: str, path: str, source: str) -> None:
    """Note in table ``models.<name>`` where the model trained on files in state ``source`` is."""
    table = f"models.{name}"
    keyed.replace_keyed_table(spark.createDataFrame([(path,)], "path string"), table, ["path"],
                              keyed.table_folder(spark, table), 1, source)


def remembered_model(spark: SparkSession, name: str, source: str) -> str | None:
    """Where the latest model ``name`` is, if it was trained on files in state ``source``."""
    if keyed.loaded_from(spark, f"models.{name}", source):
        return spark.table(f"models.{name}").first().path
    return None
