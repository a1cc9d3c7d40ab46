"""Daily maximum temperature model: features, training, scoring and forecasting.

Features are built by one function shared by training and scoring: the reading joined
to the same station's reading exactly one calendar day earlier (an equi-join on
(station, date - 1), so a day after a gap has no feature row).  The fitted pipeline
derives the day of year and assembles the vector itself, so the saved model scores
rows of (station, date, latitude, longitude, elevation[, yesterday_tmax]).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import latest_by_key, previous_day_join
from quarry.plans.models import (SPLIT_SEED, is_training, load_model, model_folder, remember_model,
                                 remembered_model, save_model)
from quarry.sources.keyed import source_state
from quarry.sources.tables import read_table, table_path

PLACE = ["latitude", "longitude", "elevation"]
FEATURES = ["day_of_year", *PLACE, "yesterday_tmax"]
FEATURES_NO_YESTERDAY = ["day_of_year", *PLACE]
FOREST = dict(numTrees=20, maxDepth=3, maxBins=32, seed=SPLIT_SEED)


def daily_readings(readings: DataFrame) -> DataFrame:
    """One row per (station, date) with a non-NULL tmax."""
    return readings.where(F.col("tmax").isNotNull()).dropDuplicates(["station", "date"])


def load_readings(spark: SparkSession, data_dir: str, table: str = "tmax_readings"
                  ) -> DataFrame:
    """Daily readings of ``table``: one row per (station, date) with a non-NULL tmax."""
    return daily_readings(read_table(spark, data_dir, table))


def with_yesterday(readings: DataFrame) -> DataFrame:
    """Readings that have the same station's reading one day earlier, as yesterday_tmax."""
    return previous_day_join(readings, "station", "date", {"tmax": "yesterday_tmax"})


def tmax_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the previous calendar day's tmax of the same station."""
    rows = with_yesterday(load_readings(spark, data_dir))
    return rows.select("station", "date", F.dayofyear("date").alias("day_of_year"), *PLACE,
                       "tmax", "yesterday_tmax")


def fit_tmax_model(train: DataFrame, features: list[str]) -> PipelineModel:
    """Random forest of tmax on ``features``; day_of_year is derived inside the model."""
    stages = [SQLTransformer(statement="SELECT *, dayofyear(date) AS day_of_year FROM __THIS__"),
              VectorAssembler(inputCols=features, outputCol="features"),
              RandomForestRegressor(featuresCol="features", labelCol="tmax", **FOREST)]
    return Pipeline(stages=stages).fit(train)


def score_columns(label: str = "tmax", prediction: str = "prediction",
                  where=None) -> list:
    """Aggregate expressions rmse and r2 of ``prediction`` against ``label``.

    One pass: rmse = sqrt(mean squared error), r2 = 1 - SSE / SST with SST the sum of
    squared deviations of the label, as MLlib's regression metrics define them.
    ``where`` restricts the rows scored.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    if where is not None:
        y, p = F.when(where, y), F.when(where, p)
    sse = F.sum((p - y) * (p - y))
    sst = F.var_pop(y) * F.count(y)
    return [F.sqrt(sse / F.count(y)).alias("rmse"),
            (F.lit(1.0) - F.try_divide(sse, sst)).alias("r2")]


def scores(predictions: DataFrame) -> tuple[float, float]:
    """(rmse, r2) of ``prediction`` against ``tmax``."""
    row = predictions.agg(*score_columns()).first()
    return row["rmse"], row["r2"]


def train(spark: SparkSession, data_dir: str, model_path: str | None, use_yesterday: bool
          ) -> tuple[DataFrame, str]:
    """Fit on the training side of the split, save to ``model_path`` and score the
    validation side; returns (scores, path).

    Without ``model_path`` the model is kept with the catalog's tables, where the jobs that
    need a model find it.
    """
    name = "tmax" if use_yesterday else "tmax_no_yesterday"
    source = source_state(spark, table_path(data_dir, "tmax_readings"))
    readings = load_readings(spark, data_dir)
    rows = with_yesterday(readings) if use_yesterday else readings
    # Fitting, scoring and counting all read the feature rows: build them once and keep
    # them (spilling to disk when memory is short) until the model is scored.
    rows = rows.withColumn("_train", is_training(["station", "date"])) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    features = FEATURES if use_yesterday else FEATURES_NO_YESTERDAY
    model = fit_tmax_model(rows.where("_train"), features)
    path = model_folder(spark, model_path, name)
    save_model(model, path)
    if model_path is None:
        remember_model(spark, name, path, source)
    validation = ~F.col("_train")
    summary = model.transform(rows).agg(
        *score_columns(where=validation),
        F.count_if(F.col("_train")).alias("n_train"),
        F.count_if(validation).alias("n_validation")).first()
    rows.unpersist()
    result = spark.createDataFrame(
        [(summary["rmse"], summary["r2"], summary["n_train"], summary["n_validation"])],
        "rmse DOUBLE, r2 DOUBLE, n_train BIGINT, n_validation BIGINT")
    return result, path


def tmax_train(spark: SparkSession, data_dir: str, model_path: str | None = None
               ) -> DataFrame:
    """Train and save the model with yesterday's tmax; validation rmse, r2 and sizes."""
    return train(spark, data_dir, model_path, use_yesterday=True)[0]


def tmax_train_no_yesterday(spark: SparkSession, data_dir: str, model_path: str | None = None
                            ) -> DataFrame:
    """Train and save the model on date and place only; validation rmse, r2 and sizes."""
    return train(spark, data_dir, model_path, use_yesterday=False)[0]


def _trained_model(spark: SparkSession, data_dir: str, model_path: str | None) -> PipelineModel:
    """The saved model at ``model_path``, by default the one last trained on these readings.

    It is trained first when there is none, or when the files of the readings have changed.
    """
    if model_path is None:
        model_path = remembered_model(spark, "tmax", source_state(spark, table_path(data_dir, "tmax_readings")))
    return load_model(model_path or train(spark, data_dir, None, use_yesterday=True)[1])


def next_day_rows(readings: DataFrame) -> DataFrame:
    """Per station, a feature row for the day after its latest reading."""
    latest = latest_by_key(readings.select("station", "date", *PLACE, "tmax"),
                           ["station"], ["date"])
    return latest.select("station", F.date_add("date", 1).alias("date"), *PLACE,
                         F.col("tmax").alias("yesterday_tmax"))


def tmax_predict(spark: SparkSession, data_dir: str, model_path: str | None = None
                 ) -> DataFrame:
    """Each station's predicted tmax for the day after its last reading."""
    model = _trained_model(spark, data_dir, model_path)
    rows = next_day_rows(load_readings(spark, data_dir))
    return model.transform(rows).select("station", "date", "prediction")


def tmax_feature_importance(spark: SparkSession, data_dir: str, model_path: str | None = None
                            ) -> DataFrame:
    """Share of the forest's split gain per feature (adds up to 1)."""
    model = _trained_model(spark, data_dir, model_path)
    weights = model.stages[-1].featureImportances.toArray()
    return spark.createDataFrame([(f, float(w)) for f, w in zip(FEATURES, weights)],
                                 "feature STRING, importance DOUBLE")


def tmax_test_score(spark: SparkSession, data_dir: str, test_dir: str | None = None,
                    model_path: str | None = None) -> DataFrame:
    """rmse, r2 and row count of the saved model on a test table of readings.

    ``test_dir`` holds the test ``tmax_readings`` table; by default the training data.
    """
    model = _trained_model(spark, data_dir, model_path)
    rows = with_yesterday(load_readings(spark, test_dir or data_dir))
    return model.transform(rows).agg(*score_columns(),
                                     F.count(F.lit(1)).alias("scored_rows"))


# --- the same results in plain SQL over the raw ``tmax_readings`` table ----------------

PREVIOUS_DAY_SQL = """
WITH r AS (SELECT DISTINCT * FROM tmax_readings WHERE tmax IS NOT NULL)
SELECT t.station, t.date, CAST(dayofyear(t.date) AS INTEGER) AS day_of_year, t.latitude,
       t.longitude, t.elevation, t.tmax, y.tmax AS yesterday_tmax
FROM r t JOIN r y ON y.station = t.station AND y.date = t.date - 1
"""
