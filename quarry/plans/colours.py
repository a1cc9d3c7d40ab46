"""Colour-name jobs: colour-space features, label numbering and classifiers.

The classifiers are MLlib pipelines whose first stages derive the features, so the
saved model scores raw R, G, B.  Labels are numbered most frequent first; the last stage
maps predicted numbers back to the colour words.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.colour import lab_to_rgb, rgb_to_hsv, rgb_to_lab, rgb_to_lab_statement
from quarry.operators.nearest import nearest_points
from quarry.operators.relational import number_rows
from quarry.plans.models import SPLIT_SEED, load_model, model_folder, save_model, split_by_key
from quarry.sources.paths import staged
from quarry.sources.tables import read_table

HIDDEN_UNITS = 40


def colour_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled colour samples, read with their fixed schema."""
    return read_table(spark, data_dir, "colour_samples")


def labelled(samples: DataFrame) -> DataFrame:
    """Samples with a colour word (repeats kept)."""
    return samples.where(F.col("word").isNotNull())


def colour_lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """CIE LAB coordinates (D65) of every colour sample."""
    samples = colour_samples(spark, data_dir)
    lab_l, lab_a, lab_b = rgb_to_lab(F.col("R"), F.col("G"), F.col("B"))
    return samples.select("sample_id", lab_l.alias("labL"), lab_a.alias("labA"),
                          lab_b.alias("labB"))


def colour_hsv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hue, saturation and value in [0, 1] of every colour sample."""
    samples = colour_samples(spark, data_dir)
    h, s, v = rgb_to_hsv(F.col("R"), F.col("G"), F.col("B"))
    return samples.select("sample_id", h.alias("H"), s.alias("S"), v.alias("V"))


def colour_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count, label): words numbered by frequency, ties by word.

    A partially aggregated count per word, then a distributed row numbering of the
    distinct words (``operators.relational.number_rows``).
    """
    counts = (labelled(colour_samples(spark, data_dir))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    numbered = number_rows(counts, [F.desc("count"), F.asc("word")], "position")
    return numbered.select("word", "count", (F.col("position") - 1).cast("int").alias("label"))


def _feature_stages(space: str) -> list:
    if space == "rgb":
        return [VectorAssembler(inputCols=["R", "G", "B"], outputCol="features")]
    if space == "lab":
        return [SQLTransformer(statement=rgb_to_lab_statement()),
                VectorAssembler(inputCols=["labL", "labA", "labB"], outputCol="features")]
    raise ValueError(f"unknown colour space {space!r}")


def fit_colour_classifier(train: DataFrame, space: str = "rgb", seed: int = SPLIT_SEED
                          ) -> PipelineModel:
    """Fit features -> label numbers -> neural classifier -> predicted word.

    The network has one input per feature, one hidden layer and one output per label.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    indexer = StringIndexer(inputCol="word", outputCol="label",
                            stringOrderType="frequencyDesc").fit(train)
    layers = [3, HIDDEN_UNITS, len(indexer.labels)]
    stages = [*_feature_stages(space), indexer,
              MultilayerPerceptronClassifier(featuresCol="features", labelCol="label",
                                             layers=layers, seed=seed),
              IndexToString(inputCol="prediction", outputCol="predicted_word",
                            labels=indexer.labels)]
    # The optimizer passes over the training rows once per iteration: keep them cached
    # (spilling to disk when memory is short) for the duration of the fit only.
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    return model


def predict_words(model: PipelineModel, colours: DataFrame) -> DataFrame:
    """``colours`` (R, G, B, ...) with the model's ``predicted_word``."""
    return model.transform(colours)


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: share of rows whose predicted word is the word, and the row count."""
    hit = (F.col("predicted_word") == F.col("word")).cast("double")
    return predictions.agg(F.avg(hit).alias("accuracy"),
                           F.count(F.lit(1)).alias("validation_rows"))


def classify(spark: SparkSession, data_dir: str, space: str, model_path: str | None
             ) -> tuple[DataFrame, PipelineModel, str]:
    """Fit on the training side, save the model to ``model_path`` (a new folder
    beside the catalog's tables when not given), and score the validation side."""
    samples = labelled(colour_samples(spark, data_dir))
    train, validation = split_by_key(samples, ["sample_id"])
    model = fit_colour_classifier(train, space)
    path = model_folder(spark, model_path, f"colour_{space}")
    save_model(model, path)
    return accuracy(predict_words(model, validation)), model, path


def colour_classify_rgb(spark: SparkSession, data_dir: str, model_path: str | None = None
                        ) -> DataFrame:
    """Validation accuracy of a classifier from R, G, B to colour word; model saved."""
    return classify(spark, data_dir, "rgb", model_path)[0]


def colour_classify_lab(spark: SparkSession, data_dir: str, model_path: str | None = None
                        ) -> DataFrame:
    """Validation accuracy of the classifier on LAB features; model saved."""
    return classify(spark, data_dir, "lab", model_path)[0]


def lab_grid(spark: SparkSession, lum: float, resolution: int) -> DataFrame:
    """(grid_a, grid_b, R, G, B): sRGB of LAB colours (lum, a, b), a and b in [-100, 100]."""
    cells = spark.range(resolution * resolution)
    i = (F.col("id") / resolution).cast("int")
    j = F.pmod(F.col("id"), F.lit(resolution)).cast("int")
    step = 200.0 / (resolution - 1)
    a, b = F.lit(-100.0) + i * step, F.lit(-100.0) + j * step
    r, g, bl = lab_to_rgb(F.lit(float(lum)), a, b)
    return cells.select(i.alias("grid_a"), j.alias("grid_b"), r.alias("R"), g.alias("G"),
                        bl.alias("B"))


def colour_decision_map(spark: SparkSession, data_dir: str, lum: float = 70,
                        resolution: int = 256, space: str = "lab",
                        model_path: str | None = None, fitted: str | None = None
                        ) -> DataFrame:
    """The fitted classifier's word for every cell of a LAB grid at fixed lightness.

    The classifier is fitted on the samples as in ``colour_classify_lab`` (``space``
    'lab') or ``colour_classify_rgb`` ('rgb') and saved to ``model_path``; pass
    ``fitted`` (the path of a model saved by either) to score with it instead.
    """
    if fitted is not None:
        model = load_model(fitted)
    else:
        _, model, _ = classify(spark, data_dir, space, model_path)
    scored = predict_words(model, lab_grid(spark, lum, resolution))
    return scored.select("grid_a", "grid_b", "R", "G", "B",
                         F.col("predicted_word").alias("word"))


def nearest_colours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """What people called similar colours: the ``k`` closest labelled samples to each colour.

    Returns R, G, B, sample_id, word, distance (Euclidean in LAB), with every sample tied with
    the ``k``-th.  Neighbours are searched among distinct colours, so a colour that very many
    people labelled is compared once.
    """
    axes = ["labL", "labA", "labB"]
    samples = colour_samples(spark, data_dir)
    named = labelled(samples).select("sample_id", "R", "G", "B", "word").dropDuplicates(["sample_id"])
    lab = [c.alias(a) for c, a in zip(rgb_to_lab(F.col("R"), F.col("G"), F.col("B")), axes)]
    known = staged(named.groupBy("R", "G", "B").agg(F.count("*").alias("weight")).select("*", *lab),
                   "known_colours")
    colours = samples.select("R", "G", "B").distinct().select("*", *lab)
    pairs = nearest_points(colours, known, axes, k, smallest=0.5, reach=256.0)
    near = pairs.select(*[F.col(c).alias(f"of_{c}") for c in "RGB"], "near.*", "distance")
    # Joined by sorting: a small file of samples can be a large table on the driver.
    return near.join(named.hint("merge"), ["R", "G", "B"]).select(
        *[F.col(f"of_{c}").alias(c) for c in "RGB"], "sample_id", "word", "distance")


# --- the same results in plain SQL over the raw ``colour_samples`` table ---------------

COLOUR_WORD_NUMBERING_SQL = """
SELECT word, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS INTEGER) AS label
FROM colour_samples WHERE word IS NOT NULL GROUP BY word
"""

_LIN = ("CASE WHEN {c} / 255.0 > 0.04045 THEN pow(({c} / 255.0 + 0.055) / 1.055, 2.4) "
        "ELSE {c} / 255.0 / 12.92 END")
_F = "CASE WHEN {t} > 0.008856 THEN pow({t}, 1.0 / 3.0) ELSE 7.787 * {t} + 16.0 / 116.0 END"

SAMPLE_LAB_SQL = f"""
WITH lin AS (SELECT sample_id, {_LIN.format(c='R')} AS r, {_LIN.format(c='G')} AS g,
                    {_LIN.format(c='B')} AS b FROM colour_samples),
xyz AS (SELECT sample_id, (0.412453 * r + 0.357580 * g + 0.180423 * b) / 0.95047 AS x,
               0.212671 * r + 0.715160 * g + 0.072169 * b AS y,
               (0.019334 * r + 0.119193 * g + 0.950227 * b) / 1.08883 AS z FROM lin),
f AS (SELECT sample_id, {_F.format(t='x')} AS fx, {_F.format(t='y')} AS fy,
             {_F.format(t='z')} AS fz FROM xyz)
SELECT sample_id, 116 * fy - 16 AS labL, 500 * (fx - fy) AS labA, 200 * (fy - fz) AS labB
FROM f
"""

SAMPLE_HSV_SQL = """
WITH u AS (SELECT sample_id, R / 255.0 AS r, G / 255.0 AS g, B / 255.0 AS b
           FROM colour_samples),
m AS (SELECT *, greatest(r, g, b) AS v, greatest(r, g, b) - least(r, g, b) AS d FROM u),
h AS (SELECT *, CASE WHEN d = 0 THEN 0.0
                     WHEN r > g AND r > b THEN (g - b) / d / 6
                     WHEN g > b THEN (2 + (b - r) / d) / 6
                     ELSE (4 + (r - g) / d) / 6 END AS h6 FROM m)
SELECT sample_id, CASE WHEN h6 < 0 THEN h6 + 1 ELSE h6 END AS H,
       CASE WHEN d = 0 THEN 0.0 ELSE d / v END AS S, v AS V
FROM h
"""

CLOSEST_LABELLED_SAMPLES_SQL = f"""
WITH lab AS ({SAMPLE_LAB_SQL}),
s AS (SELECT DISTINCT c.sample_id, R, G, B, word, labL, labA, labB
      FROM colour_samples c JOIN lab ON c.sample_id = lab.sample_id),
q AS (SELECT R, G, B, min(labL) AS l, min(labA) AS a, min(labB) AS bb FROM s GROUP BY R, G, B),
d AS (SELECT q.R, q.G, q.B, sample_id, word,
             sqrt((labL - l) ** 2 + (labA - a) ** 2 + (labB - bb) ** 2) AS distance
      FROM q CROSS JOIN s WHERE word IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY R, G, B ORDER BY distance) AS position FROM d)
SELECT R, G, B, sample_id, word, distance FROM n
QUALIFY distance <= coalesce(max(CASE WHEN position = 5 THEN distance END)
                             OVER (PARTITION BY R, G, B), 1e9) + 1e-9
"""
