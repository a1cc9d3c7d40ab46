"""Colour features and the MLlib jobs (thresholds, since trained models are not fixed)."""

# Every row built in this module (comments, log lines, page counts, messages,
# readings, orders) is made up for the tests.

import datetime

from pyspark.sql import functions as F

from quarry.functions.colour import lab_to_rgb, rgb_to_hsv, rgb_to_lab, rgb_to_lab_statement
from quarry.plans import colours, temperatures
from quarry.plans.models import split_by_key
from tests.oracle import assert_same
from tests.tables import write_table


def test_lab_examples_and_round_trip(spark):
    df = spark.createDataFrame([(0, 0, 0), (255, 255, 255), (255, 0, 0), (12, 200, 90)],
                               "R INT, G INT, B INT")
    lab = df.select(*[c.alias(n) for c, n in zip(rgb_to_lab(F.col("R"), F.col("G"), F.col("B")),
                                                  ("L", "A", "B2"))])
    got = [tuple(r) for r in lab.collect()]
    for row, want in zip(got, [(0, 0, 0), (100, 0, 0), (53.24, 80.09, 67.20)]):
        assert all(abs(a - b) < 0.01 for a, b in zip(row, want))
    back = lab.select(*lab_to_rgb(F.col("L"), F.col("A"), F.col("B2"))).collect()
    for row, want in zip(back, [(0, 0, 0), (255, 255, 255), (255, 0, 0), (12, 200, 90)]):
        assert all(abs(a - b) < 0.05 for a, b in zip(row, want))
    df.createOrReplaceTempView("rgb_rows")
    via_sql = spark.sql(rgb_to_lab_statement(source="rgb_rows")).select("labL", "labA", "labB")
    assert all(abs(a - b) < 1e-9 for r1, r2 in zip(via_sql.collect(), got) for a, b in zip(r1, r2))


def test_hsv_examples(spark):
    df = spark.createDataFrame([(255, 0, 0), (255, 255, 0), (255, 0, 255), (0, 0, 0)],
                               "R INT, G INT, B INT")
    got = [tuple(r) for r in df.select(*rgb_to_hsv(F.col("R"), F.col("G"), F.col("B"))).collect()]
    for row, want in zip(got, [(0, 1, 1), (1 / 6, 1, 1), (5 / 6, 1, 1), (0, 0, 0)]):
        assert all(abs(a - b) < 1e-12 for a, b in zip(row, want))


def test_colour_features_on_odd_rows(spark, odd):
    assert_same(colours.colour_lab_features(spark, odd), odd, colours.SAMPLE_LAB_SQL)
    assert_same(colours.colour_label_index(spark, odd), odd, colours.COLOUR_WORD_NUMBERING_SQL)


def test_split_is_by_key(spark):
    df = spark.range(2000).select((F.col("id") % 1000).alias("k"))
    train, valid = split_by_key(df, ["k"])
    assert train.join(valid, "k").count() == 0
    assert 0.65 < train.count() / 2000 < 0.85


def test_classifiers_beat_the_majority_word(spark, sf001, tmp_path):
    samples = colours.labelled(colours.colour_samples(spark, sf001))
    _, valid = split_by_key(samples, ["sample_id"])
    majority = valid.groupBy("word").count().agg(F.max("count")).first()[0] / valid.count()
    for job in (colours.colour_classify_rgb, colours.colour_classify_lab):
        row = job(spark, sf001, str(tmp_path / job.__name__)).first()
        assert row.validation_rows == valid.count()
        assert row.accuracy > majority
    grid = colours.colour_decision_map(spark, sf001, resolution=16)
    words = {r.word for r in samples.select("word").distinct().collect()}
    assert grid.count() == 256
    assert {r.word for r in grid.select("word").distinct().collect()} <= words


def test_tmax_model_jobs(spark, sf001, tmp_path):
    model = str(tmp_path / "tmax")
    trained = temperatures.tmax_train(spark, sf001, model).first()
    features = temperatures.tmax_previous_day(spark, sf001)
    assert trained.n_train + trained.n_validation == features.count()
    assert trained.r2 > 0
    plain = temperatures.tmax_train_no_yesterday(spark, sf001, str(tmp_path / "plain")).first()
    assert plain.r2 > 0
    importance = temperatures.tmax_feature_importance(spark, sf001, model).collect()
    assert [r.feature for r in importance] == temperatures.FEATURES
    assert abs(sum(r.importance for r in importance) - 1) < 1e-9
    predictions = temperatures.tmax_predict(spark, sf001, model)
    readings = temperatures.load_readings(spark, sf001)
    low, high = readings.agg(F.min("tmax"), F.max("tmax")).first()
    rows = predictions.collect()
    assert len(rows) == readings.select("station").distinct().count()
    assert all(low <= r.prediction <= high for r in rows)
    score = temperatures.tmax_test_score(spark, sf001, model_path=model).first()
    assert score.scored_rows == features.count() and score.r2 > 0


def test_previous_day_skips_gaps_and_predicts_next_day(spark, tmp_path):
    data = str(tmp_path / "data")
    day = datetime.date(2020, 1, 1)
    rows = [("S", day + datetime.timedelta(days=d), 49.0, -123.0, 330.0, t)
            for d, t in ((0, 1.0), (1, 2.0), (1, 2.0), (3, 4.0), (4, None))]
    write_table(spark, data, "tmax_readings", rows)
    got = [(r.date, r.yesterday_tmax) for r in temperatures.tmax_previous_day(spark, data).collect()]
    assert got == [(datetime.date(2020, 1, 2), 1.0)]
    nxt = temperatures.next_day_rows(temperatures.load_readings(spark, data)).collect()
    assert [(r.date, r.yesterday_tmax) for r in nxt] == [(datetime.date(2020, 1, 5), 4.0)]


def test_saved_colour_model_scores_raw_rgb_like_the_fitted_one(spark, sf001, tmp_path):
    from quarry.plans.models import load_model
    path = str(tmp_path / "lab_model")
    _, model, saved = colours.classify(spark, sf001, "lab", path)
    assert saved == path
    fresh = spark.createDataFrame([(250, 10, 5), (10, 10, 240), (128, 128, 128)],
                                  "R INT, G INT, B INT")
    in_memory = [r.predicted_word for r in colours.predict_words(model, fresh).collect()]
    reloaded = [r.predicted_word for r in colours.predict_words(load_model(path), fresh).collect()]
    assert in_memory == reloaded and all(w is not None for w in reloaded)


def test_decision_map_can_reuse_a_saved_model(spark, sf001, tmp_path):
    path = str(tmp_path / "rgb_model")
    colours.colour_classify_rgb(spark, sf001, path)
    grid = colours.colour_decision_map(spark, sf001, resolution=8, fitted=path)
    rows = grid.collect()
    assert len(rows) == 64 and {(r.grid_a, r.grid_b) for r in rows} == \
        {(i, j) for i in range(8) for j in range(8)}
    assert all(0 <= r.R <= 255 and 0 <= r.G <= 255 and 0 <= r.B <= 255 for r in rows)


def test_a_model_is_trained_again_only_for_changed_readings(spark, tmp_path, monkeypatch):
    trained = []
    fit = temperatures.fit_tmax_model
    monkeypatch.setattr(temperatures, "fit_tmax_model", lambda *args: trained.append(1) or fit(*args))
    data = str(tmp_path)
    day = datetime.date(2020, 1, 1)

    def readings(warmer):
        write_table(spark, data, "tmax_readings", [
            (s, day + datetime.timedelta(days=k), 1.0, 2.0, 3.0, float(k % 7 + warmer)) for s in "ab" for k in range(40)])

    readings(0)
    first = temperatures.tmax_predict(spark, data).collect()
    assert len(first) == 2 and all(0 <= r.prediction <= 6 for r in first)
    assert temperatures.tmax_predict(spark, data).collect() == first
    assert temperatures.tmax_feature_importance(spark, data).count() == 5
    assert len(trained) == 1
    readings(100)
    assert all(r.prediction >= 100 for r in temperatures.tmax_predict(spark, data).collect())
    assert len(trained) == 2
