"""Points of two topics matched in time, on messages made up for the tests."""

import datetime
import os
import random

import pytest

from quarry.streaming import pairs

T0 = datetime.datetime(2020, 11, 11, 23, 59, 0)


def _add(spark, data, rows):
    """One more file of (msg_id, topic, seconds after T0, text)."""
    spark.createDataFrame([(i, topic, T0 + datetime.timedelta(seconds=s), text.encode()) for i, topic, s, text in rows],
                          "msg_id BIGINT, topic STRING, arrived TIMESTAMP_NTZ, value BINARY").coalesce(1).write.mode(
        "append").parquet(os.path.join(data, "xy_messages.parquet"))


def _expected(rows, within):
    points = {(i, t, s) for i, t, s, text in rows if text != "bad"}
    want = {}
    for i, topic, s in points:
        near = [(at, j) for j, t, at in points if t == "r" and s - within <= at <= s]
        if topic == "l" and near:
            want[i] = max(near)[1]
    return want


@pytest.mark.parametrize("within", [0, 7, 100_000])
def test_pairs_do_not_depend_on_batches_stops_or_lateness(spark, tmp_path, within):
    rng = random.Random(within)
    rows = [(i, rng.choice("lrx"), rng.choice([rng.randrange(200), rng.randrange(200_000), 50]),
             rng.choice(["1 2", "3 4", "bad"])) for i in range(120)]
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    _add(spark, data, rows[:40] + rows[:5])
    _add(spark, data, rows[40:80] + rows[:5])

    def result():
        found = pairs.stream_topic_pairs(spark, data, "l", "r", within, out, max_files_per_trigger=1).collect()
        assert len(found) == len({r.left_id for r in found})
        return {r.left_id: r.right_id for r in found}

    assert result() == _expected(rows[:80], within)
    _add(spark, data, rows[80:])
    assert result() == _expected(rows, within)


def test_only_new_and_changed_pairs_are_written(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    _add(spark, data, [(1, "r", 0, "1 1"), (2, "r", 40, "2 2"), (3, "l", 30, "3 3"), (4, "l", 100, "4 4"),
                       (5, "l", 101, "5 5")])
    found = pairs.stream_topic_pairs(spark, data, "l", "r", 60, out).collect()
    assert sorted(map(tuple, found)) == [(3, 1, 3.0, 3.0, 1.0, 1.0), (4, 2, 4.0, 4.0, 2.0, 2.0)]
    _add(spark, data, [(6, "r", 90, "6 6")])
    found = pairs.stream_topic_pairs(spark, data, "l", "r", 60, out).collect()
    assert {r.left_id: r.right_id for r in found} == {3: 1, 4: 6, 5: 6}
    written = spark.read.parquet(f"{out}/pairs").where("batch = 1").collect()
    assert {r.left_id for r in written} == {4, 5}
