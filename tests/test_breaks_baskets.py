"""Jumps in temperature and sets of parts, on rows made up for the tests."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from quarry.plans import breaks


def _year(k):
    return 10 - 12 * math.cos(2 * math.pi * k / 365.25)


def _readings(spark, stations):
    first = date(2013, 2, 1)
    rows = [(s, first + timedelta(days=k), float(t)) for s, values in stations.items() for k, t in values]
    return spark.createDataFrame(rows, "station string, date date, tmax float")


def test_a_planted_jump_is_found_and_steady_data_has_none(spark):
    rng = random.Random(2)
    days = [k for k in range(900) if k % 11 and not 300 < k < 380]
    noise = {k: rng.gauss(0, 2) for k in days}
    rows = _readings(spark, {
        "moved": [(k, _year(k) + noise[k] - 4 * (k >= 500)) for k in days],
        "steady": [(k, _year(k) + noise[k]) for k in days],
        "exact": [(k, 5.0 + 2 * (k >= 50)) for k in range(100)], "flat": [(k, 5.0) for k in range(100)],
        "short": [(k, 1.0) for k in range(59)], "odd": [(k, math.nan if k % 2 else 1.0) for k in range(100)]})
    got = {r.station: r for r in breaks.station_breaks(rows.unionByName(rows), 75).collect()}
    assert set(got) == {"moved", "steady", "exact", "flat"}
    assert {s for s, r in got.items() if r.jump} == {"moved", "exact"}
    assert abs((got["moved"].break_date - date(2013, 2, 1)).days - 500) <= 5
    assert got["moved"].shift == pytest.approx(-4, abs=0.6)
    assert (got["exact"].break_date, got["exact"].shift) == (date(2013, 3, 23), pytest.approx(2))


def test_running_sums_equal_one_fit_for_each_date():
    rng = np.random.default_rng(1)
    for n in (60, 61, 200):
        day = np.sort(rng.choice(np.arange(1, 366), n, replace=False))
        y = rng.normal(0, 3, n) + 1000
        wave = 2 * np.pi * day / 365.25
        columns = np.column_stack([np.ones(n), np.cos(wave), np.sin(wave)])
        every = {k: breaks._rest(np.column_stack([columns, np.arange(n) >= k]), y)
                 for k in range(30, n - 29)}
        best = min(every, key=lambda k: every[k][0])
        assert breaks.clearest_step(day, y) == pytest.approx(
            (best, every[best][1][-1], breaks._rest(columns, y)[0], every[best][0]), rel=1e-6)
