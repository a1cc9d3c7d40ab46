"""Dates on which a station's usual temperature jumps, for example because the station moved.

A station's readings are described by a yearly wave, with and without a step from one date on.
The step that leaves the least unexplained is its break.  A station has at most one reading a
day, so its readings fit in one task; within it, all dates are tried in one pass over running
sums instead of one fit for each date.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

LEAST_READINGS = 30  # on either side of a break
EXACT = 1e-6  # a sum of squares below this is a perfect fit
RESULT = "station string, break_date date, shift double, score double, jump boolean"


def _rest(columns: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Sum of squared residuals of the best fit of ``y``, and its coefficients."""
    fit = np.linalg.lstsq(columns, y, rcond=None)[0]
    return float(np.square(y - columns @ fit).sum()), fit


def clearest_step(day_of_year: np.ndarray, y: np.ndarray) -> tuple[int, float, float, float]:
    """(first reading of the step, its height, sum of squares without it, and with it)."""
    y, n = y - y.mean(), len(y)
    wave = 2 * np.pi * day_of_year / 365.25
    base, _ = np.linalg.qr(np.column_stack([np.ones(n), np.cos(wave), np.sin(wave)]))
    residuals = y - base @ (base.T @ y)
    # A step that starts at k is 1 from there on: its products are sums over the rest.
    from_k = np.cumsum(np.column_stack([residuals, base])[::-1], axis=0)[::-1]
    own = (n - np.arange(n)) - np.square(from_k[:, 1:]).sum(1)
    tried = slice(LEAST_READINGS, n - LEAST_READINGS + 1)
    gain = np.square(from_k[tried, 0]) / np.maximum(own[tried], 1e-9)
    k = LEAST_READINGS + int(gain.argmax())
    rest, fit = _rest(np.column_stack([base, np.arange(n) >= k]), y)
    return k, float(fit[-1]), float(np.square(residuals).sum()), rest


def station_breaks(readings: DataFrame, threshold: float) -> DataFrame:
    """The break of every station in ``readings`` (station, date, tmax) with enough of them."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        n = len(rows)
        if n < 2 * LEAST_READINGS:
            return pd.DataFrame(columns=["station", "break_date", "shift", "score", "jump"])
        k, shift, without, rest = clearest_step(rows["day"].to_numpy(), rows["tmax"].to_numpy())
        score = (n - 4) * max(without - rest, 0.0) / max(rest, EXACT)
        jump = without > 0.001 if rest < EXACT else score > threshold
        return pd.DataFrame([(rows["station"][0], rows["date"][k], shift, score, jump)],
                            columns=["station", "break_date", "shift", "score", "jump"])

    tmax = F.col("tmax").cast("double")
    return readings.where(F.abs(tmax) < float("inf")).select(
        "station", "date", F.dayofyear("date").alias("day"), tmax.alias("tmax")).dropDuplicates(
        ["station", "date"]).groupBy("station").applyInPandas(find, RESULT)


def temperature_breaks(spark: SparkSession, data_dir: str, threshold: float = 75.0) -> DataFrame:
    """The date on which each station's usual temperature jumped most clearly.

    ``shift`` is positive when it became warmer; ``score`` compares what the jump explains with
    what stays unexplained, and ``jump`` tells whether it is above ``threshold``.
    """
    return station_breaks(read_table(spark, data_dir, "tmax_readings"), threshold)
