"""Statistics over whole tables, as one-pass mergeable aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Aggregate expressions (r, r2) for the Pearson correlation of ``x`` and ``y``.

    Computed in double precision from population covariance and deviations.  Both are
    NULL with fewer than two points or when either variance is zero (``F.corr`` would
    raise a division by zero under ANSI mode).
    """
    x, y = x.cast("double"), y.cast("double")
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return r, r * r


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row (r, r2) for columns ``x`` and ``y`` of ``df``."""
    r, r2 = pearson(F.col(x), F.col(y))
    return df.agg(r.alias("r"), r2.alias("r2"))


def least_squares(x: Column, y: Column) -> tuple[Column, Column, Column]:
    """Aggregate expressions (n, beta, alpha) of the least-squares line y = alpha + beta x.

    ``n`` counts the points; beta and alpha are NULL until there are two distinct x
    values.  The slope uses Spark's numerically stable running moments.
    """
    x, y = x.cast("double"), y.cast("double")
    spread = F.max(x) > F.min(x)
    beta = F.when(spread, F.regr_slope(y, x))
    alpha = F.when(spread, F.regr_intercept(y, x))
    return F.count(x), beta, alpha


def running_sums(x: Column, y: Column) -> list[Column]:
    """Aggregate expressions n, sum_x, sum_y, sum_xy, sum_xx (doubles)."""
    x, y = x.cast("double"), y.cast("double")
    return [F.count(x).alias("n"), F.sum(x).alias("sum_x"), F.sum(y).alias("sum_y"),
            F.sum(x * y).alias("sum_xy"), F.sum(x * x).alias("sum_xx")]
