"""Exact nearest neighbours in space, by a join over grid cells.

Space is cut into cubes of several sizes.  A query point looks at the smallest size whose
cube around it holds enough points.  Nothing farther away than the last one needed of these can
be among the nearest, so only cubes within that distance are joined.

A row has many cubes, so tables of them are far larger than the files they come from.  They are
joined by sorting, as Spark would judge them by the files and collect them on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.paths import staged
from quarry.sources.tables import spread

# Distances this close to each other count as equal.
TIE = 1e-9


def _cell(axes: list[str], side: Column, reach: float) -> list[Column]:
    """The cube of a point, as whole numbers, one per axis."""
    return [F.floor((F.col(a) + reach) / side).alias(f"_{a}") for a in axes]


def nearest_points(queries: DataFrame, points: DataFrame, axes: list[str], k: int,
                   smallest: float, reach: float) -> DataFrame:
    """Rows of ``queries`` with their ``k`` nearest ``points`` as (near, distance).

    Both tables have the columns ``axes``, within +-``reach``.  ``points`` has distinct places,
    each with ``weight``: how many of the ``k`` it stands for.  Its other columns are returned in
    the struct ``near``.  Points as far away as the ``k``-th are returned too, and all points if
    they weigh less than ``k``.  ``smallest`` is the side of the smallest cubes; the best size
    has about ``k`` points to a cube where points are densest.
    """
    sides = [smallest * 2.0 ** i for i in range(math.ceil(math.log2(2 * reach / smallest)) + 2)]
    side = F.explode(F.array(*map(F.lit, sides))).alias("_side")
    cube = ["_side", *[f"_{a}" for a in axes]]
    near = F.struct(*[c for c in points.columns if c not in (*axes, "weight")])
    placed = spread(points).select(*[F.col(a).alias(f"_p{a}") for a in axes], *axes, "weight",
                                   near.alias("near"), side).select(
        "*", *_cell(axes, F.col("_side"), reach)).drop(*axes).hint("merge")
    full = placed.groupBy(*cube).agg(F.sum("weight").alias("_held")).where(
        (F.col("_held") >= k) | (F.col("_side") == sides[-1])).select(*cube)
    names = queries.columns
    sized = spread(queries).select("*", side).select("*", *_cell(axes, F.col("_side"), reach)).join(
        full.hint("merge"), cube).groupBy(*names).agg(F.min("_side").alias("_side"))
    sized = spread(staged(sized, "nearest_sizes")).select("*", *_cell(axes, F.col("_side"), reach))
    distance = F.sqrt(sum((F.pow(F.col(a) - F.col(f"_p{a}"), 2) for a in axes), F.lit(0.0)))
    place = Window.partitionBy(*names)
    so_far = F.sum("weight").over(place.orderBy("distance"))
    # The k-th point of the own cube; a cube that holds fewer has all points.
    enough = F.min(F.when(F.col("_so_far") >= k, F.col("distance")))
    inside = sized.join(placed, cube).select(*names, "_side", "weight", distance.alias("distance"))
    around = spread(staged(inside.withColumn("_so_far", so_far).groupBy(*names, "_side").agg(
        F.coalesce(enough, F.col("_side") * math.sqrt(len(axes))).alias("_within")), "nearest_reach")).select(
        "*", *_cell(axes, F.col("_side"), reach))
    # A diagonal is shorter than two sides, so two cubes on each side are enough.
    away = F.lit(0.0)
    for a in axes:
        around = around.withColumn(f"_{a}", F.explode(F.sequence(F.col(f"_{a}") - 2, F.col(f"_{a}") + 2)))
        low = F.col(f"_{a}") * F.col("_side") - reach
        away += F.pow(F.greatest(low - F.col(a), F.col(a) - low - F.col("_side"), F.lit(0.0)), 2)
    within = F.col("_within") + 2 * TIE
    found = around.where(F.sqrt(away) <= within).join(placed, cube).withColumn(
        "distance", distance).where(F.col("distance") <= within)
    return found.withColumn("_so_far", so_far).withColumn("_last", enough.over(place)).where(
        F.col("_last").isNull() | (F.col("distance") <= F.col("_last") + TIE)).select(
        *names, "near", "distance")
