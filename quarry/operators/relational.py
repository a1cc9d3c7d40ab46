"""Relational building blocks.

Each block is chosen to stay correct and balanced when one key holds a large share of
the rows: groupings use aggregates with map-side partial aggregation, and joins back to
aggregated tables join on the group key *and* the aggregated value, which spreads the
rows of a hot group over many shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.paths import staged


def top_ties(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the largest ``value`` of their group.

    Every tied row is kept.  Rows with a NULL group key or value are never chosen.
    The per-group maxima come from a partially aggregated ``groupBy``; the rows are then
    matched with a left-semi join on (group, value), so a hot group's rows hash by value
    too, and adaptive execution broadcasts the maxima when they turn out to be small.
    """
    best = (df.where(F.col(value).isNotNull())
            .groupBy(*group).agg(F.max(value).alias(value)))
    return df.join(best, on=[*group, value], how="left_semi").select(*df.columns)


def top_n_ties(df: DataFrame, value: str, n: int, stage: bool = True, within: float = 0) -> DataFrame:
    """Rows whose ``value`` is at least the ``n``-th largest ``value`` (ties included).

    A value up to ``within`` smaller counts as tied.

    The cut-off comes from a per-partition top-``n`` (``orderBy().limit()``), which ships
    at most ``n`` rows per partition, evaluated as a scalar subquery; no global window
    pulls the table into one task.  With ``stage`` the input is first written to shared
    storage, so the cut-off and the filter read it instead of computing it twice.
    """
    if stage:
        df = staged(df, "top_n_input")
    cutoff = df.select(value).orderBy(F.desc(value)).limit(n).agg(F.min(value))
    least = cutoff.scalar() - within if within else cutoff.scalar()
    return df.where(F.col(value) >= least)


def latest_by_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values (NULL lowest).

    Implemented as ``max(struct(order..., row...))`` per key, an aggregate with map-side
    partial aggregation: each task reduces a hot key to one candidate before the
    shuffle, so a key repeated on a third of the rows costs no more than any other.
    Rows still tied on ``order`` are interchangeable; the remaining columns break the tie.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    ordered = [F.col(f"_best._order{i}").alias(c) for i, c in enumerate(order)]
    return best.select(*key, *ordered, *[F.col(f"_best.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


def upsert_by_key(table: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """``table`` with ``updates`` merged in: an update replaces the row with its key.

    New keys are added and untouched keys stay.  ``updates`` must hold one row per key.
    """
    kept = table.join(updates.select(*key), on=key, how="left_anti")
    return kept.unionByName(updates.select(*table.columns))


def rows_missing_from(df: DataFrame, other: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` that ``other`` does not hold, NULL being equal to NULL.

    Both inputs go through one aggregate, whose first half runs in every task, so a row
    repeated very many times on either side is reduced before the shuffle.
    """
    both = df.withColumn("_other", F.lit(False)).unionByName(
        other.select(*df.columns).withColumn("_other", F.lit(True)))
    return (both.groupBy(*df.columns).agg(F.max("_other").alias("_other"))
            .where("NOT _other").drop("_other"))


def previous_day_join(df: DataFrame, key: str, date: str, carry: dict[str, str]) -> DataFrame:
    """Rows of ``df`` that have a row of the same ``key`` exactly one calendar day earlier.

    ``carry`` maps columns of the earlier row to the names they get on the output.  A row
    after a gap has no match and drops out (unlike ``lag``, which would pair it with the
    last reading before the gap).
    """
    earlier = df.select(F.col(key).alias("_k"), F.date_add(F.col(date), 1).alias("_d"),
                        *[F.col(src).alias(dst) for src, dst in carry.items()])
    return (df.join(earlier, (df[key] == earlier["_k"]) & (df[date] == earlier["_d"]), "inner")
              .drop("_k", "_d"))


def route_label(routes: dict[str, Column]) -> Column:
    """Name of the first route whose condition holds (NULL when none does)."""
    label = None
    for name, cond in routes.items():
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in the total order ``order`` (ties by position).

    Distributed: rows are range-partitioned by ``order`` and numbered within each
    partition; each partition's offset is the number of rows in the partitions before
    it.  Only one row per partition (its size) is combined in a single task, and that
    table is broadcast, its size being bounded by the partition count.  A global window
    (``row_number().over(Window.orderBy(...))``) would move every row into one task.
    """
    ranged = staged(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()),
                    "numbered_rows")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local)
            .drop("_part", "_offset"))
