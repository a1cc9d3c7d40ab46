"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACES = 1_000_003


def labelled_sample(rows: DataFrame, label: str, key: Column, per_label: int) -> pa.Table:
    """At most ``per_label`` rows of each label, on the driver.

    Rows are chosen by a hash of ``key``, so the same table gives the same sample however
    it is partitioned.  Rows without a label are not used.  The table is read twice whatever
    the number of labels, which must be small: once to count them, and once to take about
    the wanted share of each where the rows lie.
    """
    labelled = rows.where(F.col(label).isNotNull()).withColumn("_order", F.xxhash64(key))
    sizes = sorted(map(tuple, labelled.groupBy(label).count().collect()))
    if not sizes:
        return labelled.drop("_order").limit(0).toArrow()
    place = F.pmod("_order", F.lit(PLACES))
    ends = {value: int(min(1.0, 1.3 * per_label / size + 20 / size) * PLACES) + 1 for value, size in sizes}
    share = F.create_map(*[F.lit(x) for pair in ends.items() for x in pair])
    first = Window.partitionBy(label).orderBy(place, "_order")
    sample = labelled.where(place < share[F.col(label)]).withColumn("_rank", F.row_number().over(first)).where(
        F.col("_rank") <= per_label)
    return sample.toArrow().sort_by([(label, "ascending"), ("_rank", "ascending")]).drop_columns(
        ["_order", "_rank"])
