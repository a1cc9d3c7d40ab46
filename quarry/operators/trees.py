"""Depths in trees given as links from child to parent, however deep they are.

Every node with one parent jumps towards its root, each time to where its last target had got,
so the distance doubles: a chain of 5,000 nodes takes about 13 rounds.  Nodes with several
parents end the jumps.  They are few in data that is nearly a forest, and the shortest way from
one to the next is searched among them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _jumps(single: DataFrame, work: str) -> DataFrame:
    """(node, target, steps, open): where each node's chain ends; ``open`` if it never does.

    The target is null at a root, else a node without a single parent.
    """
    spark = single.sparkSession
    before, turn = None, 0
    while True:
        path = f"{work}/jumps-{turn}"
        single.write.parquet(path)
        single = spark.read.parquet(path)
        left = single.where("open").count()
        # Each round ends the chain of some node, so those left when none ended run in loops.
        if left in (0, before):
            return single
        on = single.select(F.col("node").alias("target"), F.col("target").alias("next"),
                           F.col("steps").alias("more"), F.col("open").alias("next_open"))
        known = F.col("more").isNotNull()
        moved = single.where("open").join(on, "target", "left").select(
            "node", F.when(known, F.col("next")).otherwise(F.col("target")).alias("target"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("next_open", F.lit(False)).alias("open"))
        single, before, turn = single.where("NOT open").unionByName(moved), left, turn + 1


def _shortest(links: DataFrame, work: str) -> DataFrame:
    """(node, depth) of the nodes with several parents, from (node, target, steps)."""
    spark = links.sparkSession
    found = links.where("target IS NULL").groupBy("node").agg(F.min("steps").alias("depth"))
    before, turn = None, 0
    while True:
        path = f"{work}/depths-{turn}"
        found.write.parquet(path)
        found = spark.read.parquet(path)
        # Depths only shrink and nodes are only added, so equal sums mean that nothing changed.
        state = found.agg(F.count("*"), F.sum("depth")).first()
        if state == before:
            return found
        reached = links.join(found.select(F.col("node").alias("target"), "depth"), "target").select(
            "node", (F.col("steps") + F.col("depth")).alias("depth"))
        found, before, turn = found.unionByName(reached).groupBy("node").agg(
            F.min("depth").alias("depth")), state, turn + 1


def depths(links: DataFrame, work: str) -> DataFrame:
    """(node, depth) of every node that leads to a root; 1 right below it.

    ``links`` has distinct rows (node, parent); a null parent is a root.  Of several ways the
    shortest counts.  Nodes in loops, or whose ways all end elsewhere, have no row.  Rounds are
    written to the new folder ``work``.
    """
    parents = links.groupBy("node").agg(
        F.min("parent").alias("target"), F.count("*").alias("ways"),
        F.bool_or(F.col("parent").isNull()).alias("top"))
    target = F.when(~F.col("top"), F.col("target"))
    single = _jumps(parents.where("top OR ways = 1").select(
        "node", target.alias("target"), F.lit(1).cast("long").alias("steps"), (~F.col("top")).alias("open")), work)
    ended = single.where("NOT open").select("node", "target", "steps")
    several = parents.where("NOT top AND ways > 1").select("node")
    on = ended.select(F.col("node").alias("parent"), "target", "steps")
    # A parent that is no single node is itself where the way goes on.
    known = F.col("steps").isNotNull()
    ways = links.join(several, "node", "left_semi").join(on, "parent", "left").select(
        "node", F.when(known, F.col("target")).otherwise(F.col("parent")).alias("target"),
        (1 + F.coalesce("steps", F.lit(0))).alias("steps"))
    ways.write.parquet(f"{work}/ways")
    between = _shortest(links.sparkSession.read.parquet(f"{work}/ways"), work)
    below = ended.where("target IS NOT NULL").join(
        between.select(F.col("node").alias("target"), "depth"), "target").select(
        "node", (F.col("steps") + F.col("depth")).alias("depth"))
    return ended.where("target IS NULL").select("node", F.col("steps").alias("depth")).unionByName(
        below).unionByName(between)
