"""Groups of nodes that can all reach each other along directed edges.

First the graph is shrunk.  A node without incoming or without outgoing edges is on no cycle and
goes.  A node with one edge in and one out is replaced by an edge past it; afterwards it belongs
to the group of its neighbours if they turn out to share one.  As no two neighbours are replaced
in the same round, long chains and trees vanish in a number of rounds that grows with the
logarithm of their length.

What remains is searched: every node takes the smallest node that reaches it as its colour, and
those that reach that node back within the colour are its group.  These searches take as many
rounds as the longest shortest path of the remaining graph.  Every round is written to shared
storage, so plans stay short and a lost executor costs one round.  Tables are joined by sorting:
their files are so small that Spark would otherwise collect them on the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.paths import staged


def _without(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges that touch none of ``nodes``."""
    for end in ("source", "target"):
        edges = edges.join(nodes.select(F.col("node").alias(end)).hint("merge"), end, "left_anti")
    return edges.select("source", "target")


def _shrunk(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fewer edges with the same cycles, and the nodes (node, before, after) that edges now pass."""
    ends = edges.select(F.col("source").alias("node"), F.col("target").alias("after"),
                        F.lit(None).cast("bigint").alias("before")).unionByName(
        edges.select(F.col("target").alias("node"), F.col("source").alias("before")),
        allowMissingColumns=True)
    nodes = staged(ends.groupBy("node").agg(
        F.count("before").alias("ins"), F.count("after").alias("outs"),
        F.min("before").alias("before"), F.min("after").alias("after")).where(
        "ins = 0 OR outs = 0 OR (ins = 1 AND outs = 1)"), "graph_ends")
    chain = nodes.where("ins = 1 AND outs = 1").select("node", "before", "after")
    order = F.xxhash64("node")
    ranks = chain.select(F.col("node").alias("other"), order.alias("rank"))
    first = chain
    for side in ("before", "after"):
        first = first.join(ranks.select(F.col("other").alias(side), "rank").hint("merge"), side, "left").where(
            F.col("rank").isNull() | (order < F.col("rank"))).drop("rank")
    passed = staged(first.select("node", "before", "after"), "graph_passed")
    gone = nodes.where("ins = 0 OR outs = 0").select("node").unionByName(passed.select("node"))
    shortcuts = passed.where("before <> after").select(
        F.col("before").alias("source"), F.col("after").alias("target"))
    return staged(_without(edges, gone).unionByName(shortcuts).distinct(), "graph_edges"), passed


def _spread(edges: DataFrame) -> DataFrame:
    """(node, colour): the smallest node that reaches each node."""
    colours = staged(edges.select(F.col("source").alias("node")).unionByName(
        edges.select(F.col("target").alias("node"))).distinct().withColumn("colour", F.col("node")), "colours")
    changed = colours
    while changed.take(1):
        met = edges.join(changed.hint("merge"), F.col("source") == F.col("node")).groupBy(
            F.col("target").alias("node")).agg(F.min("colour").alias("found"))
        following = staged(colours.join(met.hint("merge"), "node", "left").select(
            "node", F.least("colour", "found").alias("colour"),
            (F.col("found") < F.col("colour")).alias("new")), "colours")
        colours, changed = following.select("node", "colour"), following.where("new").select("node", "colour")
    return colours


def _reaching_back(edges: DataFrame, colours: DataFrame) -> DataFrame:
    """(node, colour) of the nodes from which their colour's node can be reached within it."""
    found = frontier = staged(colours.where("node = colour"), "groups")
    while frontier.take(1):
        step = edges.join(frontier.withColumnRenamed("node", "target").hint("merge"), "target").select(
            F.col("source").alias("node"), "colour").distinct()
        frontier = staged(step.join(colours.hint("merge"), ["node", "colour"], "left_semi").join(
            found.select("node").hint("merge"), "node", "left_anti"), "groups")
        found = staged(found.unionByName(frontier), "groups_found")
    return found


def cycle_groups(edges: DataFrame) -> DataFrame:
    """(node, component) of nodes in groups of two or more; ``component`` is a node of the group.

    ``edges`` has (source, target); null ends and self-loops count for nothing.
    """
    left = staged(edges.where("source <> target").select("source", "target").distinct(), "graph_edges")
    passed, groups = [], left.select(F.col("source").alias("node"), F.col("source").alias("component")).limit(0)
    size = left.count()
    while size:
        smaller, skipped = _shrunk(left)
        passed.append(skipped)
        before, size, left = size, smaller.count(), smaller
        if size and 10 * size > 9 * before:
            colours = _spread(left)
            found = _reaching_back(left, colours)
            groups = staged(groups.unionByName(found.withColumnRenamed("colour", "component")), "cycle_groups")
            # A cycle has one colour, so edges between colours are on none.
            ends = colours.select(F.col("node").alias("source"), F.col("colour").alias("_from")), colours.select(
                F.col("node").alias("target"), F.col("colour").alias("_to"))
            inside = left.join(ends[0].hint("merge"), "source").join(ends[1].hint("merge"), "target").where("_from = _to")
            left = staged(_without(inside, found), "graph_edges")
            size = left.count()
    for skipped in reversed(passed):
        known = skipped
        for side in ("before", "after"):
            known = known.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"_{side}")).hint("merge"),
                               side, "left").withColumn(f"_{side}", F.coalesce(f"_{side}", side))
        joined = known.where("_before = _after").select("node", F.col("_before").alias("component"))
        groups = staged(groups.unionByName(joined), "cycle_groups")
    return groups
