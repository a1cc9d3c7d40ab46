"""PageRank over an edge table.

A surfer follows a random edge with probability ``damping`` and otherwise, or at a node
without targets, goes to any node.  Up to a common factor, the ranks are then
``1 + M 1 + M M 1 + ...``, where ``M`` passes each node's value on to its targets in equal
parts, times ``damping``.  Terms are added until bounds on all that are left are tight.

The bounds come from comparing a term with the one ``STEPS`` before it: if no node's value
shrank by less than a factor ``high`` or by more than ``low``, the same holds for all later
terms, as ``M`` has no negative entries, and their sum lies between two geometric series.
On a well-connected graph that ends the sum after a few terms.

A node with very many targets has its edges stored in slices of bounded size, each of
which gets a copy of its value, so no task holds all of them; a node with very many
incoming edges is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.paths import staged

STEPS = 6


def _links(nodes: DataFrame, edges: DataFrame, damping: float, slice_edges: int) -> DataFrame:
    """(source, slice, node, share, slices): edges by slice of their source, and for each
    node a link to itself that carries what it has summed up."""
    degrees = edges.groupBy("source").agg(F.count(F.lit(1)).alias("degree"))
    slices = (1 + F.floor(F.coalesce("degree", F.lit(0)) / slice_edges)).cast("int")
    sized = nodes.join(degrees, nodes["node"] == degrees["source"], "left").select(
        "node", "degree", slices.alias("slices"))
    own = sized.select(F.col("node").alias("source"), F.lit(0).alias("slice"), "node",
                       F.lit(None).cast("double").alias("share"), "slices")
    return edges.join(sized.withColumnRenamed("node", "source"), "source").select(
        "source", F.pmod(F.xxhash64("node"), "slices").cast("int").alias("slice"), "node",
        (damping / F.col("degree")).alias("share"), F.lit(None).cast("int").alias("slices")
    ).unionByName(own)


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
              tolerance: float = 2e-5, slice_edges: int = 1_000_000) -> DataFrame:
    """(node, rank) for the distinct ``nodes`` (node) and distinct ``edges`` (source, node).

    Ranks add up to 1; each is within about twice ``tolerance``, relatively, of the exact one.
    """
    links = staged(_links(nodes, edges, damping, slice_edges), "rank_links")
    # term: the latest one; total: the sum of all terms so far.
    state = links.where("share IS NULL").select(
        "node", "slices", F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    own = F.col("share").isNull()
    # Where no node needs slices, terms stay partitioned by node from step to step.
    sliced = links.agg(F.max("slices")).first()[0] != 1
    while True:
        state = state.withColumns({"old_term": F.col("term"), "old_total": F.col("total")})
        for _ in range(STEPS):
            sent = state.withColumnRenamed("node", "source").drop("slices")
            if sliced:
                sent = state.withColumnRenamed("node", "source").withColumn(
                    "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
            passed = F.coalesce(F.sum(F.col("term") * F.col("share")), F.lit(0.0))
            state = sent.join(links, ["source", "slice"] if sliced else "source").groupBy("node").agg(
                F.max("slices").alias("slices"), passed.alias("term"),
                (F.sum(F.when(own, F.col("total"))) + passed).alias("total"),
                F.max(F.when(own, F.col("old_term"))).alias("old_term"),
                F.max(F.when(own, F.col("old_total"))).alias("old_total"))
        state = staged(state, "rank_terms")
        added = F.col("total") - F.col("old_total")
        ratio = F.when(F.col("old_term") > 0, F.col("term") / F.col("old_term"))
        seen = state.agg(F.min(ratio).alias("low"), F.max(ratio).alias("high"),
                         F.max(added / F.col("total")).alias("added"), F.sum("total").alias("total"),
                         F.sum(added).alias("all_added")).first()
        low, high = seen["low"] or 0.0, seen["high"] or 0.0
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if (most - least) / 2 * (seen["added"] or 0.0) <= tolerance:
                break
        state = state.drop("old_term", "old_total")
    left = (least + most) / 2
    whole = (seen["total"] or 1.0) + left * (seen["all_added"] or 0.0)
    return state.select("node", ((F.col("total") + left * added) / whole).alias("rank"))
