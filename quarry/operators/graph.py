"""Level-synchronous breadth-first search over an edge table.

Each round joins only the current frontier (the nodes first reached in the previous
round) with the edges, removes nodes already reached with a left-anti join, and keeps one
parent per new node (the smallest id).  Every level is written as its own Parquet folder
under a shared work folder before the next round starts, so:

* the plan of a round never grows with the number of rounds (the lineage is cut by the
  written table, which also survives lost executors);
* a small frontier is read back with an exact file size, so Spark broadcasts it on its
  own and the edge table is not shuffled; a large one falls back to a shuffle join, with
  adaptive execution splitting partitions of hub nodes with many edges;
* the visited set is simply all level folders read together.

The driver only loops over rounds.  The size of each new level (and whether it holds
the node searched for) is observed as a metric of the write itself, so a round is one
Spark job plus the optional snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.paths import staged


def _level(work: str, distance: int) -> str:
    return f"{work}/distance={distance}"


def source_part(node, parts: int):
    """The storage partition of an edge table that holds the edges leaving ``node``."""
    return F.pmod(F.xxhash64(node), F.lit(parts)).cast("int")


def edge_part_count(spark: SparkSession, minimum: int = 16, maximum: int = 4096) -> int:
    """Hash partitions for an edge table: the session's shuffle partitions, kept in range."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", str(minimum)))
    return max(minimum, min(maximum, shuffle))


def store_edges(edges: DataFrame, path: str, parts: int, seeds: DataFrame | None = None
                ) -> DataFrame:
    """Write (source, node) edges for ``breadth_first``; return them read back.

    Two things are added to each edge:

    * ``part``, a hash of ``source``.  Each search round records which parts its new
      level's nodes hash to (at most ``parts`` values, observed while the level is
      written) and the next round reads only those parts, so rounds with small
      frontiers read a fraction of the edges.
    * with ``seeds`` (the search's start nodes), ``revisit``: whether the target can be
      reached more than once, i.e. it has two or more incoming edges, or it is a seed
      and has any.  Any other node has one way in and is found exactly once, so a round
      only checks targets of ``revisit`` edges against the nodes already reached.  In a
      tree-like graph (reply links) that set is small, and a round costs its frontier
      rather than everything reached so far; in a graph where most nodes have several
      incoming edges the flag buys nothing, so callers leave ``seeds`` out.

    Rows are range-partitioned on (part, source, node) before the write: tasks get even
    shares (a hub's edges are split over several tasks) and each writes the few parts
    its range covers.
    """
    spark = edges.sparkSession
    edges = edges.select("source", "node")
    if seeds is not None:
        indegree = edges.groupBy("node").agg(F.count(F.lit(1)).alias("_in"))
        entered = seeds.select("node").join(indegree, "node", "left_semi")
        again = indegree.where(F.col("_in") >= 2).select("node").unionByName(entered).distinct()
        edges = (edges.join(again.withColumn("revisit", F.lit(True)), "node", "left")
                 .select("source", "node",
                         F.coalesce("revisit", F.lit(False)).alias("revisit")))
    flagged = edges.withColumn("part", source_part(F.col("source"), parts))
    (flagged.repartitionByRange("part", "source", "node")
     .write.mode("overwrite").partitionBy("part").parquet(path))
    # With its schema given, an edge table without edges can be read too.
    return spark.read.schema(flagged.schema).parquet(path)


def breadth_first(spark: SparkSession, edges: DataFrame, seeds: DataFrame, work: str,
                  start: int = 0, max_hops: int | None = None, stop_node: int | None = None,
                  snapshot_dir: str | None = None, with_path: bool = False,
                  edge_parts: int | None = None) -> DataFrame:
    """Expand ``seeds`` along ``edges`` level by level.

    ``edges`` has columns (source, node); with ``edge_parts`` it is a table written by
    ``store_edges`` (for the same ``seeds``) with that many parts, whose layout lets
    each round read only the edges of frontier nodes and check only revisitable nodes
    against the nodes already reached.  ``seeds`` has (node, parent) and, when
    ``with_path``, an array ``path`` ending at the node.  Seeds get distance ``start``.
    The search stops after ``max_hops`` rounds (None: until no new node is found), or
    once ``stop_node`` has been reached.  When ``snapshot_dir`` is given, the rows found
    so far are written there as CSV after every round, one folder ``iter-<round>`` each.

    Returns the reached nodes read back from ``work``: node, parent, distance[, path].
    """
    cols = ["node", "parent"] + (["path"] if with_path else [])
    # With a ``revisit`` flag on the edges, levels are written partitioned by it and
    # rounds read back only the reached nodes that another edge could lead to again.
    tracked = "revisit" in edges.columns

    def write_level(level: DataFrame, distance: int) -> tuple[int, bool, list[int]]:
        """Write one level; return its row count, whether it holds ``stop_node`` and the
        edge-table partitions its nodes hash to."""
        seen = Observation()
        hit = (F.max((F.col("node") == F.lit(stop_node)).cast("int")) if stop_node is not None
               else F.lit(0))
        parts = (F.collect_set(source_part(F.col("node"), edge_parts)) if edge_parts
                 else F.array())
        writer = level.observe(seen, F.count(F.lit(1)).alias("rows"), hit.alias("hit"),
                               parts.alias("parts")).write.mode("overwrite")
        if tracked:
            writer = writer.partitionBy("revisit")
        writer.parquet(_level(work, distance))
        metrics = seen.get
        return metrics.get("rows", 0), bool(metrics.get("hit")), list(metrics.get("parts") or [])

    first = seeds.select(*cols).distinct()
    if tracked:
        entered = (edges.where("revisit").select("node").distinct()
                   .withColumn("_in", F.lit(True)))
        first = (first.join(entered, "node", "left")
                 .select(*cols, F.coalesce("_in", F.lit(False)).alias("revisit")))
    # Levels are read with their schema, as an empty level partitioned by ``revisit`` has
    # no file to take one from.
    level_schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "revisit"
                                 else f for f in first.schema])
    all_levels = spark.read.schema(
        T.StructType([*level_schema, T.StructField("distance", T.IntegerType())]))

    def reached() -> DataFrame:
        return all_levels.parquet(work).select(*cols, "distance")

    _, stop, parts = write_level(first, start)
    distance, rounds = start, 0
    while not stop and (max_hops is None or rounds < max_hops):
        frontier = spark.read.schema(level_schema).parquet(_level(work, distance)).alias("f")
        needed = edges.where(F.col("part").isin(parts)) if edge_parts else edges
        step = needed.alias("e").join(frontier, F.col("e.source") == F.col("f.node"))
        candidate = [F.col("e.node").alias("node"), F.col("f.node").alias("parent")]
        if with_path:
            candidate.append(F.concat(F.col("f.path"), F.array(F.col("e.node"))).alias("path"))
        seen = all_levels.parquet(work)
        if tracked:
            candidate.append(F.col("e.revisit").alias("revisit"))
            seen = seen.where(F.col("revisit").cast("boolean"))
        fresh = step.select(*candidate).join(seen.select("node"), on="node", how="left_anti")
        group = ["node"] + (["revisit"] if tracked else [])
        if with_path:
            # Keep the path of the smallest parent, together with that parent.
            best = F.min(F.struct("parent", "path")).alias("_best")
            fresh = (fresh.groupBy(*group).agg(best)
                     .select(*group, "_best.parent", "_best.path"))
        else:
            fresh = fresh.groupBy(*group).agg(F.min("parent").alias("parent"))
        found, stop, parts = write_level(fresh, distance + 1)
        rounds += 1
        if snapshot_dir:
            (reached().select("node", "parent", "distance")
             .write.mode("overwrite").option("header", "false")
             .csv(f"{snapshot_dir}/iter-{rounds - 1}"))
        if found == 0:
            break
        distance += 1
    return reached()


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each (source, target) with ``least``, the smallest of its source and its targets."""
    least = links.groupBy("source").agg(F.min("target").alias("least"))
    return links.join(least.withColumn("least", F.least("source", "least")), "source")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (source, target).

    ``component`` is the smallest node that can be reached.  Rounds alternate between
    pointing every larger neighbour of a node, and then the node and its smaller
    neighbours, at the smallest node around it.  Links turn into stars in a number of
    rounds that grows with the logarithm of the longest path, and their number never
    grows.  A node's smallest neighbour is a partial aggregate, so a node with very many
    links is no single task.  Every round is written to shared storage.
    """
    both = edges.where("source IS NOT NULL AND target IS NOT NULL")
    alone = edges.where("source = target").select(F.col("source").alias("node"))
    down = staged(both.where("source <> target").select(
        F.greatest("source", "target").alias("source"),
        F.least("source", "target").alias("target")).distinct(), "component_links")
    before = None
    while True:
        size = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("source", "target").cast(
            "decimal(38,0)"))).first()
        if size == before or not size[0]:
            break
        before = size
        around = down.unionByName(down.select(F.col("target").alias("source"),
                                              F.col("source").alias("target")))
        larger = _smallest_neighbour(around).where("target > source").select(
            F.col("target").alias("source"), F.col("least").alias("target")).distinct()
        near = _smallest_neighbour(larger)
        down = staged(near.select("source", F.col("least").alias("target")).unionByName(
            near.where("target <> least").select(F.col("target").alias("source"),
                                                 F.col("least").alias("target"))).distinct(),
            "component_links")
    found = down.select(F.col("source").alias("node"), F.col("target").alias("component"))
    roots = down.select(F.col("target").alias("node"), F.col("target").alias("component"))
    return found.unionByName(roots.distinct()).unionByName(
        alone.distinct().withColumn("component", F.col("node"))).groupBy("node").agg(
        F.min("component").alias("component"))


def triangles(links: DataFrame) -> DataFrame:
    """(node, neighbours, triangles) for every node with a neighbour; directions don't matter.

    ``links`` has (source, target).  Each link is kept at its end with fewer neighbours, so even
    a hub keeps few of its links (at most the square root of twice their number), and pairs of
    links that meet there stay few.
    """
    pairs = staged(links.where("source <> target").select(
        F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct(),
        "neighbours")
    degrees = staged(pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("neighbours")), "neighbour_counts")
    ends = [degrees.select(F.col("node").alias(end), F.struct("neighbours", "node").alias(f"_{end}"))
            for end in ("a", "b")]
    kept = staged(pairs.join(ends[0], "a").join(ends[1], "b").select(
        F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high")).select(
        F.col("low.node").alias("low"), F.col("high.node").alias("high"),
        F.col("high.neighbours").alias("n")), "kept_links")
    x, y = kept.alias("x"), kept.alias("y")
    corners = x.join(y, F.expr("x.low = y.low AND struct(x.n, x.high) < struct(y.n, y.high)")).select(
        F.col("x.low").alias("corner"), F.col("x.high").alias("low"), F.col("y.high").alias("high"))
    counts = corners.join(kept.select("low", "high"), ["low", "high"]).select(
        F.explode(F.array("corner", "low", "high")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("triangles"))
    return degrees.join(counts, "node", "left").select(
        "node", "neighbours", F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles"))
