"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are hashed into leaves.  The leaves of each tree (a language, a source, a day) are
ordered by key and folded in runs of eight up to the tree's root; the roots of all trees
are folded likewise into the root of the dataset.  A row's proof holds the digests beside
its path, so anyone with the row, its proof and the root can tell whether it is unchanged.

A *superblock* is a whole subtree, by default of 8**4 leaves.  First every superblock is reduced to its
top node, which leaves one row in 4096, and the tops are treated the same way until one node
is left.  On the way down, the leaves of each superblock meet the path above its top, and one
task finishes their proofs and folds them.  Only digests are shuffled, never the rows'
contents, and a task holds one superblock however many rows a tree has.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.paths import staged

BITS = 3
RUN = 1 << BITS


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of the fields, each as its UTF-8 length, ``:`` and value, or ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]).cast("binary"), 256)


def digest(nodes: Sequence[str]) -> str:
    """The parent of a run of nodes."""
    return sha256("".join(nodes).encode()).hexdigest()


def fold(node: str, path: Sequence[str]) -> str:
    """The root that ``node`` leads to by its proof: the digests before and after it, by level."""
    for before, after in zip(path[::2], path[1::2]):
        node = digest([before, node, after])
    return node


def _levels(nodes: list[str], in_tree: int, height: int) -> list[list[str]]:
    """The nodes of one superblock and of each level above them, up to its top."""
    levels = [nodes]
    while len(levels) <= height if in_tree > RUN ** height else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(last[k:k + RUN]) for k in range(0, len(last), RUN)])
    return levels


def _blocks(nodes: int, height: int) -> int:
    """How many superblocks hold that many nodes."""
    return -(-nodes // RUN ** height)


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """Every superblock of ``nodes`` as one node of the next layer."""

    def top(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        tree, in_tree, block = map(int, key)
        last = _levels(group.sort_values("at")["node"].tolist(), in_tree, height)[-1][0]
        return pd.DataFrame({"tree": [tree], "at": [block],
                             "in_tree": [_blocks(in_tree, height)], "node": [last]})

    block = F.shiftright("at", BITS * height).alias("block")
    return staged(nodes.select("tree", "at", "in_tree", "node").groupBy("tree", "in_tree", block)
                  .applyInPandas(top, "tree long, at long, in_tree long, node string"),
                  "manifest_tops")


def _prove(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with the proof up to the root, and the root that ``seen`` folds to.

    ``above`` has the path from the top of each superblock.
    """
    key_type = nodes.schema["key"].dataType.simpleString()

    def descend(group: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at", ignore_index=True)
        levels = _levels(group["node"].tolist(), int(group["in_tree"].iat[0]), height)
        outer = list(top["path"].iat[0])
        paths = []
        for k in range(len(group)):
            path = []
            for level in levels[:-1]:
                first = k - k % RUN
                path += ["".join(level[first:k]), "".join(level[k + 1:first + RUN])]
                k //= RUN
            paths.append(path + outer)
        return group[["key", "tree", "at", "node"]].assign(
            path=paths, subroot=top["subroot"].iat[0], root=top["root"].iat[0],
            folded_root=[fold(seen, path) for seen, path in zip(group["seen"], paths)])

    block = F.shiftright("at", BITS * height).alias("block")
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", F.col("at").alias("block"))
                                                ).applyInPandas(
        descend, f"key {key_type}, tree long, at long, node string, path array<string>, "
                 "subroot string, root string, folded_root string")


def _above(nodes: DataFrame, longest: int, trees: int, height: int) -> DataFrame:
    """(tree, at, path, subroot, root) of nodes that are at most ``longest`` to a tree."""
    inner = nodes.select("tree", "at", "in_tree", "node", F.col("node").alias("seen"),
                         F.lit(0).alias("key"))
    columns = ["tree", "at", "path", "subroot", "root"]
    if longest > 1:
        above = _above(_tops(nodes, height), _blocks(longest, height), trees, height)
        return _prove(inner, above, height).select(columns)
    if trees > 1:  # The roots of the trees are the leaves of the last tree.
        roots = inner.withColumns({"at": F.col("tree"), "tree": F.lit(0).cast("long"),
                                   "in_tree": F.lit(trees).cast("long")})
        above = _above(_tops(roots, height), _blocks(trees, height), 1, height)
        proved = _prove(roots, above, height)
        return proved.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "path",
                             F.col("node").alias("subroot"), "root")
    return nodes.select("tree", "at", F.array().cast("array<string>").alias("path"),
                        F.col("node").alias("subroot"), F.col("node").alias("root"))


def _placed(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """``leaves`` with their tree and place in it; the longest tree's size and the number of trees.

    Rows are put in order across partitions, numbered where they lie, and the number is
    corrected by what lies before each tree's part of each partition.
    """
    order = ["tree_name", "key", "node", "row"]
    ordered = staged(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()), "manifest_leaves")
    part = F.shiftright("row", 33)
    runs = ordered.groupBy("tree_name", part.alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    # One row for each partition and tree.
    tree = Window.partitionBy("tree_name")
    starts = staged(runs.select(
        F.col("tree_name").alias("name"), F.col("part").alias("_part"), "first",
        (F.dense_rank().over(Window.orderBy("tree_name")) - 1).cast("long").alias("tree"),
        F.sum("n").over(tree).alias("in_tree"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before")), "manifest_runs")
    longest, last = starts.agg(F.max("in_tree"), F.max("tree")).first()
    placed = ordered.join(starts, F.col("tree_name").eqNullSafe(F.col("name"))
                          & (part == F.col("_part"))).select(
        "key", "tree", (F.col("row") - F.col("first") + F.col("before")).alias("at"),
        "in_tree", "node", "seen")
    return placed, longest or 1, (last or 0) + 1


def merkle_manifest(rows: DataFrame, fields: Sequence[str], key: str = "doc_id",
                    tree: str = "lang", seen: Column | None = None, height: int = 4
                    ) -> DataFrame:
    """(key, leaf, subroot, root, path, folded_root, verified) for every row of ``rows``.

    ``leaf`` hashes the ``fields``; ``subroot`` is the root of the row's tree and ``root`` that
    of the dataset.  ``path`` is the proof: for each level, the run's digests before and after
    the row's own.  ``seen`` is the digest of the row as found now, by default its leaf;
    ``verified`` tells whether it still leads to the root.  One task folds ``height`` levels.

    Null is a value of its own in every field and a tree of its own, the first; a null key
    comes first in its tree.  Rows with equal keys are ordered by leaf, so repeated rows are
    leaves beside each other.  Other columns are ignored.  An empty table has no rows here
    either.
    """
    leaf = row_digest([F.col(f) for f in fields])
    leaves = staged(rows.select(
        F.col(key).alias("key"), F.col(tree).cast("string").alias("tree_name"), leaf.alias("node"),
        (leaf if seen is None else seen).alias("seen"),
        F.monotonically_increasing_id().alias("row")), "manifest_rows")
    placed, longest, trees = _placed(leaves)
    placed = staged(placed, "manifest_places")
    above = _above(_tops(placed, height), _blocks(longest, height), trees, height)
    proved = _prove(placed, above, height)
    return proved.select(F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root",
                         "path", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
