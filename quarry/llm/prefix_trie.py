"""The trie of conversation openings: every sequence of first turns that conversations share.

Each distinct conversation is a path of turn digests.  With the paths in order, neighbours
share their longest common prefixes (LCP), and those prefixes are exactly the nodes where the
trie branches.  A task takes a stretch of the order and joins neighbours with union-find,
deepest common prefix first: every merge makes the branching node, and a component keeps the
sums of what lies below it.

A node is *open* while conversations outside the stretch may start with it too: these are the
prefixes that the first and last path share with the next stretches.  Everything below an open
node is contracted into one row.  The contracted rows are few and ordered like paths, so they
are joined the same way until no node is open.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.paths import staged

NO_ENDS = sha256(b"").hexdigest()
COUNTS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
ROW = pa.schema([
    ("path", pa.list_(pa.string())), ("chars", pa.list_(pa.int64())), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("node", pa.string()), ("parent", pa.string()),
    *[(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in COUNTS]])
ROW_SQL = ", ".join(f"{f.name} {f.type}" for f in ROW).replace("int64", "long").replace(
    "list<item: long>", "array<long>").replace("list<item: string>", "array<string>")


@dataclass
class Component:
    """Paths that share their first ``depth`` turns, and the sums over the nodes below."""

    path: list[str]
    chars: list[int]
    depth: int
    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    ends_sha256: str | None
    below: list[dict] = field(default_factory=list)  # rows of the children found here

    def merge(self, other: Component) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.ends_sha256 = self.ends_sha256 or other.ends_sha256
        if len(self.below) < len(other.below):
            self.below, other.below = other.below, self.below
        self.below += other.below

    def key(self) -> str:
        return md5("".join(self.path[:self.depth]).encode()).hexdigest()

    def rise(self, depth: int, keyed: bool) -> Iterator[dict]:
        """Finish the nodes deeper than ``depth``, which makes the last one a child there."""
        while self.depth > depth:
            for child in self.below:
                child["parent_conv_id"] = self.conv_id
            self.n_leaves = self.n_leaves or 1
            if self.depth:
                self.saved_tokens += (self.n_convs - 1) * self.chars[self.depth - 1]
            node = {name: getattr(self, name) for name in ["depth", *COUNTS]}
            if keyed:
                node["node"] = self.key()
            yield node
            self.depth, self.n_children, self.ends_sha256, self.below = self.depth - 1, 1, None, [node]


def common_prefix(a: list[str], b: list[str]) -> int:
    """The number of first elements that two lists share."""
    size = min(len(a), len(b))
    return next((k for k in range(size) if a[k] != b[k]), size)


def join_neighbours(parts: list[Component], left: int, right: int, keyed: bool = False
                    ) -> tuple[list[dict], list[Component]]:
    """Finished nodes, and what is left at each open node, of ``parts`` in path order.

    Prefixes of the first path up to ``left`` turns and of the last up to ``right`` are open;
    -1 leaves none open, not even the root.
    """
    shared = [common_prefix(a.path, b.path) for a, b in zip(parts, parts[1:])]
    with_first = list(accumulate([len(parts[0].path), *shared], min))
    with_last = list(accumulate([len(parts[-1].path), *reversed(shared)], min))[::-1]
    # The depth of the deepest open node on each path.
    floor = [max(min(left, a), min(right, b)) for a, b in zip(with_first, with_last)]
    root = list(range(len(parts)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    nodes: list[dict] = []
    closed = [k for k, depth in enumerate(shared) if depth > floor[k]]
    for k in sorted(closed, key=shared.__getitem__, reverse=True):
        a, b = find(k), find(k + 1)
        nodes += parts[a].rise(shared[k], keyed)
        nodes += parts[b].rise(shared[k], keyed)
        parts[a].merge(parts[b])
        root[b] = a
    still_open: dict[tuple[int, bool], Component] = {}
    for k, part in enumerate(parts):
        if root[k] == k:
            nodes += part.rise(floor[k], keyed)
            place = floor[k], with_first[k] >= floor[k]
            if place in still_open:
                still_open[place].merge(part)
            else:
                still_open[place] = part
    if max(left, right) < 0:
        # Paths that share nothing still share the root.
        return nodes, []
    for part in still_open.values():
        key = part.key()
        for child in part.below:
            child["parent"] = key
    return nodes, list(still_open.values())


def _joined(stretches: DataFrame, keyed: bool) -> DataFrame:
    """Nodes (``path`` null) and contracted rows of every stretch."""

    def join(stretch: pa.Table) -> pa.Table:
        rows = sorted(stretch.to_pylist(), key=lambda row: row["path"])
        parts = [Component(r["path"], r["chars"], len(r["path"]), *[r[c] for c in COUNTS])
                 for r in rows]
        nodes, rest = join_neighbours(parts, rows[0]["open_left"], rows[0]["open_right"], keyed)
        for node in nodes:
            node["ends_sha256"] = node["ends_sha256"] or NO_ENDS
        contracted = [{"path": p.path[:p.depth], "chars": p.chars[:p.depth],
                       **{name: getattr(p, name) for name in COUNTS}} for p in rest]
        return pa.Table.from_pylist(nodes + contracted, ROW)

    return staged(stretches.groupBy("stretch").applyInArrow(join, ROW_SQL), "trie_nodes")


def _shared_turns(a: Column, b: Column) -> Column:
    """``common_prefix`` of two array columns; 0 where one is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.coalesce(F.when(differs > 0, differs - 1).otherwise(F.least(F.size(a), F.size(b))),
                      F.lit(0)).cast("int")


def _stretches(paths: DataFrame, count: int) -> DataFrame:
    """``paths`` cut into ``count`` stretches of their order, with the depth open at each end."""
    if count == 1:
        return paths.withColumns({"stretch": F.lit(0), "open_left": F.lit(-1), "open_right": F.lit(-1)})
    cut = staged(paths.repartitionByRange(count, "path").withColumn(
        "stretch", F.spark_partition_id()), "trie_stretches")
    in_order = Window.orderBy("at")  # one row for each stretch
    ends = cut.groupBy(F.col("stretch").alias("at")).agg(
        F.min("path").alias("first"), F.max("path").alias("last")).select(
        "at", _shared_turns(F.lag("last").over(in_order), F.col("first")).alias("open_left"),
        _shared_turns(F.col("last"), F.lead("first").over(in_order)).alias("open_right"))
    return cut.join(staged(ends, "trie_ends"), F.col("stretch") == F.col("at")).drop("at")


def conversation_paths(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation as a path: (conv_id, path, chars, sequence), one digest a turn."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    is_turn = F.col(role).isNotNull() | F.col(text).isNotNull()
    step = F.struct(F.col(turn).alias("turn"), F.md5(F.concat_ws(
        ":", F.length(said[0]).cast("string"), *said).cast("binary")).alias("digest"),
        F.length(said[1]).cast("long").alias("chars"))
    paths = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.when(is_turn, step).alias("step")).groupBy(
        "conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return paths.select("conv_id", F.col("steps.digest").alias("path"),
                        F.col("steps.chars").alias("chars"),
                        F.md5(F.array_join("steps.digest", "").cast("binary")).alias("sequence"))


def _equal_conversations(paths: DataFrame) -> DataFrame:
    """(conv_id, n_convs, ends_sha256) of each distinct sequence; conv_id is its smallest.

    The ids of very many equal conversations are hashed as a stream of pieces in order, so
    none of their lists is ever held whole.
    """
    pieces = paths.groupBy("sequence", F.shiftright("conv_id", 16).alias("piece")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = None
        for batch in batches:
            done = []
            for name, n, first, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if name == sequence:
                    state.update(b"," + ids.encode())
                    count += n
                else:
                    if sequence is not None:
                        done.append((smallest, count, state.hexdigest()))
                    sequence, smallest, count, state = name, first, n, sha256(ids.encode())
            yield _columns(done)
        if sequence is not None:
            yield _columns([(smallest, count, state.hexdigest())])

    return pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select(
        "sequence", "n", "first", "ids").mapInArrow(
        hashed, "first long, n_convs long, ends_sha256 string")


def _columns(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(["first", "n_convs", "ends_sha256"], row)) for row in rows],
        pa.schema([("first", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())]))


def prefix_trie(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text", task_turns: int = 500_000) -> DataFrame:
    """One row for every distinct sequence of first turns (role and text), the empty one included.

    conv_id: the smallest conversation that starts with it; depth: its number of turns;
    parent_conv_id: that of the sequence one turn shorter (null at the root); n_convs:
    conversations that start with it; n_children: sequences one turn longer; n_leaves:
    sequences below it that no conversation continues; saved_tokens: characters that need not
    be computed again when conversations share what is at or below it; ends_sha256: digest of
    the ids of the conversations that end here, ascending and joined by commas.

    Turns are ordered by ``turn``, null first, then by content.  A null role or text is empty;
    a row with neither is no turn, but its conversation counts even if it has none.  Rows
    without a conversation and other columns are ignored.  No conversations, no rows.  Ids are
    integers.  A task joins about ``task_turns`` turns, or the longest conversation.
    """
    paths = staged(conversation_paths(turns, conv_id, turn, role, text), "trie_paths")
    zero = F.lit(0).cast("long")
    rest = _equal_conversations(paths).join(
        paths.select("conv_id", "path", "chars"), F.col("first") == F.col("conv_id")).select(
        "path", "chars", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"),
        zero.alias("saved_tokens"), "ends_sha256")
    size = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    count, rounds = -(-size // task_turns) or 1, []
    while True:
        rounds.append(_joined(_stretches(rest, count), keyed=bool(rounds)))
        if count == 1:
            break
        rest = rounds[-1].where("path IS NOT NULL").select("path", "chars", *COUNTS)
        size = rest.agg(F.sum(F.size("path") + 1)).first()[0]
        count = max(1, min(-(-size // task_turns), count // 2))
    nodes = rounds[0]
    for later in rounds[1:]:
        nodes = nodes.unionByName(later)
    nodes = nodes.where("path IS NULL")
    # Only nodes that were open once are parents from elsewhere.
    parents = nodes.where("node IS NOT NULL").select(
        F.col("node").alias("_node"), F.col("conv_id").alias("_conv_id"))
    return nodes.join(parents, F.col("parent") == F.col("_node"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
