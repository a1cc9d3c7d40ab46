import random
from collections import defaultdict
from itertools import combinations

import pytest

from quarry.operators import cycles
from quarry.operators.cycles import cycle_groups
from quarry.operators.graph import triangles
from quarry.sources.paths import staged


def _reached(edges):
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)

    def walk(start):
        seen, todo = set(), [start]
        while todo:
            for b in after[todo.pop()] - seen:
                seen.add(b)
                todo.append(b)
        return seen

    return {n: walk(n) for n in {n for e in edges for n in e}}


def _groups(edges):
    """Groups of two or more nodes, from everything that each node reaches."""
    reached = _reached(edges)
    return {frozenset(b for b in reached[a] if a in reached[b]) for a in reached if a in reached[a]
            } - {frozenset([a]) for a in reached}


def _found(spark, edges):
    groups = defaultdict(set)
    for node, component in cycle_groups(spark.createDataFrame(edges, "source long, target long")).collect():
        groups[component].add(node)
    # The node that names a group may be left out, as it is its own by default.
    return {frozenset(g | {c}) for c, g in groups.items()} - {frozenset([c]) for c in groups}


@pytest.mark.parametrize("seed", [1, 2])
def test_cycles_equal_mutual_reachability(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(75)]
    edges += [(100, 101), (101, 100), (200, 201), (201, 202), (202, 200), (202, 203), (203, 202), (7, 7)]
    assert _found(spark, edges) == _groups(edges)


def test_long_chain_and_long_cycle(spark):
    n = 600
    chain = [(k, k + 1) for k in range(n)] + [(k + 5000, k + 5001) for k in range(n)] + [(5000 + n, 5000)]
    assert _found(spark, chain) == {frozenset(range(5000, 5001 + n))}


def test_triangles_around_a_hub_equal_brute_force(spark):
    rng = random.Random(3)
    edges = [(0, k) for k in range(1, 200)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(400)]
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = sorted((n, len(around), sum(b in near[a] for a, b in combinations(around, 2)))
                  for n, around in near.items())
    got = triangles(spark.createDataFrame(edges + edges[:9], "source long, target long")).collect()
    assert sorted(map(tuple, got)) == want


def test_cycle_search_collects_no_table_for_a_join(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, name)

    monkeypatch.setattr(cycles, "staged", noted)
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 2), (1, 4), (5, 1)]
    cycle_groups(spark.createDataFrame(edges, "source long, target long"))
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
