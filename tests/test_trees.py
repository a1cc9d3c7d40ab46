"""Depths in reply trees, on links made up for the tests."""

import random

import pytest

from quarry.operators import trees


def _expected(links):
    found, level, depth = {}, {n for n, p in links if p is None}, 1
    while level:
        found |= dict.fromkeys(level, depth)
        level, depth = {n for n, p in links if p in level and n not in found}, depth + 1
    return found


def _depths(spark, links, work):
    rows = trees.depths(spark.createDataFrame(sorted(links, key=str), "node string, parent string"), str(work)).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.depth for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_depths_equal_a_search_by_levels(spark, tmp_path, seed):
    rng = random.Random(seed)
    # Some nodes have several parents; some links form loops or lead to nodes that are missing.
    links = {(f"n{i}", f"n{rng.randrange(max(1, i - 9), i + 3)}") for i in range(200) for _ in range(rng.choice([1, 1, 1, 2]))}
    links |= {(f"n{i}", None) for i in range(0, 200, 41)}
    assert _depths(spark, links, tmp_path / "w") == _expected(links)


def test_a_long_chain_takes_few_rounds(spark, tmp_path):
    links = {("c0", None)} | {(f"c{i}", f"c{i - 1}") for i in range(1, 5000)} | {("x", "y"), ("y", "x"), ("z", "x")}
    assert _depths(spark, links, tmp_path / "w") == {f"c{i}": i + 1 for i in range(5000)}
    assert len(list((tmp_path / "w").glob("jumps-*"))) <= 16
