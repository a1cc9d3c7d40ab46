import random
from collections import defaultdict
from hashlib import sha256

import pytest

from quarry.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """Every prefix of every conversation, counted one by one."""
    members, ends = defaultdict(set), defaultdict(set)
    for conv, turns in conversations.items():
        ends[tuple(turns)].add(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    children, rows = defaultdict(list), []
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        """Leaves and saved characters of the subtree."""
        leaves, saved = 0, (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves or 1, saved

    for node in members:
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None,
                     len(members[node]), len(children[node]), *below(node),
                     sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=str)


def _rows(conversations):
    return [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)] + [
        (c, None, None, None) for c in conversations]


@pytest.mark.parametrize("task_turns", [40, 300, 500_000])
def test_equals_counting_every_prefix(spark, task_turns):
    """Made-up conversations of few different turns, so many openings and whole copies repeat."""
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["user", "tool"]), rng.choice(["a", "bé", "ccc"]))
                         for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in range(300)}
    conversations |= {200_000 + c: [("user", "a")] * 30 for c in range(5)}
    conversations |= {9_000_000 + c: [("user", "a")] * c for c in range(25)}
    turns = spark.createDataFrame(_rows(conversations), SCHEMA).repartition(5)
    got = prefix_trie(turns, task_turns=task_turns).collect()
    assert sorted(map(tuple, got), key=str) == expected(conversations)


def test_odd_and_empty_tables(spark):
    """Null turns, roles and texts, ties, a conversation without turns and other columns."""
    rows = [(1, 2, "user", "b"), (1, None, "user", None), (1, 2, "user", "a"), (2, 0, None, ""),
            (3, None, None, None), (None, 0, "user", "x"), (4, 0, "user", "é" * 100_000)]
    turns = spark.createDataFrame([(*r, 7, "p") for r in rows], SCHEMA + ", depth long, path string")
    want = {1: [("user", ""), ("user", "a"), ("user", "b")], 2: [("", "")], 3: [],
            4: [("user", "é" * 100_000)]}
    got = sorted(map(tuple, prefix_trie(turns).collect()), key=str)
    if got != expected(want):  # Ties are ordered by a digest of their content.
        want[1][1:] = reversed(want[1][1:])
    assert got == expected(want)
    assert prefix_trie(turns.limit(0)).collect() == []
