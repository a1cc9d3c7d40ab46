"""Nearest colours, related forums and comment search, on rows made up for the tests."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.nearest import nearest_points
from quarry.plans import colours, forums, search
from tests.tables import comment_row, plan_of, write_table


def test_neighbours_equal_all_pairs(spark):
    rng = random.Random(3)
    # A dense heap, a thin cloud, one far point, and a grid with many equal distances.
    places = ([(rng.gauss(0, .5), rng.gauss(0, .5)) for _ in range(150)] + [(60.0, -60.0)]
              + [(rng.uniform(-60, 60), rng.uniform(-60, 60)) for _ in range(60)]
              + [(float(x), float(y)) for x in range(20, 26) for y in range(20, 26)])
    points = [(i, *p, rng.choice([1, 1, 3])) for i, p in enumerate(places)]
    asked = [(i, *p) for i, p in enumerate(places[::3] + [(-63.0, 63.0), (40.0, 0.5)])]
    queries = spark.createDataFrame(asked, "q long, x double, y double")
    table = spark.createDataFrame(points, "p long, x double, y double, weight long")
    for k in (1, 5, 10_000):
        want = set()
        for q, x, y in asked:
            ranked = sorted((math.dist((x, y), p[1:3]), p[0], p[3]) for p in points)
            held, last = 0, math.inf
            for d, _, weight in ranked:
                held += weight
                if held >= k:
                    last = d
                    break
            want |= {(q, p) for d, p, _ in ranked if d <= last + 1e-9}
        got = nearest_points(queries, table, ["x", "y"], k, 0.25, 64.0).select("q", "near.p").collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_cubes_are_not_collected_on_the_driver(spark):
    points = spark.range(50).selectExpr("id p", "double(id) x", "1L weight")
    plan = plan_of(nearest_points(points.select("x"), points, ["x"], 3, 0.5, 64.0))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_colours_find_their_own_samples_and_ties(spark, tmp_path):
    rows = [(1, 0, 0, 0, "black", "1"), (2, 0, 0, 0, "ink", None), (2, 0, 0, 0, "ink", None),
            (3, 0, 0, 1, "night", "1"), (4, 255, 255, 255, None, "1")]
    write_table(spark, str(tmp_path), "colour_samples", rows)
    near = colours.nearest_colours(spark, str(tmp_path), 1)
    assert "Broadcast" not in plan_of(near)
    found = near.collect()
    assert sorted((r.R, r.B, r.sample_id, r.word) for r in found) == [
        (0, 0, 1, "black"), (0, 0, 2, "ink"), (0, 1, 3, "night"), (255, 255, 3, "night")]
    assert all(r.distance == 0 for r in found if r.R == 0)
    assert colours.nearest_colours(spark, str(tmp_path), 9).count() == 9


def _overlaps(members, n):
    authors = {}
    for forum, author in members:
        authors.setdefault(forum, set()).add(author)
    want = set()
    for a, ours in authors.items():
        rated = [(len(ours & theirs) / len(ours | theirs), b, len(ours & theirs))
                 for b, theirs in authors.items() if a != b and ours & theirs]
        last = sorted((s for s, _, _ in rated), reverse=True)[:n][-1:] or [2]
        want |= {(a, b, shared, round(s, 12)) for s, b, shared in rated if s >= last[0]}
    return want


@pytest.mark.parametrize("busy", [0, 3, 1000])
def test_forums_equal_all_pairs_whoever_is_busy(spark, busy):
    rng = random.Random(busy)
    members = {(f"f{f}", f"a{int(rng.paretovariate(0.6)) % 40}") for f in range(40)
               for _ in range(rng.choice([1, 2, 3, 12]))}
    members |= {(f"f{f}", "[deleted]") for f in range(0, 40, 2)} | {("alone", "nobody else")}
    table = spark.createDataFrame(sorted(members), "subreddit string, author string")
    for n in (1, 4):
        got = forums.forum_overlaps(table, n, busy).collect()
        assert len(got) == len(set(got))
        assert {(r.subreddit, r.related, r.shared, round(r.similarity, 12)) for r in got} == _overlaps(members, n)


def test_related_forums_example(spark, tmp_path):
    rows = [comment_row(str(i), forum, 1, author) for i, (forum, author) in enumerate(
        [("A", "ann"), ("A", "bob"), ("B", "bob"), ("B", "bob"), ("C", "ann"), ("C", "bob"), ("C", "cy")])]
    write_table(spark, str(tmp_path), "comment_dump", rows)
    got = [(r[0], r[1], r[2], round(r[3], 4)) for r in forums.related_forums(spark, str(tmp_path), 1).collect()]
    assert sorted(got) == [("A", "C", 2, 0.6667), ("B", "A", 1, 0.5), ("C", "A", 2, 0.6667)]


def test_search_scores_and_follows_new_comments(spark, tmp_path):
    data, index = str(tmp_path), "found.here"
    texts = {"a": "LOL, a link!", "b": "lol lol lol", "c": "nothing here", "d": "", "e": "a Link: link; lol"}

    def load(also=()):
        rows = [comment_row(i, "s", 1, body=body) for i, body in [*texts.items(), ("a", texts["a"]), *also]]
        write_table(spark, data, "comment_dump", rows)

    def scores(query, also=()):
        bodies = [(i, b.lower().replace(",", " ").replace("!", "").replace(":", "").replace(";", "").split())
                  for i, b in [*texts.items(), *also]]
        mean, got = sum(len(b) for _, b in bodies) / len(bodies), Counter()
        for word in query:
            held = sum(word in b for _, b in bodies)
            for i, b in bodies:
                tf = b.count(word)
                got[i] += (math.log(1 + (len(bodies) - held + .5) / (held + .5)) * 2.2 * tf
                           / (tf + 1.2 * (.25 + .75 * len(b) / mean)))
        return {i: pytest.approx(s) for i, s in got.items() if s}

    load()
    found = search.comment_search(spark, data, "Link lol LINK", index=index).collect()
    assert {r.id: r.score for r in found} == scores(["lol", "link"])
    assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)
    assert {r.id: r.body for r in found} == {i: texts[i] for i in "abe"}
    assert search.search_index(spark, "?! absent", index=index).count() == 0
    # The same text again under another id: tied with the first place.
    load([("b2", "lol lol lol")])
    found = search.comment_search(spark, data, "lol", 1, index).collect()
    assert [(r.id, r.score) for r in found] == [(i, scores(["lol"], [("b2", "lol lol lol")])[i]) for i in ("b", "b2")]


def test_words_are_counted_text_by_text(spark):
    texts = ["b a, B c a b", "", "one", "!?", "a a a", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select(
        "k", search.word_counts(F.col("text")).alias("found")).collect()
    assert {r.k: {w.word: w.times for w in r.found or []} for r in rows} == {
        k: Counter((t or "").lower().replace(",", "").replace("!?", "").split()) for k, t in enumerate(texts)}


def test_comments_are_read_and_counted_once(spark, tmp_path):
    rows = [comment_row("a", "s", 1, body="x y x"), comment_row("b", "s", 1, body=None),
            comment_row("b", "s", 1, body=None), comment_row("c", "s", 1, body=""), comment_row("a", "s", 1, body="x")]
    write_table(spark, str(tmp_path), "comment_dump", rows)
    found = search.comment_search(spark, str(tmp_path), "x", index="found.once")
    # The stored comments were searched before; the result is sorted from what was found.
    assert not any("once_texts" in file for file in found.inputFiles())
    assert [(r.id, r.body) for r in found.collect()] == [("a", "x"), ("a", "x y x")]
    texts = {(r.id, r.body, r.length, tuple(map(tuple, r.words or []))) for r in spark.table("found.once_texts").collect()}
    assert texts == {("a", "x y x", 3, (("x", 2), ("y", 1))), ("a", "x", 1, (("x", 1),)), ("b", None, None, ()),
                     ("c", "", 0, ())}
    assert spark.table("found.once_totals").collect() == [(4, pytest.approx(4 / 3))]


def test_search_without_comments(spark, tmp_path):
    write_table(spark, str(tmp_path), "comment_dump", [])
    assert search.comment_search(spark, str(tmp_path), index="found.none").collect() == []
