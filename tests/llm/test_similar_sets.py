import random

from quarry.llm.similar_sets import _with_component, similar_documents


def expected(texts, percent=80):
    """Every pair of sets compared."""
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((d, len(s), find(d)) for d, s in sets.items())


def _variants(rng, prose):
    """Made-up texts: copies with more and more changed words, and passages that many share."""
    texts, passage = [], prose(60, 99)
    for family in range(12):
        words = prose(rng.choice([6, 30, 120, 400]), family).split()
        for _ in range(rng.choice([1, 5, 30])):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
                own[rng.randrange(len(own))] = rng.choice(["uno", "dos", "tres"])
            texts.append(" ".join(own[:len(own) - rng.choice([0, 0, 1, 5])]))
            words = own if rng.random() < 0.3 else words
    texts += [f"{prose(rng.choice([20, 150, 200]), 500 + k)} {passage}" for k in range(60)]
    texts += ["a b", "A  b", "a b c d", "", None, " \n"] + [texts[0]] * 5
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_equals_comparing_all_pairs(spark, prose):
    for seed, kept in ((1, 1_000_000), (2, 0), (3, 40)):
        texts = _variants(random.Random(seed), prose)
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
        got = sorted(map(tuple, similar_documents(docs, most_frequent=kept).collect()))
        assert got == expected(texts), seed


def test_odd_and_empty_tables(odd_docs):
    got = {(r.doc_id, r.component_id) for r in similar_documents(odd_docs).collect()}
    assert {(1, 1), (5, 1), (2, 2), (3, 3), (4, 4), (6, 6), (None, None)} <= got
    assert similar_documents(odd_docs).count() == 11
    assert similar_documents(odd_docs.limit(0)).collect() == []


def test_lists_of_connected_sets_are_left_out(spark):
    index = spark.createDataFrame([(7, 1), (7, 2), (8, 1), (8, 3), (9, 4), (9, 5)], "token long, set long")
    first = _with_component(index, None)
    assert first.where("component = set").count() == 6
    links = spark.createDataFrame([(1, 2)], "a long, b long")
    second = _with_component(first, links)
    assert sorted(map(tuple, second.select("token", "set", "component").collect())) == [
        (8, 1, 1), (8, 3, 3), (9, 4, 4), (9, 5, 5)]
    links = spark.createDataFrame([(1, 2), (2, 3), (4, 5)], "a long, b long")
    assert _with_component(second, links).collect() == []


def test_repeated_and_missing_ids_with_different_texts(spark, prose):
    same, near = prose(80, 1), prose(80, 1) + " more"
    rows = [(1, same), (1, prose(80, 2)), (1, same), (2, near), (None, prose(80, 3)), (None, prose(80, 3) + " more"),
            (None, prose(80, 4)), (3, prose(80, 4) + " more"), (4, None), (4, "")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [
        (0, 0), (0, 0), (0, 3), (1, 1), (1, 1), (1, 1), (2, 1), (3, 3), (4, 4), (4, 4)]
