from quarry.llm import decontamination
from quarry.llm.decontamination import contamination, drop_contaminated


def _found(spark, texts, items, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    rows = docs.select("doc_id", contamination(docs, bench, **options).alias("f")).collect()
    return docs, bench, {r.doc_id: (r.f.n_words, r.f.hits, r.f.items, r.f.near_items) for r in rows}


def test_exact_and_near_passages(spark, monkeypatch):
    texts = ["One, two three; FOUR five six seven", "one two three four x five six", "two one", None,
             "so it is", "one two three two three four"]
    items = [("b", "one two three four five"), ("a", "Two Three Four"), ("short", "it is"), ("none", "..."),
             (None, "seven")]
    for piece in (decontamination.PIECE_WORDS, 1):  # in one piece, and in many
        monkeypatch.setattr(decontamination, "PIECE_WORDS", piece)
        docs, bench, got = _found(spark, texts, items, width=4, slop=1)
        assert got == {
            0: (7, [0, 1, 2, 3, 4, 6], ["a", "b"], ["a", "b"]),
            1: (7, [0, 1, 2, 3], ["a", "b"], ["a", "b"]),
            2: (2, [], [], []),
            3: (0, [], [], []),
            4: (3, [1, 2], ["short"], ["short"]),
            5: (6, [3, 4, 5], ["a"], ["a"])}
    assert [r.doc_id for r in drop_contaminated(docs, bench, width=4).orderBy("doc_id").collect()] == [2, 3]
