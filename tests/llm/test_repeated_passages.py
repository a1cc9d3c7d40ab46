from collections import Counter

from quarry.llm.repeated_passages import remove_repeated_passages


def _by_comparison(texts, width):
    """Remaining words, comparing all windows of all texts."""
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[k:k + width]) for w in words for k in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {k + j for k in range(len(w) - width + 1) if seen[tuple(w[k:k + width])] > 1
                for j in range(width)}
        out.append(" ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_same_words_go_as_when_comparing_all_windows(spark, prose):
    passage = prose(60, 1)
    texts = [f"{prose(50, 2)} {passage} {prose(9, 3)}", f"{passage} {prose(80, 4)}", passage,
             f"{prose(20, 5)} {passage[:150]} {prose(20, 6)}", "ha " * 100, "a b c " * 20 + "end",
             prose(34, 7), prose(35, 7), prose(35, 8), None, "", f"{prose(40, 9)}\n{prose(40, 9)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = _by_comparison(texts, 35)
    for bits in (28, 6):  # a table with room, and one that lets almost everything through
        got = {r.doc_id: r for r in remove_repeated_passages(docs, table_bits=bits).collect()}
        assert [got[k].kept for k in range(len(texts))] == want
        assert all(r.n_words - r.n_removed == len(r.kept.split()) for r in got.values())


def test_short_windows(spark, prose):
    texts = [prose(30, k % 4)[k:] for k in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.kept for r in remove_repeated_passages(docs, width=5, anchor=3).collect()}
    assert [got[k] for k in range(12)] == _by_comparison(texts, 5)
