# Every row built in this module (comments, log lines, page counts, messages,
# readings, orders) is made up for the tests.
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens, word_tokens
from quarry.plans import words
from tests.tables import write_table


def tokens(spark, fn, text):
    return spark.createDataFrame([(text,)], "t STRING").select(fn(F.col("t"))).first()[0]


def test_whitespace_tokens_keep_case_and_punctuation(spark):
    assert tokens(spark, whitespace_tokens, "a  A a.") == ["a", "A", "a."]
    # Unicode spaces and the information separators split; nothing else does.
    assert tokens(spark, whitespace_tokens, "x y　z\x1cw v") == \
        ["x", "y", "z", "w", "v"]
    assert tokens(spark, whitespace_tokens, "  \n ") == []


def test_word_tokens_split_punctuation_and_lower_case(spark):
    assert tokens(spark, word_tokens, "\"Don't_stop, don't") == ["don", "t", "stop", "don", "t"]
    assert tokens(spark, word_tokens, "ÉCOLE—Été") == ["école—été"]
    assert tokens(spark, word_tokens, "") == []


def test_word_counts_on_documents(spark, tmp_path):
    data = str(tmp_path / "data")
    write_table(spark, data, "documents",
                [(1, "a  A a.", "en", "s", 7), (2, "\"Don't_stop, don't", "en", "s", 18),
                 (3, "", "en", "s", 0), (4, None, "en", "s", 0)],
                "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    out = str(tmp_path / "wc")
    got = [tuple(r) for r in words.word_count(spark, data, out).collect()]
    assert got == sorted([("A", 1), ("a", 1), ("a.", 1), ("\"Don't_stop,", 1), ("don't", 1)])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert "a. 1" in lines
    got = dict(tuple(r) for r in words.word_count_normalized(spark, data).collect())
    assert got == {"a": 3, "don": 2, "t": 2, "stop": 1}
    top = [tuple(r) for r in words.top_words(spark, data, n=2).collect()]
    assert top == [("a", 3), ("don", 2), ("t", 2)]
