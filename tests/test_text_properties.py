"""Tokenizers against a plain Python tokenizer on generated strings."""

import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens, word_tokens

ALPHABET = (
    "aAbBzZ09éÉßİıΣσςΩ中ー'_-.,!?\"#$%&()*+/:;<=>@[\\]^`{|}~"
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0       "
    " 　​­"
)
PUNCT = re.escape(string.punctuation)


def python_whitespace_tokens(text):
    return text.split()


def python_word_tokens(text):
    return [t.lower() for t in re.split(rf"[\s{PUNCT}]+", text) if t]


def spark_tokens(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    rows = df.select("i", fn(F.col("t")).alias("tokens")).collect()
    return [r.tokens for r in sorted(rows, key=lambda r: r.i)]


@settings(max_examples=5, deadline=None, derandomize=True,
          suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=40, max_size=40))
def test_tokenizers_match_a_plain_python_tokenizer(spark, texts):
    assert spark_tokens(spark, texts, whitespace_tokens) == \
        [python_whitespace_tokens(t) for t in texts]
    got = spark_tokens(spark, texts, word_tokens)
    want = [python_word_tokens(t) for t in texts]
    assert got == want


@settings(max_examples=3, deadline=None, derandomize=True,
          suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=20, max_size=20))
def test_ascii_case_does_not_change_normalized_words(spark, texts):
    swapped = ["".join(c.swapcase() if c.isascii() else c for c in t) for t in texts]
    assert spark_tokens(spark, texts, word_tokens) == spark_tokens(spark, swapped, word_tokens)
