"""Word counts over document texts.

Tokenizing is a JVM regex split plus ``explode``; counting is a ``groupBy`` with
map-side partial aggregation, so frequent words ("the") are combined inside each task
before the shuffle.  The sorted listing is written as 'word count' text lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens, word_tokens
from quarry.operators.relational import top_n_ties
from quarry.sources.paths import output_path, staged
from quarry.sources.tables import read_table, spread


def count_tokens(texts: DataFrame, tokens: Column) -> DataFrame:
    """(word, count) over every token produced by ``tokens`` for each row."""
    return (texts.select(F.explode(tokens).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def _write_listing(counts: DataFrame, path: str) -> DataFrame:
    """Write 'word count' lines sorted by word; return the counts, sorted."""
    counts = staged(counts, "word_counts")
    line = F.concat_ws(" ", F.col("word"), F.col("count").cast("string"))
    counts.orderBy("word").select(line.alias("value")).write.mode("overwrite").text(path)
    return counts.orderBy("word")


def word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whitespace-separated tokens of all documents, case and punctuation kept."""
    docs = spread(read_table(spark, data_dir, "documents").select("text"))
    counts = count_tokens(docs, whitespace_tokens(F.col("text")))
    return _write_listing(counts, output_path(spark, out, "word_count"))


def word_count_normalized(spark: SparkSession, data_dir: str, out: str | None = None
                          ) -> DataFrame:
    """Lower-cased words of all documents, split on white space and ASCII punctuation."""
    docs = spread(read_table(spark, data_dir, "documents").select("text"))
    counts = count_tokens(docs, word_tokens(F.col("text")))
    return _write_listing(counts, output_path(spark, out, "word_count_normalized"))


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent normalized words (plus ties with the n-th)."""
    docs = spread(read_table(spark, data_dir, "documents").select("text"))
    counts = count_tokens(docs, word_tokens(F.col("text")))
    return top_n_ties(counts, "count", n).orderBy(F.desc("count"), "word")


# --- the same results in plain SQL over the raw ``documents`` table ---------------------

_WS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}")
_PUNCT = r"""!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~"""

WHITESPACE_TOKEN_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[{_WS}]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word ORDER BY word
"""

NORMALIZED_WORD_COUNTS_SQL = f"""
SELECT lower(t) AS word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[{_WS}{_PUNCT}]+')) AS t FROM documents)
WHERE t <> '' GROUP BY 1 ORDER BY 1
"""

MOST_FREQUENT_WORDS_SQL = f"""
WITH c AS ({NORMALIZED_WORD_COUNTS_SQL})
SELECT word, count FROM c
WHERE count >= (SELECT min(count) FROM (SELECT count FROM c ORDER BY count DESC LIMIT 20))
ORDER BY count DESC, word
"""
