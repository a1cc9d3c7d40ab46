"""Batches of texts of similar length, with as little padding as possible.

Training pads every text of a batch to a common length.  The lengths to pad to are chosen
from the histogram of all lengths: dynamic programming finds the bucket boundaries with
the least padding in total.  Inside each bucket, texts form batches that fill a budget of
tokens, padding included.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.documents import read_documents
from quarry.llm.subwords import Subwords, load_ranks
from quarry.sources.paths import staged

BATCHES_PER_GROUP = 64


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` lengths to pad to, with the least padding for the histogram.

    ``lengths`` are distinct and ascending; the last boundary is the largest length.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(float)
    # least[j]: padding of lengths 0..j.  Only one column of costs is held at a time.
    least, choices = lengths * rows[1:] - tokens[1:], []
    for _ in range(min(buckets, n) - 1):
        before, least = np.concatenate([[0.0], least[:-1]]), np.empty(n)
        choice = np.empty(n, np.int64)
        for j in range(n):
            # The last bucket holds lengths i..j.
            through = before[:j + 1] + (lengths[j] * (rows[j + 1] - rows[:j + 1]) - (tokens[j + 1] - tokens[:j + 1]))
            choice[j] = through.argmin()
            least[j] = through[choice[j]]
        choices.append(choice)
    ends, at = [], n - 1
    for choice in reversed(choices):
        ends.append(int(lengths[at]))
        at = choice[at] - 1
        if at < 0:
            return ends[::-1]
    return [int(lengths[at]), *ends[::-1]]


def token_counts(docs: DataFrame, text: str = "text", tokenizer: str | None = None):
    """Column with the number of subwords of whole ``text`` and one end; null is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(Subwords(load_ranks(tokenizer)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.count(t) + 1 for t in texts], dtype="int64")

    # Spark would count a deterministic column once for each filter on it and once more for its value.
    return count.asNondeterministic()(F.coalesce(F.col(text), F.lit("")))


def pack(docs: DataFrame, n_tokens, doc_id: str = "doc_id", longest: int = 4096,
         buckets: int = 16, budget: int = 65536) -> DataFrame:
    """(doc_id, piece, start, n_tokens, padded_to, batch) for every piece of every row.

    ``n_tokens`` is a column with a row's length; a row longer than ``longest`` is cut into
    pieces, all but the last of that length.  A batch holds ``budget // padded_to``
    sequences; batches form side by side in groups of a bounded number of rows, and only
    the last batch of a group may have room left.  Empty tables give no rows.
    """
    measured = docs.select(F.col(doc_id).alias("doc_id"), n_tokens.alias("total")).where("total > 0")
    pieces = staged(measured.select("doc_id", "total", F.explode(F.sequence(
        F.lit(0), ((F.col("total") - 1) / longest).cast("int"))).alias("piece")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * longest).alias("start"),
        F.least(F.lit(longest), F.col("total") - F.col("piece") * longest).alias("n_tokens")),
        "packing_pieces")
    # One row per length, so at most ``longest`` rows.
    histogram = sorted((r.n_tokens, r["count"]) for r in pieces.groupBy("n_tokens").count().collect())
    if not histogram:
        return pieces.select("*", F.lit(0).cast("long").alias("padded_to"), F.lit("").alias("batch"))
    lengths, counts = np.array(histogram).T
    ends = best_boundaries(lengths, counts, buckets)
    padded = groups = None
    for low, end in zip([0, *ends], ends):
        rows = int(counts[(lengths > low) & (lengths <= end)].sum())
        many = 1 + rows // (max(1, budget // end) * BATCHES_PER_GROUP)
        inside = F.col("n_tokens") <= end
        padded = F.when(inside, end) if padded is None else padded.when(inside, end)
        groups = F.when(inside, many) if groups is None else groups.when(inside, many)
    order = F.xxhash64("doc_id", "piece")
    grouped = pieces.withColumns({"padded_to": padded.cast("long"),
                                  "_group": F.pmod(order, groups)})
    place = F.row_number().over(Window.partitionBy("padded_to", "_group").orderBy(order, "doc_id"))
    number = F.floor((place - 1) / F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_to"))))
    return grouped.withColumn(
        "batch", F.concat_ws("-", "padded_to", "_group", number)).drop("_group")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents, by subword count."""
    docs = read_documents(spark, data_dir)
    return pack(docs, token_counts(docs))
