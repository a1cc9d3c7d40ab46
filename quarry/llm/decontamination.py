"""Passages of a benchmark found in documents, through a positional inverted index.

The index is distributed by document: every shard of documents stores, for each word of
the benchmark, the sorted positions where it occurs.  A test phrase is looked up by
starting from the postings of its rarest word in the shard, shifted by the word's place
in the phrase, and intersecting them with the postings of its other words in order of
rarity.  What is left are exact occurrences.  With ``slop`` the other words may each lie
that many places off, which also finds passages with words dropped, added or swapped.

The benchmark is sent to all tasks in pieces of bounded size; documents are never
shuffled.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.documents import read_documents, text_bytes
from quarry.sources.tables import read_table

# Words are runs of 0-9, a-z and any non-ASCII character, after lower-casing A-Z.
WORD_BYTES = bytes(c if chr(c).isdigit() or chr(c).islower() or c > 127 else 32
                   for c in bytes(range(128)).lower()) + bytes(range(128, 256))
SHARD_WORDS = 1_000_000
PIECE_WORDS = 2_000_000
FOUND = "n_words long, hits array<int>, items array<string>, near_items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class TestPhrases:
    """All windows of ``width`` words of the given items, as word numbers.

    An item of fewer words is one shorter window, padded with -1.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], width: int) -> None:
        self.ids: dict[bytes, int] = {}
        rows, owners = [], []
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in words_of(text)]
            for at in range(max(1, len(words) - width + 1) if words else 0):
                window = words[at:at + width]
                rows.append(window + [-1] * (width - len(window)))
                owners.append(item)
        self.words = np.array(rows, np.int64).reshape(-1, width)
        self.owners = np.array(owners, object)
        self.lengths = (self.words >= 0).sum(1)


class PostingsShard:
    """Postings of one shard of documents: where each benchmark word occurs."""

    def __init__(self, texts: list[list[bytes]], ids: dict[bytes, int], gap: int) -> None:
        lengths = np.array([len(t) for t in texts], np.int64)
        # Empty places around every document keep phrases from running across two.
        self.starts = np.concatenate([[0], np.cumsum(lengths + gap)[:-1]]) + gap
        self.at = np.full(int(lengths.sum() + gap * (len(texts) + 1)), -2, np.int64)
        for start, words in zip(self.starts.tolist(), texts):
            self.at[start:start + len(words)] = np.fromiter(
                map(ids.get, words, repeat(-2)), np.int64, len(words))
        places = np.flatnonzero(self.at >= 0)
        self.keys = np.sort(self.at[places] * len(self.at) + places)  # by word, then place
        self.first = np.searchsorted(self.keys, np.arange(len(ids) + 1) * len(self.at))
        self.counts = np.diff(self.first)

    def find(self, phrases: TestPhrases, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, start, exact) for every place where a phrase occurs, or nearly does."""
        rarity = np.where(phrases.words >= 0, self.counts[phrases.words], len(self.at))
        order = np.argsort(rarity, axis=1, kind="stable")
        rows = np.arange(len(order))
        rarest = phrases.words[rows, order[:, 0]]
        sizes = np.where(rarity.min(1) > 0, self.counts[rarest], 0)
        phrase = np.repeat(rows, sizes)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        posting = self.keys[self.first[rarest][phrase] + within] % len(self.at)
        start = posting - order[phrase, 0]
        exact = np.ones(len(phrase), bool)
        for k in range(1, phrases.words.shape[1]):
            place = order[phrase, k]
            word = phrases.words[phrase, place]
            expected = np.clip(start + place, 0, len(self.at) - 1)
            same = (self.at[expected] == word) | (word < 0)
            close = same
            if slop:
                wanted = word * len(self.at) + expected
                nearest = np.searchsorted(self.keys, wanted - slop)
                found = self.keys[np.minimum(nearest, len(self.keys) - 1)]
                close = same | ((nearest < len(self.keys)) & (found <= wanted + slop)
                                & (found >= wanted - slop))
            phrase, start, exact = phrase[close], start[close], (exact & same)[close]
        return phrase, start, exact


def _search(texts: list[list[bytes]], phrases: TestPhrases, slop: int) -> list[tuple]:
    width = phrases.words.shape[1]
    shard = PostingsShard(texts, phrases.ids, width + slop)
    phrase, start, exact = shard.find(phrases, slop)
    steps = np.zeros(len(shard.at) + 1, np.int64)
    np.add.at(steps, start[exact], 1)
    np.add.at(steps, start[exact] + phrases.lengths[phrase[exact]], -1)
    hit = np.cumsum(steps) > 0
    # A near match may start just before its document.
    document = np.searchsorted(shard.starts - width - slop, start, "right") - 1
    items: list[set] = [set() for _ in texts]
    near: list[set] = [set() for _ in texts]
    for d, p, e in set(zip(document.tolist(), phrase.tolist(), exact.tolist())):
        if phrases.owners[p] is not None:
            near[d].add(phrases.owners[p])
            if e:
                items[d].add(phrases.owners[p])
    return [(len(words), np.flatnonzero(hit[s:s + len(words)]), sorted(items[d]), sorted(near[d]))
            for d, (s, words) in enumerate(zip(shard.starts.tolist(), texts))]


def benchmark_passages(spark: SparkSession, items: list[tuple[str | None, bytes]],
                       width: int, slop: int):
    """A function from a column of UTF-8 texts to what of ``items`` occurs in them."""
    phrases = spark.sparkContext.broadcast(TestPhrases(items, width))

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        out, shard, size = [], [], 0
        for text in texts:
            shard.append(words_of(text))
            size += len(shard[-1])
            if size >= SHARD_WORDS:
                out += _search(shard, phrases.value, slop)
                shard, size = [], 0
        if shard:
            out += _search(shard, phrases.value, slop)
        return pd.DataFrame(out, columns=["n_words", "hits", "items", "near_items"])

    return found


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", width: int = 10,
                  slop: int = 0) -> Column:
    """Column with the benchmark passages found in ``text``: a struct of

    ``n_words``, ``hits`` (places of the words inside an occurrence of a window),
    ``items`` (sorted ids of the items with an exact occurrence) and ``near_items`` (of
    those with an occurrence within ``slop``, exact ones included).

    Null and empty texts have no words.  An item without words is never found; one
    without an id marks words but is not listed; repeated items count once.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"),
                             text_bytes(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    pieces = 1 + int(size) // (8 * PIECE_WORDS)
    found = []
    for piece in range(pieces):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(pieces)) == piece).toArrow()
        search = benchmark_passages(
            docs.sparkSession, list(zip(part["item"].to_pylist(), part["text"].to_pylist())),
            width, slop)
        found.append(search(text_bytes(text)))
    if pieces == 1:
        return found[0]
    merged = {name: F.array_sort(F.array_distinct(F.flatten(F.array(
        *[f[name] for f in found])))).alias(name) for name in ("hits", "items", "near_items")}
    return F.struct(found[0]["n_words"].alias("n_words"), *merged.values())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents in which a benchmark passage occurs."""
    return docs.where(F.size(contamination(docs, benchmark, **options)["hits"]) == 0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items.

    ``n_near_items`` also counts items whose words occur up to two places off.
    """
    docs = read_documents(spark, data_dir)
    found = contamination(docs, read_table(spark, data_dir, "benchmark"), slop=2)
    n_hit = F.size("found.hits").cast("long")
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size("found.near_items").cast("long").alias("n_near_items"))
