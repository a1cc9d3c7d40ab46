"""Removal of passages that occur more than once in a corpus.

A window of ``width`` consecutive words is repeated when the same words also start
anywhere else, in the same document or another.  Every word inside a repeated window goes.

1. **Anchors.**  In each window, the phrase of ``anchor`` words with the smallest hash is
   its anchor.  Equal windows have equal anchors, so only windows whose anchor recurs can
   be repeated.  About one phrase in eight is an anchor; their hashes are counted.
   Recurring ones set a bit each in a table of fixed size, which every task gets.  A full
   table lets more windows through to the next step but never loses one.
2. **Confirmation.**  The remaining windows are counted by hash.  Those that turn out to
   occur once go back to their document; everything else that passed is repeated.
3. **Automata.**  Documents arrive in shards.  The repeated stretches of a shard are laid
   out in phrases of ``width`` words, an Aho-Corasick automaton is compiled from them, and
   all documents of the shard are streamed through it to locate every occurrence.  A
   shard has a bounded number of words, so an automaton has a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.documents import read_documents, text_bytes, word_hashes

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SHARD_WORDS = 1_000_000


class Phrases:
    """Hashes of all phrases of a given number of words, from the words' hashes."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def hashes(self, words: np.ndarray, length: int) -> np.ndarray:
        n = len(words)
        if n < length:
            return words[:0]
        if len(self._up) < n:
            self._up = np.cumprod(np.full(2 * n, BASE), dtype=np.uint64)
            self._down = np.cumprod(np.full(2 * n, INVERSE), dtype=np.uint64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words * self._up[:n], out=sums[1:])
        mixed = (sums[length:] - sums[:-length]) * self._down[:n - length + 1]
        return mixed ^ (mixed >> np.uint64(32))


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def window_anchors(phrases: np.ndarray, per_window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest phrase hash of each window, and the hash at each place that is one."""
    if len(phrases) < per_window:
        return phrases[:0], phrases[:0]
    least = _slide(phrases, per_window, np.minimum)
    edge = np.zeros(per_window - 1, np.uint64)
    highest = _slide(np.concatenate([edge, least, edge]), per_window, np.maximum)
    return least, phrases[highest == phrases]


def _bit_table(anchors: DataFrame, bits: int) -> np.ndarray:
    """Table of 2**bits bits with one set for each anchor; at most that size is collected."""
    place = F.shiftrightunsigned("anchor", 64 - bits)
    words = anchors.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(anchor, {64 - bits}) & 63 AS INT))"))
        .alias("set")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words["word"].to_numpy()] = words["set"].to_numpy()
    return table.view(np.uint64)


def _is_set(table: np.ndarray, bits: int, values: np.ndarray) -> np.ndarray:
    place = values >> np.uint64(64 - bits)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def locate(texts: list[list[bytes]], repeated: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For each text, which words lie inside an occurrence of a repeated window.

    ``repeated`` holds the starts of each text's own repeated windows.  Each run of starts
    is laid out in phrases end to end, the last one flush with the run's end, so the
    phrases cover the run and each is itself a repeated window.
    """
    ids: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for words, starts in zip(texts, repeated):
        if not len(starts):
            continue
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
            for at in [*range(run[0], run[-1], width), run[-1]]:
                automaton.add_word(
                    tuple(ids.setdefault(w, len(ids) + 1) for w in words[at:at + width]), 1)
    if not len(automaton):
        return [np.zeros(len(words), bool) for words in texts]
    automaton.make_automaton()
    found = []
    for words in texts:
        numbers = np.fromiter(map(ids.get, words, repeat(0)), np.int64, len(words))
        # A word of no phrase sends the automaton back to its start, and no phrase fits
        # between two such words that are closer than ``width``.
        cuts = np.concatenate([[-1], np.flatnonzero(numbers == 0), [len(words)]])
        ends: list[int] = []
        for gap in np.flatnonzero(np.diff(cuts) > width).tolist():
            first = int(cuts[gap]) + 1
            ends += [first + end for end, _ in automaton.iter(
                tuple(numbers[first:int(cuts[gap + 1])].tolist()))]
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, np.array(ends, np.int64) + 1, -1)
        np.add.at(steps, np.array(ends, np.int64) + 1 - width, 1)
        found.append(np.cumsum(steps[:-1]) > 0)
    return found


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             width: int = 35, anchor: int = 20, table_bits: int = 28
                             ) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    ``kept`` holds the words outside repeated windows, joined by one blank.  Texts shorter
    than a window stay as they are; null and empty texts have no words.  A repeated row
    is a second occurrence of its text, so both lose it.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_bytes(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    per_window = width - anchor + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases()
        for batch in batches:
            found = [window_anchors(phrases.hashes(word_hashes(t.split()), anchor), per_window)[1]
                     for t in batch.column("text").to_pylist()]
            values, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]),
                                       return_counts=True)
            yield pa.RecordBatch.from_arrays([values.view(np.int64), counts], ["anchor", "n"])

    counted = texts.select("text").mapInArrow(anchors, "anchor long, n long")
    recurring = counted.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    table = spark.sparkContext.broadcast(_bit_table(recurring, table_bits))

    def candidates(phrases: Phrases, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows whose anchor may recur."""
        hashes = word_hashes(words)
        least, _ = window_anchors(phrases.hashes(hashes, anchor), per_window)
        starts = np.flatnonzero(_is_set(table.value, table_bits, least))
        return starts, phrases.hashes(hashes, width)[starts]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases()
        for batch in batches:
            found = [candidates(phrases, t.split())[1] for t in batch.column("text").to_pylist()]
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            for k in range(0, len(owner), 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [np.concatenate(found)[k:k + (1 << 20)].view(np.int64),
                     batch.column("doc_id").take(pa.array(owner[k:k + (1 << 20)]))],
                    ["window", "doc_id"])

    single = texts.mapInArrow(windows, f"window long, doc_id {id_type}").groupBy("window").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("owner")).where("n = 1")
    singles = single.groupBy("owner").agg(F.collect_list("window").alias("single"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases()
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                words, repeated, size, first = [], [], 0, at
                while at < batch.num_rows and size < SHARD_WORDS:
                    words.append(batch.column("text")[at].as_py().split())
                    starts, hashes = candidates(phrases, words[-1])
                    once = batch.column("single")[at].values
                    if once is not None and len(once):
                        starts = starts[~np.isin(hashes.view(np.int64), once.to_numpy())]
                    repeated.append(starts)
                    size += len(words[-1])
                    at += 1
                gone = locate(words, repeated, width)
                kept = [b" ".join(w if not g.any() else [x for x, y in zip(w, g.tolist()) if not y])
                        for w, g in zip(words, gone)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:at], pa.array(map(len, words), pa.int64()),
                     pa.array((int(g.sum()) for g in gone), pa.int64()),
                     pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(singles, F.col("doc_id").eqNullSafe(F.col("owner")), "left").select(
        "doc_id", "text", "single").mapInArrow(
        remove, f"doc_id {id_type}, n_words long, n_removed long, kept binary").withColumn(
        "kept", F.col("kept").cast("string"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, repeated words and the digest of what is left."""
    left = remove_repeated_passages(read_documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
