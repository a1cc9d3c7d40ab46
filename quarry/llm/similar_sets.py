"""Documents linked by the share of word sequences they have in common (Jaccard similarity).

A document is the set of its shingles.  Two sets of similarity ``t`` or more share a shingle
among the first ``(1 - t)`` of each, in any order that all sets keep, so an index of those
prefixes finds every link.  The order puts the most frequent shingles of the corpus last,
which keeps common passages out of the index lists.

Lists are read in blocks of similar size, and entries are skipped where the sizes and places of
the shared shingles leave no room for enough others.  Very similar sets spare each other most of
the work: in each block all sets are first compared with one *leader*.  What follows from the
answers is not computed again.  Sets linked with the same leader are connected, so only entries of
different components meet; and by the triangle inequality, the distances of two sets from a
leader often tell that they are linked, or that they cannot be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.documents import read_documents, text_bytes, word_hashes
from quarry.llm.repeated_passages import Phrases
from quarry.operators.graph import connected_components
from quarry.sources.paths import staged

TRIES = 4  # leaders that a set is compared with in one turn


def shingle_set(phrases: Phrases, text: bytes, shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of lower-cased ``text``.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = text.lower().split()
    return np.unique(phrases.hashes(word_hashes(words), min(shingle, len(words)) or 1))


def _sets(batch: pa.RecordBatch, phrases: Phrases, shingle: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The shingle set of each text and its identity, a hash of the whole set."""
    found = [shingle_set(phrases, t, shingle) for t in batch.column("text").to_pylist()]
    return found, np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in found], np.uint64)


def _survey(texts: DataFrame, shingle: int) -> DataFrame:
    """One pass over all texts: (doc_id, set, n) of each, and (token, times) of repeated shingles."""
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases()
        for batch in batches:
            found, ids = _sets(batch, phrases, shingle)
            _, firsts = np.unique(ids, return_index=True)
            tokens, times = np.unique(np.concatenate([found[k] for k in firsts]), return_counts=True)
            tokens, times = tokens[times > 1], times[times > 1]
            some, none = len(ids), len(tokens)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column("doc_id"), pa.nulls(none, batch.column("doc_id").type)]),
                pa.concat_arrays([pa.array(ids.view(np.int64)), pa.nulls(none, pa.int64())]),
                pa.array([*map(len, found), *[None] * none], pa.int64()),
                pa.concat_arrays([pa.nulls(some, pa.int64()), pa.array(tokens.view(np.int64))]),
                pa.concat_arrays([pa.nulls(some, pa.int64()), pa.array(times)])],
                ["doc_id", "set", "n", "token", "times"])

    return staged(texts.mapInArrow(survey, f"doc_id {id_type}, set long, n long, token long, times long"),
                  "shingle_survey")


def _index(texts: DataFrame, shingle: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Index entries (token, set, n, at) of all shingles in the prefixes of two or more sets."""
    last = texts.sparkSession.sparkContext.broadcast(frequent)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases()
        for batch in batches:
            found, ids = _sets(batch, phrases, shingle)
            _, firsts = np.unique(ids, return_index=True)
            tokens, sizes = [np.zeros(0, np.uint64)], []
            for k in firsts:
                every = found[k]
                size = len(every) + 1 - -(-percent * len(every) // 100) if len(every) else 0
                place = np.minimum(np.searchsorted(last.value, every), len(last.value) - 1)
                late = last.value[place] == every if len(last.value) else np.zeros(len(every), bool)
                tokens.append(np.concatenate([every[~late][:size], every[late]])[:size])
                sizes.append(size)
            at = np.concatenate([np.arange(s) for s in [0, *sizes]])
            n = np.array([len(found[k]) for k in firsts])
            yield pa.RecordBatch.from_arrays(
                [np.concatenate(tokens).view(np.int64), np.repeat(ids[firsts].view(np.int64), sizes),
                 np.repeat(n, sizes) << 32 | at.astype(np.int64)], ["token", "set", "place"])

    entries = texts.select("text").mapInArrow(prefixes, "token long, set long, place long")
    on_list = Window.partitionBy("token")
    shared = entries.withColumns({"a": F.min("set").over(on_list), "b": F.max("set").over(on_list)}).where(
        "a <> b").select("token", "set", "place").distinct()
    return staged(shared.select(
        "token", "set", F.shiftright("place", 32).alias("n"),
        F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).alias("at")), "shingle_index")


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with their distance and whether they are linked, from the whole sets."""
    pairs = staged(pairs, "set_pairs")
    # Only sets that occur in a pair are moved.
    left, right = [sets.join(pairs.select(F.col(end).alias("set")), "set", "left_semi").select(
        F.col("set").alias(end), F.col("tokens").alias(f"_{end}")) for end in ("a", "b")]
    common = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size("_a").alias("_a"), F.size("_b").alias("_b"),
        F.size(F.array_intersect("_a", "_b")).cast("long").alias("common"))
    return staged(common.select(
        "a", "b", (1 - F.col("common") / (F.col("_a") + F.col("_b") - F.col("common"))).alias("distance"),
        _similar(F.col("common"), F.col("_a"), F.col("_b"), percent).alias("linked")), "compared_sets")


def _with_component(index: DataFrame, links: DataFrame | None) -> DataFrame:
    """``index`` with the component of each set over ``links``.

    Lists whose sets are all connected are left out: components only grow, so no later turn
    needs them.
    """
    if links is None:
        return index.withColumn("component", F.col("set"))
    found = staged(connected_components(links.toDF("source", "target")), "set_components")
    placed = index.drop("component").join(found.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    on_list = Window.partitionBy("token")
    return staged(placed.withColumns({"a": F.min("component").over(on_list), "b": F.max("component").over(
        on_list)}).where("a <> b").drop("a", "b"), "index_components")


def _with_room(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that can be linked, from one row (a, b, n, left) for each shared index entry.

    ``n`` is the size of both sets together and ``left`` the least that either has from the
    shared shingle on.  It is least at the last one, and all before that were counted.
    """
    room = met.groupBy("a", "b", "n").agg(F.count(F.lit(1)).alias("shared"), F.min("left").alias("left"))
    return room.where((100 + percent) * (F.col("shared") - 1 + F.col("left")) >= percent * F.col("n"))


def _leaders(index: DataFrame, turn: int, percent: int) -> DataFrame:
    """(a, b): each set with up to ``TRIES`` leaders of its blocks outside its component.

    The first turn prefers the same leader for all blocks, later ones another for each block.
    """
    draw = F.xxhash64("set", F.col("token") * F.lit(min(turn, 1)), F.lit(turn))
    lead = F.min_by(F.struct("set", "component", "n", "at"), draw).alias("lead")
    blocks = index.groupBy("token", "block").agg(
        lead, (F.min("component") != F.max("component")).alias("mixed")).where("mixed")
    met = index.join(blocks, ["token", "block"]).where("component <> lead.component").select(
        F.col("set").alias("a"), F.col("lead.set").alias("b"), (F.col("n") + F.col("lead.n")).alias("n"),
        F.least(F.col("n") - F.col("at"), F.col("lead.n") - F.col("lead.at")).alias("left"))
    best = Window.partitionBy("a").orderBy(F.desc("shared"), F.xxhash64("a", "b"))
    return _with_room(met, percent).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= TRIES).select("a", "b")


def _candidates(index: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components whose shared index entries leave room for a link."""
    sizes = index.groupBy("token", "component").count().groupBy("token").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.count(F.lit(1)).alias("parts")).where("parts > 1")
    mixed = staged(index.join(sizes.select("token", "main"), "token"), "mixed_lists")
    a, b = mixed.where("component <> main").alias("a"), mixed.alias("b")
    near = F.expr(f"a.token = b.token AND a.component <> b.component AND abs(a.block - b.block) <= 1 "
                  f"AND 100 * a.n >= {percent} * b.n AND 100 * b.n >= {percent} * a.n "
                  "AND (b.component = b.main OR a.set < b.set)")
    met = a.join(b, near).select(
        F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b"),
        (F.col("a.n") + F.col("b.n")).alias("n"),
        F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")).alias("left"))
    return _with_room(met, percent).select("a", "b")


def _derived(pairs: DataFrame, answers: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``linked`` where distances from a common leader settle it, else null."""
    limit = 1 - percent / 100
    known = answers.select("a", "b", "distance").unionByName(
        answers.select(F.col("b").alias("a"), "b", F.lit(0.0).alias("distance")).distinct())
    by_set = staged(known.groupBy("a").agg(F.map_from_entries(
        F.collect_set(F.struct("b", "distance"))).alias("from")), "leader_distances")
    both = pairs.join(by_set.withColumnRenamed("from", "x"), "a", "left").join(
        by_set.select(F.col("a").alias("b"), F.col("from").alias("y")), "b", "left")
    leaders = F.map_keys("x")
    near = F.exists(leaders, lambda k: F.col("x")[k] + F.try_element_at("y", k) < limit - 1e-9)
    far = F.exists(leaders, lambda k: F.abs(F.col("x")[k] - F.try_element_at("y", k)) > limit + 1e-9)
    return staged(both.select("a", "b", F.when(near, True).when(far, False).alias("linked")), "derived_links")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5,
                      percent: int = 80, most_frequent: int = 1_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when their intersection has at least ``percent`` of their union;
    ``component_id`` is the smallest doc_id reachable over links, the row's own when there is
    none.  Null, empty and blank texts have no shingle and link with nothing.  Repeated rows
    give repeated results; other columns are ignored; a null doc_id joins its component but
    never names it.  ``most_frequent`` shingles are kept in every task to order the others;
    the result does not depend on them.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_bytes(text).alias("text"))
    survey = _survey(texts, shingle)
    documents = survey.where("set IS NOT NULL").select("doc_id", "set", "n")
    frequent = survey.where("token IS NOT NULL").groupBy("token").agg(F.sum("times").alias("times")).orderBy(
        F.desc("times"), "token").limit(most_frequent).select("token").toArrow()
    index = _index(texts, shingle, percent, np.sort(frequent["token"].to_numpy().view(np.uint64)))
    # Sets of one block are similar enough in size; a link spans one block or two.
    index = index.withColumn("block", F.floor(F.log("n") / F.log(F.lit(100 / percent))))

    firsts = documents.join(index.select("set").distinct(), "set", "left_semi").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"))
    sets = _whole_sets(texts, staged(firsts, "indexed_sets"), shingle)
    answers = links = None
    turn, going = 0, True
    while going:
        index = _with_component(index, links)
        found = _compared(_leaders(index, turn, percent), sets, percent)
        tried, linked = found.agg(F.count(F.lit(1)), F.count_if("linked")).first()
        answers = found if answers is None else answers.unionByName(found)
        links = answers.where("linked").select("a", "b")
        # Where leaders link few of the sets, the rest is for the pairwise search.
        turn, going = turn + 1, linked > 0 and 50 * linked >= tried
    derived = _derived(_candidates(_with_component(index, links), percent), answers, percent)
    open_pairs = derived.where("linked IS NULL").select("a", "b")
    links = links.unionByName(derived.where("linked").select("a", "b")).unionByName(
        _compared(open_pairs, sets, percent).where("linked").select("a", "b"))

    roots = connected_components(links.toDF("source", "target")).withColumnRenamed("node", "set")
    groups = documents.where("n > 0").groupBy("set").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).join(roots, "set", "left")
    joined = staged(groups.where("copies > 1 OR component IS NOT NULL").withColumn(
        "component", F.coalesce("component", "set")), "joined_sets")
    names = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = staged(joined.join(names, "component").select("set", "component_id"), "named_sets")
    return documents.join(named, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _whole_sets(texts: DataFrame, chosen: DataFrame, shingle: int) -> DataFrame:
    """(set, tokens) of the ``chosen`` (set, doc_id)."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases()
        for batch in batches:
            found, ids = _sets(batch, phrases, shingle)
            sizes = np.cumsum([0, *map(len, found)])
            yield pa.RecordBatch.from_arrays([ids.view(np.int64), pa.ListArray.from_arrays(
                pa.array(sizes, pa.int32()), np.concatenate(found).view(np.int64))], ["set", "tokens"])

    picked = texts.join(chosen.select(F.col("doc_id").alias("first")),
                        F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    sets = staged(picked.select("text").mapInArrow(whole, "set long, tokens array<long>"), "whole_sets")
    # Only repeated ids give a set twice, or one that is not chosen.
    return sets if sets.count() == chosen.count() else staged(sets.join(
        chosen.select("set"), "set", "left_semi").dropDuplicates(["set"]), "whole_sets")


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles and group of similar texts of every document."""
    return similar_documents(read_documents(spark, data_dir))
