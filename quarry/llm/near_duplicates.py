"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word shingles' hashes
have it set, so texts that share most shingles differ in few bits.  Documents whose
fingerprints differ in at most ``max_distance`` bits are linked; a group is everything
reachable over such links.

Candidates come from pigeonhole blocks: with the 64 bits cut into ``blocks`` pieces, two
fingerprints at most ``max_distance`` bits apart agree on at least
``blocks - max_distance`` whole pieces.  Every choice of that many pieces is a join key,
and the distance is checked inside the join.

Copies cost nothing: the join works on distinct fingerprints.  Where very many different
fingerprints share a key (variants of one template), pairs would grow with the square of
their number; those fingerprints are linked through shared midpoints instead.  Two
fingerprints are within ``d`` bits exactly if flipping up to ``d // 2`` bits of one and up
to ``d - d // 2`` bits of the other can give the same value, so grouping the flipped
values finds the same links with work in proportion to the number of fingerprints.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.documents import read_documents, text_bytes
from quarry.operators.graph import connected_components
from quarry.sources.paths import staged

SHINGLE_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle: int = 4) -> int:
    """Fingerprint of lower-cased ``text`` as a signed 64-bit integer.

    A text with fewer words than a shingle counts as one shingle; one without words has
    fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    ends = ends[shingle - 1:] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[a:b - 1], SHINGLE_SEED)
             for a, b in zip(starts[k:], ends[k:k + SHINGLES_AT_ONCE])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = 4) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(doc_id).alias("doc_id"), bits(text_bytes(text)).alias("bits"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def block_masks(blocks: int, agreeing: int) -> list[int]:
    """Bit masks of every choice of ``agreeing`` of the ``blocks`` pieces of 64 bits."""
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    pieces = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(pieces, agreeing)]


def _flips(most: int) -> list[int]:
    """Every mask of up to ``most`` of 64 bits."""
    return [_signed(sum(1 << b for b in chosen))
            for n in range(most + 1) for chosen in combinations(range(64), n)]


def _links_by_midpoint(bits: DataFrame, max_distance: int) -> DataFrame:
    near = max_distance // 2
    flipped = bits.select(
        "bits", F.explode(F.lit(_flips(max_distance - near))).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("midpoint"),
        (F.bit_count("flip") <= near).alias("near"))
    # At most one fingerprint per flip mask shares a midpoint, so the sets are bounded.
    shared = flipped.groupBy("midpoint").agg(
        F.min(F.when(F.col("near"), F.col("bits"))).alias("a"),
        F.collect_set("bits").alias("members")).where("a IS NOT NULL AND size(members) > 1")
    return shared.select("a", F.explode("members").alias("b")).where("a <> b").distinct()


def close_fingerprints(bits: DataFrame, max_distance: int = 4, blocks: int = 7,
                       crowd: int = 4000) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` at most ``max_distance`` apart.

    Every link is such a pair.  Up to ``crowd`` fingerprints under one block key are
    compared with each other; beyond that, links go through midpoints, which connect the
    same fingerprints with fewer links.
    """
    masks = block_masks(blocks, blocks - max_distance)
    keyed = bits.select("bits", F.posexplode(F.array(
        *[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "block"))
    # Counted in every task first and then joined, so no task holds all of a crowded block.
    # A fingerprint has many blocks.  Spark judges their tables by the small files behind them
    # and would collect them on the driver, so they are joined by sorting.
    under = keyed.groupBy("choice", "block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = staged(keyed.join(under.hint("merge"), ["choice", "block"]), "fingerprint_blocks")
    few = shared.where(F.col("n") <= crowd)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b.hint("merge"), F.expr(
        "a.choice = b.choice AND a.block = b.block AND a.bits < b.bits "
        f"AND bit_count(a.bits ^ b.bits) <= {int(max_distance)}")).select(
        F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))
    crowded = shared.where(F.col("n") > crowd).select("bits").distinct()
    return pairs.unionByName(_links_by_midpoint(crowded, max_distance))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 4, max_distance: int = 4, blocks: int = 7,
                    crowd: int = 4000) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` the smallest doc_id of
    the document's group, its own when nothing is near.  Null and empty texts have
    fingerprint 0 and form one group with each other.  Repeated rows give repeated
    results; other columns are ignored; a null doc_id joins its group but never names it.
    """
    prints = staged(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = close_fingerprints(distinct.select("bits"), max_distance, blocks, crowd)
    roots = connected_components(links.toDF("source", "target"))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("component", "bits"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = staged(rooted.join(ids, "root").select("bits", "component_id"), "fingerprint_groups")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       **options) -> DataFrame:
    """``docs`` with only the smallest doc_id of every near-duplicate group, once.

    Rows without a doc_id cannot be chosen or ruled out by it, so they stay.  Ids alone decide;
    texts meet the ids that go in one join, and only those of repeated ids are compared.  That
    join sorts, so texts are moved once whatever their number, and no list of ids is collected.
    """
    ids = docs.where(F.col(doc_id).isNotNull())
    groups = staged(near_duplicates(ids, doc_id, text, **options).select(
        F.col("doc_id").alias(doc_id), (F.col("doc_id") == F.col("component_id")).alias("_first")), "near_groups")
    gone = groups.where("NOT _first").select(doc_id)
    repeated = staged(groups.where("_first").groupBy(doc_id).count().where("count > 1").select(doc_id),
                      "repeated_ids")
    if not repeated.take(1):
        return docs.join(gone.hint("merge"), doc_id, "left_anti").select(docs.columns)
    once = docs.join(gone.unionByName(repeated).hint("merge"), doc_id, "left_anti").select(docs.columns)
    return once.unionByName(docs.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id]).select(docs.columns))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, data_dir))
