import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import (block_masks, close_fingerprints, keep_one_per_group,
                                        near_duplicates, simhash)
from quarry.operators.graph import connected_components
from tests.tables import plan_of


def _components(bits, distance):
    """Smallest member of each fingerprint's group, comparing every pair."""
    values = np.array(bits, np.int64)
    root = {b: b for b in bits}

    def find(b):
        while root[b] != b:
            b = root[b]
        return b

    for b in bits:
        apart = np.unpackbits((values ^ b).view(np.uint8).reshape(-1, 8), axis=1).sum(1)
        for other in values[apart <= distance].tolist():
            low, high = sorted((find(b), find(other)))
            root[high] = low
    return {b: find(b) for b in bits}


def test_fingerprint_by_definition():
    words = "one two Three four five six".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).lower(), 42) for k in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash(" One two three\tfour five\n six".encode()) % (1 << 64) == want
    assert simhash(b"A b") % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash(b" \n") == 0


def test_masks_cover_every_choice_of_blocks():
    masks = [m % (1 << 64) for m in block_masks(5, 1)]
    assert sum(masks) == (1 << 64) - 1
    assert len(block_masks(7, 3)) == 35


def test_links_connect_the_same_groups_as_all_pairs(spark):
    rng = np.random.default_rng(5)
    bits = set()
    for centre in rng.integers(-(1 << 63), 1 << 63, 12):
        for _ in range(12):
            flips = rng.choice(64, rng.integers(0, 6), replace=False)
            bits.add(int(centre) ^ int(sum(np.int64(1) << np.int64(b) for b in flips)))
    bits = sorted(bits)
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    for distance, crowd in ((4, 4000), (3, 3)):  # by pairs, and mostly by midpoints
        links = close_fingerprints(frame, distance, crowd=crowd).toDF("source", "target")
        roots = {r.node: r.component for r in connected_components(links).collect()}
        assert {b: roots.get(b, b) for b in bits} == _components(bits, distance)


def test_groups_and_survivors(spark, prose):
    text = prose(3000, 1)
    near = text + " more"
    docs = spark.createDataFrame([(7, text), (3, near), (5, text.upper()), (9, prose(200, 2)), (11, None),
                                  (12, " ")], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups == {7: 3, 3: 3, 5: 3, 9: 9, 11: 11, 12: 11}
    kept = keep_one_per_group(docs.union(docs))
    assert sorted(r.doc_id for r in kept.select(F.col("doc_id")).collect()) == [3, 9, 11]


def test_blocks_are_not_collected_on_the_driver(spark):
    bits = spark.range(100).select(F.xxhash64("id").alias("bits"))
    plan = plan_of(close_fingerprints(bits))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_ids_that_go_are_not_collected_on_the_driver(spark, prose):
    docs = spark.createDataFrame([(k, prose(30, k % 5)) for k in range(10)], "doc_id long, text string")
    kept = keep_one_per_group(docs)
    plan = plan_of(kept)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]
