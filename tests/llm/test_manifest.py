from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest

FIELDS = ["doc_id", "lang", "text"]


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root of ``nodes`` and, for each, the digests beside its path."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place - place % 8
            proofs[k] += "".join(n for j, n in enumerate(nodes[first:first + 8], first) if j != place)
            at[k] = place // 8
        nodes = [_hash(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {lang: sorted(((r[0] is not None, r[0] or 0), _leaf(r)) for r in rows if r[1] == lang)
             for lang in langs}
    roots = {lang: _tree([leaf for _, leaf in trees[lang]]) for lang in langs}
    top, outer = _tree([roots[lang][0] for lang in langs])
    return sorted((leaf, roots[lang][0], top, _hash(proof + outer[k]))
                  for k, lang in enumerate(langs)
                  for (_, leaf), proof in zip(trees[lang], roots[lang][1]))


@pytest.mark.parametrize("height", [1, 4])
def test_equals_trees_built_level_by_level(spark, height):
    """Superblocks of one level make the same trees as those of four."""
    sizes = {"en": 75, "de": 9, None: 1, "Ü": 8, "fr": 64}
    rows = [(k * 7 % 1000, lang, f"Text {k} é") for lang, n in sizes.items() for k in range(n)]
    rows += [(5, "en", None), (5, "en", None), (None, "en", "x"), (None, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    got = manifest.merkle_manifest(docs.withColumns({"node": F.lit(1), "seen": F.lit("x")}), FIELDS,
                                   height=height)
    assert got.where("NOT verified OR folded_root <> root").count() == 0
    found = [(r.leaf, r.subroot, r.root, _hash(*r.path)) for r in got.collect()]
    assert sorted(found) == expected(rows)


def test_only_altered_rows_fail(spark):
    docs = spark.range(30).selectExpr("id AS doc_id", "'en' AS lang", "concat('Row ', id) AS text")
    now = F.when(F.col("doc_id") % 10 == 3, F.lower("text")).otherwise(F.col("text"))
    got = manifest.merkle_manifest(docs, FIELDS, seen=manifest.row_digest(
        [F.col("doc_id"), F.col("lang"), now]))
    assert sorted(r.doc_id for r in got.where("NOT verified").collect()) == [3, 13, 23]


def test_odd_and_empty_tables(odd_docs):
    assert manifest.merkle_manifest(odd_docs, FIELDS).where("verified").count() == 11
    assert manifest.merkle_manifest(odd_docs.limit(0), FIELDS).collect() == []
