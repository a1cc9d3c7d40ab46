import re

from pyspark.sql import functions as F

from quarry.llm.quality import quality_verdicts


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdicts(spark, prose):
    usual = [(k, prose(40, k), "en", "s") for k in range(150)]
    odd = [(200, " | ".join(prose(40, 1).split()), "en", "s"), (201, None, "en", "s"), (202, "a b c d e " * 9, None, None),
           (203, "x\ny\nx\n \n \n" + prose(30, 5), "en", None), (204, "é ü a b c d\r\n" * 2 + prose(60, 2), "en", "s")]
    docs = spark.createDataFrame(usual + odd, "doc_id long, text string, lang string, source string")
    got = {r[0]: r for r in quality_verdicts(docs).collect()}
    for doc_id, text, *_ in usual + odd:
        assert tuple(got[doc_id])[1:6] == _counts(text), doc_id
    assert {k for k, r in got.items() if r.base_failed} == {201, 202}
    assert {k for k, r in got.items() if not r.kept} == {200, 201, 202}


def test_no_python_in_the_plan(spark, prose):
    docs = spark.createDataFrame([(1, prose(20, 1), "en", "s")], "doc_id long, text string, lang string, source string")
    plan = quality_verdicts(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert quality_verdicts(docs).where(F.col("kept")).count() == 1
