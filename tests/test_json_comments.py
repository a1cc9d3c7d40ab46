import json

from quarry.plans.json_comments import comment_json_rows

# Made-up records: good ones, each with what else it must keep, and bad lines.
GOOD = {
    '{"subreddit":"a","score":5,"author":"x"}': {},
    ' {"score":-0, "subreddit":"É \\"q\\" \\u00e9","author":"","z":null,"b":{"k":[1,{"n":null}]}} ':
        {"z": None, "b": {"k": [1, {"n": None}]}},
    '{"subreddit":"a","score":9223372036854775807,"author":"12","big":' + "1" * 60 + ',"a.b":true}':
        {"big": int("1" * 60), "a.b": True},
    '{"subreddit":"5","score":1,"author":"x","tiny":1.5e-7,"text":"1, 2] 3\\\\","list":[]}':
        {"tiny": 1.5e-7, "text": "1, 2] 3\\", "list": []},
}
BAD = ["", "null", "[1]", "{}", '{"subreddit":"a","score":5.0,"author":"x"}',
       '{"subreddit":"a","score":1e2,"author":"x"}', '{"subreddit":"a","score":"5","author":"x"}',
       '{"subreddit":7,"score":5,"author":"x"}', '{"subreddit":"a","score":5,"author":null}',
       '{"subreddit":"a","score":9223372036854775808,"author":"x"}', '{"subreddit":"a","score":05,"author":"x"}',
       '{"subreddit":"a","score":5,"author":"x"} x', '{"subreddit":"a","score":5,"author":"x"}{}',
       '{"subreddit":"a","score":5,"author":"x"},"line":1} x', '{"subreddit":"a","score":5,"author":"x"',
       '{"subreddit":"a","score":5,"author":"x",1 :2}', "{'subreddit':'a','score':5,'author':'x'}"]


def test_records_and_bad_lines(spark, tmp_path):
    source, out = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    lines = [*GOOD, *BAD, next(iter(GOOD))]
    (source / "part.txt").write_text("\n".join(lines) + "\n", "utf-8", newline="")
    got = comment_json_rows(spark, str(source), str(out)).collect()
    want = [(json.loads(line), rest) for line, rest in [*GOOD.items(), next(iter(GOOD.items()))]]
    key = repr
    assert sorted(((r.subreddit, r.score, r.author, r.other_fields, json.loads(r.rest)) for r in got), key=key) == \
        sorted(((d["subreddit"], d["score"], d["author"], sorted(rest), rest) for d, rest in want), key=key)
    rows = [json.loads(r.value) for r in spark.read.text(f"{out}/rows").collect()]
    assert sorted(rows, key=key) == sorted(([d["subreddit"], d["score"], d["author"]] for d, _ in want), key=key)
    assert sorted(r.value for r in spark.read.text(f"{out}/bad_lines").collect()) == sorted(BAD)


def test_long_arrays_and_texts(spark, tmp_path):
    long = {"subreddit": "a", "score": 1, "author": "x" * 100_000 + '"' * 20_000, "list": ["a", 1] * 50_000}
    (tmp_path / "part.txt").write_text(json.dumps(long))
    [got] = comment_json_rows(spark, str(tmp_path / "part.txt"), str(tmp_path / "out")).collect()
    assert got.author == long["author"] and json.loads(got.rest) == {"list": long["list"]}
