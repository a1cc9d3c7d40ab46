"""Jobs stay exact when one key holds a third of the rows (checked by brute force)."""

# Every row built in this module (comments, log lines, page counts, messages,
# readings, orders) is made up for the tests.

import collections
import random

from quarry.plans import comments, pageviews
from tests.tables import comment_row, write_table


def hot_comments(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        forum = "hot" if i % 3 == 0 else f"f{rng.randrange(40)}"
        # One comment id is crawled over and over: a third of all rows in its forum.
        cid = "again" if i % 9 == 0 else f"c{i}"
        rows.append(comment_row(cid, forum, rng.choice([None, -3, 0, 1, 1, 2, 5, 40]),
                                author="[deleted]" if i % 4 == 0 else f"u{rng.randrange(200)}",
                                retrieved_on=1451700000 + rng.randrange(1000),
                                ups=rng.choice([None, 1, 2])))
    return rows


def test_hot_forum_and_hot_id(spark, tmp_path):
    data = str(tmp_path / "data")
    rows = hot_comments()
    write_table(spark, data, "comment_dump", rows, files=4)
    scores = collections.defaultdict(list)
    for r in rows:
        if r[13] is not None:
            scores[r[15]].append(r[13])
    means = {f: sum(v) / len(v) for f, v in scores.items()}
    want = sorted((r[13] / means[r[15]], r[2]) for r in rows
                  if r[13] is not None and means.get(r[15], 0) > 0)
    got = [tuple(x) for x in comments.relative_score(spark, data).collect()]
    assert sorted(got) == want
    assert [g[0] for g in got] == sorted((g[0] for g in got), reverse=True)

    latest = {}
    for r in rows:
        key = (r[12], -1 if r[13] is None else 0, r[13] or 0, -1 if r[17] is None else 0, r[17] or 0)
        if r[0] not in latest or key > latest[r[0]][0]:
            latest[r[0]] = (key, r)
    got = {x.id: (x.retrieved_on, x.score, x.ups)
           for x in comments.comment_dedup_latest(spark, data).collect()}
    assert got == {k: (v[1][12], v[1][13], v[1][17]) for k, v in latest.items()}

    authors = collections.Counter(r[2] for r in rows)
    top = comments.top_authors(spark, data, n=3).collect()
    cut = sorted(authors.values(), reverse=True)[2]
    assert {x.author for x in top} == {a for a, c in authors.items() if c >= cut}


def test_hot_hour_top_pages(spark, tmp_path):
    data = str(tmp_path / "data")
    rng = random.Random(3)
    lines = []
    for i in range(4000):
        hour = "12" if i % 3 else f"{rng.randrange(24):02d}"
        lines.append((f"/d/pagecounts-20160801-{hour}0000.gz",
                      f"en T{rng.randrange(300)} {rng.randrange(50)} 1"))
    write_table(spark, data, "pagecount_lines", lines, files=4)
    def hour(f):
        return f.rsplit("/", 1)[1][11:22]

    best = collections.defaultdict(int)
    for f, line in lines:
        best[hour(f)] = max(best[hour(f)], int(line.split()[2]))
    want = sorted({(hour(f), line.split()[1], int(line.split()[2])) for f, line in lines
                   if int(line.split()[2]) == best[hour(f)]})
    got = [tuple(x) for x in pageviews.hourly_top_pages(spark, data).collect()]
    assert got == want
