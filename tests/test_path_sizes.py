"""Percentiles from stored daily summaries; all log lines are made up."""

import random
from bisect import bisect_left, bisect_right

from quarry.plans import weblogs
from tests.tables import write_table


def _line(path, day, size):
    return f'h - - [{day:02d}/Jul/2018:23:59:59 -0400] "GET {path} HTTP/1.1" 200 {size}', "f"


def test_any_range_is_within_the_stated_error(spark, tmp_path):
    rng = random.Random(1)
    rows = [("/a", rng.randint(1, 9), int(rng.lognormvariate(8, 2))) for _ in range(40_000)]
    rows += [("/b", 3, size) for size in (10, 20, 30)] + [("/c", 1, 5), ("/c", 9, 2 ** 40)]
    write_table(spark, str(tmp_path), "access_lines", [_line(*r) for r in rows])
    for first, last in ((None, None), ("2018-07-02", "2018-07-05"), ("2018-07-03", "2018-07-03")):
        low, high = int((first or "1")[-2:]), int((last or "9")[-2:])
        want = {}
        for path, day, size in rows:
            if low <= day <= high:
                want.setdefault(path, []).append(size)
        got = weblogs.path_size_percentiles(spark, str(tmp_path), first, last, "sizes_test.daily").collect()
        assert {r.path: r.requests for r in got} == {p: len(s) for p, s in want.items()}
        for r in got:
            sizes = sorted(want[r.path])
            for q, value in ((0.5, r.p50), (0.99, r.p99)):
                assert value in sizes
                assert bisect_left(sizes, value) <= (q + 0.005) * len(sizes)
                assert bisect_right(sizes, value) >= (q - 0.005) * len(sizes)
    assert [tuple(r) for r in got if r.path == "/b"] == [("/b", 3, 20, 30)]


def test_a_range_without_lines_is_empty(spark, tmp_path):
    write_table(spark, str(tmp_path), "access_lines", [_line("/a", 1, 5)])
    assert weblogs.path_size_percentiles(spark, str(tmp_path), "2019-01-01", table="sizes_test.few").collect() == []
