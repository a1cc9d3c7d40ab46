# Every row built in this module (comments, log lines, page counts, messages,
# readings, orders) is made up for the tests.
import numpy as np

from quarry.plans import weblogs
from quarry.sources.paths import fresh_path
from tests.oracle import assert_same
from tests.tables import write_table


def line(host, nbytes, path="/a", zone="-0400", proto="HTTP/1.0", method="GET", user="-"):
    return (f'{host} - {user} [01/Jul/2018:10:20:30 {zone}] "{method} {path} {proto}" 200 {nbytes}',
            "access_log_20180701.gz")


def test_parsing_drops_malformed_lines_and_keeps_repeats(spark, tmp_path):
    data = str(tmp_path / "data")
    rows = [line("h1", 0), line("h1", 10), line("h1", 20), line("h1", 20), line("h2", "-"),
            line("h2", 5, user="bob"), line("h2", 5, proto=""), line("h2", 5, method="get"),
            (line("h2", 5)[0] + " ", "f"), (line("h2", 5)[0] + "\r", "f"),
            line("h3", 3000000000, zone="+0000")]
    write_table(spark, data, "access_lines", rows)
    table = weblogs.load_logs(spark, data, "test_weblogs.access", fresh_path(spark, "logs"))
    got = sorted((r.host, r.bytes) for r in table.collect())
    assert got == [("h1", 0), ("h1", 10), ("h1", 20), ("h1", 20), ("h3", 3000000000)]
    ids = [r.id for r in table.collect()]
    assert len(set(ids)) == len(ids)
    first = table.first()
    assert str(first.datetime) == "2018-07-01 10:20:30"
    traffic = weblogs.host_traffic(spark, data, "h1", "test_weblogs.access").first()
    assert tuple(traffic) == ("h1", 4, 3, 50)
    nobody = weblogs.host_traffic(spark, data, "nobody", "test_weblogs.access").first()
    assert tuple(nobody) == ("nobody", 0, 0, 0)


def test_correlation_examples(spark, tmp_path):
    def run(per_host):
        data = str(tmp_path / f"d{len(per_host)}")
        rows = [line(h, b // n) for h, (n, b) in per_host.items() for _ in range(n)]
        write_table(spark, data, "access_lines", rows)
        return tuple(weblogs.log_correlation(spark, data).first())

    r, r2 = run({"a": (1, 10), "b": (2, 20), "c": (3, 30)})
    assert abs(r - 1) < 1e-12 and abs(r2 - 1) < 1e-12
    assert run({"a": (1, 10), "b": (1, 20)}) == (None, None)
    assert run({"a": (1, 10)}) == (None, None)


def test_stored_and_direct_correlation_agree(spark, sf001):
    direct = weblogs.log_correlation(spark, sf001).first()
    stored = weblogs.log_correlation_stored(spark, sf001, "test_weblogs.sf").first()
    assert abs(direct.r - stored.r) < 1e-12


def test_log_jobs_on_odd_rows(spark, odd):
    assert_same(weblogs.bytes_per_host(spark, odd, "test_weblogs.odd"), odd,
                weblogs.BYTES_PER_HOST_SQL)
    assert_same(weblogs.top_paths(spark, odd), odd, weblogs.MOST_REQUESTED_PATHS_SQL)
    assert_same(weblogs.hourly_log_stats(spark, odd), odd, weblogs.HOURLY_TRAFFIC_SQL)


def test_keyed_table_records_its_key(spark, tmp_path):
    data = str(tmp_path / "data")
    write_table(spark, data, "access_lines", [line("h1", 1), line("h2", 2)])
    weblogs.load_logs(spark, data, "test_weblogs.keyed", fresh_path(spark, "keyed"))
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES test_weblogs.keyed").collect()}
    assert props["quarry.key"] == "host,id"
    # A second load with the same columns repoints the table at the new rows.
    write_table(spark, data, "access_lines", [line("h3", 3)])
    again = weblogs.load_logs(spark, data, "test_weblogs.keyed", fresh_path(spark, "keyed"))
    assert [r.host for r in again.collect()] == ["h3"]


def test_outliers_lie_far_from_the_line_of_all_hosts(spark, tmp_path):
    data, even = str(tmp_path / "data"), str(tmp_path / "even")
    sizes = {f"h{i}": (1 + i % 4, 100) for i in range(24)} | {"greedy": (2, 9000)}
    rows = [line(h, b) for h, (n, b) in sizes.items() for _ in range(n)]
    write_table(spark, data, "access_lines", rows)
    found = weblogs.host_traffic_outliers(spark, data).collect()
    assert [(r.host, r.requests, r.total_bytes) for r in found] == [("greedy", 2, 18000)]
    x = np.array([n for n, _ in sizes.values()], float)
    y = np.array([n * b for n, b in sizes.values()], float)
    rest = y - np.polyval(np.polyfit(x, y, 1), x)
    assert abs(found[0].score - rest[-1] / np.sqrt((rest ** 2).sum() / (len(x) - 2))) < 1e-6
    write_table(spark, even, "access_lines", rows[:-2])
    assert weblogs.host_traffic_outliers(spark, even).count() == 0
    write_table(spark, even, "access_lines", rows[:1])
    assert weblogs.host_traffic_outliers(spark, even).count() == 0
