"""Stored tables follow their input files, and raw texts keep every character."""

# Every row built in this module is made up for the tests.
import pytest

from quarry import schemas
from quarry.plans import imports, weblogs
from tests.tables import write_table


def _line(host, size):
    return f'{host} - - [01/Jul/2018:10:00:00 -0400] "GET /a HTTP/1.1" 200 {size}', "f"


def test_stored_logs_are_loaded_again_when_lines_are_added(spark, tmp_path):
    data = str(tmp_path)
    write_table(spark, data, "access_lines", [_line("a", 10), _line("b", 30), _line("b", 10)])
    assert weblogs.log_correlation_stored(spark, data, "changed.logs").first().r == pytest.approx(1)
    location = spark.sql("DESCRIBE FORMATTED changed.logs").where("col_name = 'Location'").first()[1]
    weblogs.log_correlation_stored(spark, data, "changed.logs")
    assert spark.sql("DESCRIBE FORMATTED changed.logs").where("col_name = 'Location'").first()[1] == location
    spark.createDataFrame([_line("c", 900)], schemas.ACCESS_LINES).write.mode("append").parquet(
        f"{data}/access_lines.parquet")
    assert weblogs.log_correlation_stored(spark, data, "changed.logs").first().r == pytest.approx(
        weblogs.log_correlation(spark, data).first().r)
    assert {r.host for r in weblogs.bytes_per_host(spark, data, "changed.logs").collect()} == {"a", "b", "c"}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_values_keep_carriage_returns(spark, tmp_path, end):
    value = "A\rB" if end == "\n" else "A"
    row = f'"S1","20160101","TMAX","5","{value}","x ""y""\n","","0700"'
    (tmp_path / "w.csv").write_text(row + end + row + end, newline="")
    got = imports.raw_observations(spark, str(tmp_path / "w.csv")).collect()
    assert [tuple(r) for r in got] == [("S1", "20160101", "TMAX", 5, value, 'x "y"\n', None, "0700")] * 2
