"""Relations between jobs that must hold on real-sized tables."""

from quarry.plans import pageviews
from quarry.sources.tables import read_table


def test_top_page_is_one_of_the_tied_pages(spark, sf001):
    one = {tuple(r) for r in pageviews.hourly_top_page(spark, sf001).collect()}
    tied = {tuple(r) for r in pageviews.hourly_top_pages(spark, sf001).collect()}
    assert one and one <= tied
    assert {h for h, _, _ in one} == {h for h, _, _ in tied}


def test_parsed_and_quarantined_lines_cover_the_input(spark, sf001, tmp_path):
    out = str(tmp_path / "parsed")
    parsed = pageviews.pagecount_parse(spark, sf001, out).count()
    quarantined = pageviews.pagecount_quarantine(spark, out).count()
    assert parsed + quarantined == read_table(spark, sf001, "pagecount_lines").count()
    assert quarantined > 0
