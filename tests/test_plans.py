"""Physical plans: no Python evaluation, no cartesian products, pruned and pushed scans."""

import re

import pytest

from quarry.plans import comments, pageviews, weather, weblogs, words


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def assert_plan_is_clean(plan: str):
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job", [
    comments.subreddit_score_stats, comments.top_authors, comments.subreddit_top_words,
    pageviews.hourly_top_page, pageviews.language_top_title, weather.weather_monthly_summary,
    weblogs.log_correlation, weblogs.top_paths, words.word_count_normalized,
])
def test_jobs_stay_in_the_jvm(spark, sf001, job):
    assert_plan_is_clean(executed_plan(job(spark, sf001)))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = executed_plan(comments.forum_means(comments.load_comments(spark, sf001)))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<score:int,subreddit:string>" for s in schemas)


def test_filters_reach_the_weather_scan(spark, sf001):
    plan = executed_plan(weather.widest_daily_ranges(weather.load_observations(spark, sf001)))
    assert "IsNull(qflag)" in plan and "In(observation" in plan
