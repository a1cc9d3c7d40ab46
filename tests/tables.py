"""Build small input tables for tests in the on-disk layout the jobs read."""

# Every row built in this module (comments, log lines, page counts, messages,
# readings, orders) is made up for the tests.

from __future__ import annotations

import os

from quarry.sources.tables import KNOWN_SCHEMAS


def write_table(spark, data_dir: str, name: str, rows: list[tuple], schema: str | None = None,
                files: int = 1):
    """Write ``rows`` as the Parquet folder ``<data_dir>/<name>.parquet``."""
    df = spark.createDataFrame(rows, schema or KNOWN_SCHEMAS[name])
    df.repartition(files).write.mode("overwrite").parquet(os.path.join(data_dir, f"{name}.parquet"))
    return df


def comment_row(id, subreddit, score, author="a", body="", parent_id="t3_x", link_id="t3_x",
                retrieved_on=1451700000, ups=None, created_utc="1451606400"):
    return (id, False, author, body, 0, created_utc, 0, "false", 0, link_id, "t1_" + id,
            parent_id, retrieved_on, score, False, subreddit, "t5_s", ups, 1)


def plan_of(df) -> str:
    """How Spark means to run ``df``, as text."""
    return df._jdf.queryExecution().executedPlan().toString()
