"""Page-view count jobs over hourly count files.

Each raw row is one line of a count file with the file's path.  The hour comes from the
file name; a line is valid when it splits on single spaces into exactly four fields
whose counts are ASCII digits that fit 64 bits.  "Most viewed" jobs compute per-group
maxima with partial aggregation and keep tied rows with a semi-join on (group, views),
which broadcasts the small table of maxima instead of shuffling the rows.  Totals are
exact 64-bit sums taken with ``try_sum``: a total that would overflow is NULL for its
group instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import schemas
from quarry.functions.parsing import parse_pagecount_lines
from quarry.operators.relational import top_ties
from quarry.sources.paths import output_path, staged
from quarry.sources.tables import read_table

PARSED_COLUMNS = ["hour", "language", "title", "views", "bytes"]


def parsed_pagecounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid page-count rows: hour, language, title, views, bytes (repeats kept)."""
    parsed = parse_pagecount_lines(read_table(spark, data_dir, "pagecount_lines"))
    return parsed.where("valid").select(*PARSED_COLUMNS)


def english_articles(rows: DataFrame) -> DataFrame:
    """Rows for language exactly 'en', excluding 'Main_Page' and 'Special:' titles."""
    return rows.where((F.col("language") == "en") & (F.col("title") != "Main_Page")
                      & ~F.col("title").startswith("Special:"))


def pagecount_parse(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed rows of every valid line; invalid lines go to a quarantine output.

    One scan writes both: ``<out>/status=valid`` (typed rows) and
    ``<out>/status=quarantine`` (file_name and raw line of each invalid line).
    """
    path = output_path(spark, out, "pagecount_parse")
    parsed = parse_pagecount_lines(read_table(spark, data_dir, "pagecount_lines"))
    valid = F.col("valid")
    routed = parsed.select(
        F.when(valid, "valid").otherwise("quarantine").alias("status"),
        F.when(~valid, F.col("file_name")).alias("file_name"),
        F.when(~valid, F.col("line")).alias("line"),
        *[F.when(valid, F.col(c)).alias(c) for c in PARSED_COLUMNS])
    routed.write.mode("overwrite").partitionBy("status").parquet(path)
    return _routed_lines(spark, path, "valid").select(*PARSED_COLUMNS)


def _routed_lines(spark: SparkSession, path: str, status: str) -> DataFrame:
    # Read from the parent folder: an output without rows has no folder of its own.
    columns = f"{schemas.PAGECOUNTS}, file_name STRING, line STRING, status STRING"
    return spark.read.schema(columns).parquet(path).where(F.col("status") == status)


def pagecount_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines written by ``pagecount_parse`` to ``path``."""
    return _routed_lines(spark, path, "quarantine").select("file_name", "line")


def hourly_max_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest view count of any qualifying English article per hour, by hour."""
    rows = english_articles(parsed_pagecounts(spark, data_dir))
    return rows.groupBy("hour").agg(F.max("views").alias("views")).orderBy("hour")


def hourly_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """One most-viewed article per hour; ties go to the smallest title.

    The maxima are a hash aggregate over all rows; only the rows tied for an hour's
    maximum reach the (sort-based) smallest-title aggregate.
    """
    rows = english_articles(parsed_pagecounts(spark, data_dir)).select("hour", "title", "views")
    tied = top_ties(rows, ["hour"], "views")
    return (tied.groupBy("hour", "views").agg(F.min("title").alias("title"))
            .select("hour", "title", "views").orderBy("hour"))


def hourly_top_pages(spark: SparkSession, data_dir: str, out: str | None = None
                     ) -> DataFrame:
    """Every article tied for most views in each hour, written as JSON lines."""
    path = output_path(spark, out, "hourly_top_pages")
    rows = english_articles(parsed_pagecounts(spark, data_dir)).select("hour", "title", "views")
    tied = top_ties(rows, ["hour"], "views").distinct()
    tied.orderBy("hour", "title").write.mode("overwrite").json(path)
    return (spark.read.schema("hour STRING, title STRING, views BIGINT").json(path)
            .orderBy("hour", "title"))


def language_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines, total views and total bytes per language per day."""
    rows = parsed_pagecounts(spark, data_dir)
    return rows.groupBy("language", F.substring("hour", 1, 8).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.try_sum("views").alias("views"),
        F.try_sum("bytes").alias("bytes"))


def language_top_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title(s) with the largest weekly view total in each language (all ties)."""
    totals = (parsed_pagecounts(spark, data_dir)
              .groupBy("language", "title").agg(F.try_sum("views").alias("views")))
    return top_ties(totals, ["language"], "views")


def day_after(day: Column) -> Column:
    """The calendar day after a 'YYYYMMDD' text; NULL when that is no date."""
    return F.translate(F.date_add(F.try_to_date(day, "yyyyMMdd"), 1).cast("string"), "-", "")


def trending_articles(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` English articles that gained most views over the day before, for each day.

    Articles tied with the n-th are included; days without any line on the day before are
    left out.  A day's totals count once for the day itself and once as the past of the next
    day, so the comparison is an aggregate rather than a join of the totals with themselves.
    """
    totals = (english_articles(parsed_pagecounts(spark, data_dir))
              .groupBy(F.substring("hour", 1, 8).alias("day"), "title")
              .agg(F.try_sum("views").alias("views")))
    none = F.lit(0).cast("bigint")
    both = totals.select("title", F.explode(F.array(
        F.struct("day", F.col("views").alias("views"), none.alias("previous_views"),
                 F.lit(False).alias("past")),
        F.struct(day_after(F.col("day")).alias("day"), none.alias("views"),
                 F.col("views").alias("previous_views"), F.lit(True).alias("past")))).alias("t"))
    compared = staged(both.where("t.day IS NOT NULL").groupBy("t.day", "title").agg(
        F.sum("t.views").alias("views"), F.sum("t.previous_views").alias("previous_views"),
        F.max("t.past").alias("past")), "daily_views")
    comparable = compared.where("past").select("day").distinct()
    gains = compared.withColumn("gain", F.col("views") - F.col("previous_views")).where(
        "gain > 0").join(comparable, "day", "left_semi")
    # Each task passes on at most n rows of a day, however many articles are tied.
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain")))
    least = (gains.select("day", "gain", place.alias("place")).where(F.col("place") <= n)
             .groupBy("day").agg(F.min("gain").alias("least")))
    return (gains.join(least, "day").where("gain >= least")
            .select("day", "title", "views", "previous_views", "gain")
            .orderBy("day", F.desc("gain"), "title"))


# --- the same results in plain SQL over the raw ``pagecount_lines`` table --------------

VALID_PAGECOUNTS_SQL = r"""
SELECT substr(regexp_extract(file_name, '[^/]*$'), 12, 11) AS hour,
       regexp_extract(line, '^([^ ]*) ([^ ]*) ([0-9]+) ([0-9]+)$', 1) AS language,
       regexp_extract(line, '^([^ ]*) ([^ ]*) ([0-9]+) ([0-9]+)$', 2) AS title,
       TRY_CAST(regexp_extract(line, '^([^ ]*) ([^ ]*) ([0-9]+) ([0-9]+)$', 3) AS BIGINT)
         AS views,
       TRY_CAST(regexp_extract(line, '^([^ ]*) ([^ ]*) ([0-9]+) ([0-9]+)$', 4) AS BIGINT)
         AS bytes
FROM pagecount_lines
WHERE regexp_full_match(line, '([^ ]*) ([^ ]*) ([0-9]+) ([0-9]+)')
  AND TRY_CAST(regexp_extract(line, '^([^ ]*) ([^ ]*) ([0-9]+) ([0-9]+)$', 3) AS BIGINT)
      IS NOT NULL
  AND TRY_CAST(regexp_extract(line, '^([^ ]*) ([^ ]*) ([0-9]+) ([0-9]+)$', 4) AS BIGINT)
      IS NOT NULL
"""

_ENGLISH = f"""
SELECT * FROM ({VALID_PAGECOUNTS_SQL}) v
WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
"""

HOURLY_MAX_VIEWS_SQL = f"""
SELECT hour, max(views) AS views FROM ({_ENGLISH}) GROUP BY hour ORDER BY hour
"""

HOURLY_TOP_PAGE_SQL = f"""
WITH e AS ({_ENGLISH}), m AS (SELECT hour, max(views) AS views FROM e GROUP BY hour)
SELECT m.hour, min(e.title) AS title, m.views
FROM e JOIN m ON e.hour = m.hour AND e.views = m.views
GROUP BY m.hour, m.views ORDER BY m.hour
"""

HOURLY_TIED_TOP_PAGES_SQL = f"""
WITH e AS ({_ENGLISH}), m AS (SELECT hour, max(views) AS views FROM e GROUP BY hour)
SELECT DISTINCT e.hour, e.title, e.views FROM e JOIN m ON e.hour = m.hour AND e.views = m.views
ORDER BY e.hour, e.title
"""

LANGUAGE_DAY_TOTALS_SQL = f"""
SELECT language, substr(hour, 1, 8) AS day, count(*) AS lines,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(bytes) AS BIGINT) AS bytes
FROM ({VALID_PAGECOUNTS_SQL}) GROUP BY 1, 2
"""

LANGUAGE_TOP_WEEKLY_TITLE_SQL = f"""
WITH t AS (SELECT language, title, CAST(sum(views) AS BIGINT) AS views
           FROM ({VALID_PAGECOUNTS_SQL}) GROUP BY 1, 2)
SELECT language, title, views FROM t
WHERE views = (SELECT max(views) FROM t t2 WHERE t2.language = t.language)
"""

VALID_PAGECOUNT_ROWS_SQL = f"""
SELECT hour, language, title, views, bytes FROM ({VALID_PAGECOUNTS_SQL})
"""

TOP_DAILY_GAINS_SQL = f"""
WITH t AS (SELECT substr(hour, 1, 8) AS day, title, CAST(sum(views) AS BIGINT) AS views
           FROM ({_ENGLISH}) GROUP BY 1, 2),
d AS (SELECT DISTINCT day, strftime(TRY_STRPTIME(day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
        AS before FROM t),
g AS (SELECT t.day, t.title, t.views, coalesce(p.views, 0) AS previous_views,
             t.views - coalesce(p.views, 0) AS gain
      FROM t JOIN d ON t.day = d.day AND d.before IN (SELECT day FROM t)
      LEFT JOIN t p ON p.day = d.before AND p.title = t.title)
SELECT day, title, views, previous_views, gain FROM g WHERE gain > 0
QUALIFY rank() OVER (PARTITION BY day ORDER BY gain DESC) <= 20
ORDER BY day, gain DESC, title
"""
