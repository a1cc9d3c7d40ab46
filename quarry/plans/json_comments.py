"""Comment records held as JSON text, one object a line, whose fields vary.

Three fields are needed; whatever else a record holds is kept as it is.  Lines that are no
such record go to an output of their own, so that nothing is lost and a later run can take
them up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import json_array
from quarry.functions.parsing import json_fields, json_text, number_mark
from quarry.sources.paths import output_path, staged
from quarry.sources.sinks import write_text

NEEDED = ["subreddit", "score", "author"]


def comment_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """(line, good, subreddit, score, author, other_fields, rest) of every line.

    A good line has a text as subreddit and as author and a whole 64-bit number as score.
    ``rest`` is a JSON object of all other fields, ``other_fields`` their names in order.
    """
    text, fields = F.col(line), F.col("_fields")

    def value(name: str) -> Column:
        found = fields[name]
        return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, F.lit("$"), "string"))

    def plain(name: str) -> Column:
        return F.when(~value(name).startswith(number_mark(text)), value(name))

    digits = F.when(value("score").startswith(number_mark(text)), F.substring(value("score"), 33, 1 << 30))
    score = F.when(digits.rlike(r"^-?\d+$"), digits.try_cast("bigint"))
    other = F.map_filter(fields, lambda name, _: ~name.isin(NEEDED))
    found = lines.select(text.alias("line"), json_fields(text).alias("_fields")).select(
        "line", plain("subreddit").alias("subreddit"), score.alias("score"), plain("author").alias("author"),
        F.array_sort(F.map_keys(other)).alias("other_fields"), json_text(other, F.col("line")).alias("rest"))
    good = F.col("subreddit").isNotNull() & F.col("score").isNotNull() & F.col("author").isNotNull()
    return found.select("line", good.alias("good"), *NEEDED, "other_fields", "rest")


def comment_json_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Read the text files in ``data_dir`` and write ``[subreddit, score, author]`` of each record.

    The JSON arrays go to ``<out>/rows`` and lines that are no record, unchanged, to
    ``<out>/bad_lines``.  Returns the records with their other fields.
    """
    path = output_path(spark, out, "comment_json_rows")
    lines = spark.read.text(data_dir, lineSep="\n").withColumnRenamed("value", "line")
    records = staged(comment_records(lines), "comment_records")
    good = records.where("good")
    write_text(good, f"{path}/rows", json_array(*map(F.col, NEEDED)))
    write_text(records.where("NOT good"), f"{path}/bad_lines", "line")
    return good.select(*NEEDED, "other_fields", "rest")
