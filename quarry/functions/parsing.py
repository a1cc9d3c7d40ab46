"""Parsers for the raw line formats, as Spark column expressions.

Every parser validates with a whole-line regular expression and converts with ``try_cast``
so that malformed input yields NULL (and is filtered or quarantined by the caller) instead
of failing the job under ANSI mode.  ``\\z`` anchors the true end of the line: ``$`` in
Java regex would also accept a line that ends in a carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# --- page-view count files -----------------------------------------------------------

# '<language> <title> <views> <bytes>', single spaces, counts made of ASCII digits.
PAGECOUNT_LINE = r"^([^ ]*) ([^ ]*) ([0-9]+) ([0-9]+)\z"
DIGITS = r"^[0-9]+\z"


def hour_from_file_name(file_name: Column) -> Column:
    """'YYYYMMDD-HH' from '.../pagecounts-YYYYMMDD-HHMMSS.gz' (characters 12-22 of the base)."""
    return F.substring(F.substring_index(file_name, "/", -1), 12, 11)


def parse_pagecount_lines(lines: DataFrame) -> DataFrame:
    """Typed page-view rows for ``(file_name, line)``; ``valid`` is false for bad lines.

    A line is valid when splitting it on single spaces gives exactly four fields and the
    last two are ASCII digits that fit a signed 64-bit integer (the same lines that
    ``PAGECOUNT_LINE`` matches).  One split per line; no field is re-scanned.
    Columns: file_name, line, hour, language, title, views, bytes, valid.
    """
    fields = F.split(F.col("line"), " ", -1)
    views_text, bytes_text = F.get(fields, 2), F.get(fields, 3)
    shaped = F.coalesce((F.size(fields) == 4) & views_text.rlike(DIGITS)
                        & bytes_text.rlike(DIGITS), F.lit(False))
    parsed = lines.select(
        "file_name", "line",
        hour_from_file_name(F.col("file_name")).alias("hour"),
        F.when(shaped, F.get(fields, 0)).alias("language"),
        F.when(shaped, F.get(fields, 1)).alias("title"),
        F.when(shaped, views_text.try_cast("bigint")).alias("views"),
        F.when(shaped, bytes_text.try_cast("bigint")).alias("bytes"),
    )
    return parsed.withColumn(
        "valid", F.col("views").isNotNull() & F.col("bytes").isNotNull())


# --- web server access log (Common Log Format) ---------------------------------------

# Groups: host, date-time (zone offset dropped), path, bytes.  Lines with '-' for bytes,
# with a user name, or without an HTTP/x.y protocol do not match.
ACCESS_LOG_LINE = r'^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)\z'
ACCESS_LOG_TIME = "dd/MMM/yyyy:HH:mm:ss Z"


def wall_clock(text: Column) -> Column:
    """TIMESTAMP_NTZ of a log line's date-time; NULL for an impossible one.

    The text is read as UTC and added to the epoch as an interval, so no daylight-saving
    change of the session's time zone moves it.
    """
    seconds = F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                                                F.lit(ACCESS_LOG_TIME)))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def hour_of(datetime: Column) -> Column:
    """A TIMESTAMP_NTZ cut to its hour.

    It is the day plus its full hours; ``date_trunc`` would go through the session's time zone.
    """
    return F.to_date(datetime).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(datetime))


def parse_access_log(lines: DataFrame, line: str = "line", status: bool = False) -> DataFrame:
    """Parsed log rows (host, datetime, path, bytes[, status]) for the lines that match.

    ``datetime`` is the wall-clock time written in the line (TIMESTAMP_NTZ), the zone
    offset discarded.  Non-matching lines are dropped; repeated lines stay repeated.
    A matching line has exactly ten fields between single spaces, so the pattern runs once.
    """
    col = F.col(line)
    fields = F.split(col, " ")
    return lines.where(col.rlike(ACCESS_LOG_LINE)).select(
        F.get(fields, 0).alias("host"),
        wall_clock(F.substring(F.get(fields, 3), 2, 1 << 30)).alias("datetime"),
        F.get(fields, 6).alias("path"),
        F.get(fields, 9).try_cast("bigint").alias("bytes"),
        *([F.get(fields, 8).try_cast("bigint").alias("status")] if status else []),
    )


# --- adjacency lists -----------------------------------------------------------------

# '<id>:' then zero or more ids, each preceded by one or more spaces, then optional spaces.
ADJACENCY_LINE = r"^([0-9]+):((?: +[0-9]+)*) *\z"


def parse_adjacency(lines: DataFrame, line: str = "line") -> DataFrame:
    """Valid adjacency lines as ``(source, targets)``; ``targets`` is an array of ids.

    Invalid lines (empty, non-numeric, other characters) are dropped.
    """
    col = F.col(line)
    valid = lines.where(col.rlike(ADJACENCY_LINE))
    targets_text = F.trim(F.regexp_extract(col, ADJACENCY_LINE, 2))
    targets = F.when(targets_text == "", F.array().cast("array<string>")).otherwise(
        F.split(targets_text, " +"))
    return valid.select(
        F.regexp_extract(col, ADJACENCY_LINE, 1).try_cast("bigint").alias("source"),
        F.transform(targets, lambda t: t.try_cast("bigint")).alias("targets"),
    )


def adjacency_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct directed edges ``(source, node)`` of an adjacency list.

    A node listed on several lines gets the union of their targets; self-loops are kept.
    """
    parsed = parse_adjacency(lines, line)
    return (parsed.select("source", F.explode("targets").alias("node"))
            .distinct())


# --- "<x> <y>" messages --------------------------------------------------------------

# A plain or exponent number: [+-]digits[.digits][e[+-]digits]
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def parse_xy(text: Column) -> tuple[Column, Column, Column]:
    """``(ok, x, y)`` for a message text '<x> <y>[ more fields]'.

    ``ok`` is true when the first two space-separated fields are plain or exponent
    numbers; extra fields are ignored.
    """
    fields = F.split(text, " ")
    x_text, y_text = F.get(fields, 0), F.get(fields, 1)
    number = rf"^{NUMBER}\z"
    ok = F.coalesce(
        (F.size(fields) >= 2) & x_text.rlike(number) & y_text.rlike(number), F.lit(False))
    return ok, x_text.try_cast("double"), y_text.try_cast("double")


# --- JSON held in a text column ------------------------------------------------------

# Everything up to a number outside the strings of a JSON text, and the number.
_JSON_NUMBER = (r"""(?s)\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)"""
                r"""(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+(?:[,\]}]|$))""")


def json_fields(line: Column) -> Column:
    """The fields of a line that is one JSON object, as a map to VARIANT; else NULL.

    A VARIANT rounds numbers that have too many digits.  To keep them as written, a number is
    held as text that starts with ``number_mark``; ``json_text`` writes it as a number again.
    """
    mark = number_mark(line)
    marked = F.regexp_replace(line, F.lit(_JSON_NUMBER), F.concat(F.lit('$1"'), mark, F.lit('$2"')))
    # What follows the first JSON value is not checked, so the line is put before another one.
    framed = F.try_parse_json(F.concat(F.lit('{"line":'), marked, F.lit(',"'), mark, F.lit('":"end"}')))
    parts = F.try_variant_get(framed, F.lit("$"), "map<string,variant>")
    whole = F.try_variant_get(parts[mark], F.lit("$"), "string") == "end"
    is_object = F.schema_of_variant(parts["line"]).startswith("OBJECT")
    return F.when(whole & is_object, F.try_variant_get(parts["line"], F.lit("$"), "map<string,variant>"))


def number_mark(line: Column) -> Column:
    """What numbers of ``line`` start with in ``json_fields``: no line holds its own digest."""
    return F.md5(line.cast("binary"))


def json_text(fields: Column, line: Column) -> Column:
    """``fields`` that ``json_fields`` took from ``line``, as a JSON object."""
    return F.regexp_replace(F.to_json(fields), F.concat(
        F.lit('"'), number_mark(line), F.lit('([^"]++)"')), F.lit("$1"))
