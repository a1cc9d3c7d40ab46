"""Rendering rows as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_array(*cols: Column) -> Column:
    """A row as a positional JSON array of mixed types, e.g. '["news",2.0]'."""
    return F.to_json(F.array(*[c.cast("variant") for c in cols]))


def delimited(*cols: Column, sep: str = "\t") -> Column:
    """A row as one delimited line (NULL fields are skipped)."""
    return F.concat_ws(sep, *[c.cast("string") for c in cols])
