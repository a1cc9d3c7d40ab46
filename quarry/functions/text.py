"""Tokenizers for word counts.

Both tokenizers run as JVM regex splits plus ``explode``, so they stay inside whole-stage
code generation and never leave the executor JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters counted as white space between words: the Unicode White_Space property
# (TAB, LF, VT, FF, CR, SPACE, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE
# SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE)
# plus the information separators U+001C..U+001F.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# The ASCII punctuation characters removed by the normalizing tokenizer:
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION_CLASS = "!\"#$%&'()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~"

WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"
WORD_SEPARATOR_RUN = f"[{WHITESPACE_CLASS}{ASCII_PUNCTUATION_CLASS}]+"


def whitespace_tokens(text: Column) -> Column:
    """Array of the whitespace-separated tokens of ``text``, case and punctuation kept.

    Empty strings (from leading or trailing separators) are removed.
    """
    return F.filter(F.split(text, WHITESPACE_RUN), lambda t: t != F.lit(""))


def word_tokens(text: Column) -> Column:
    """Array of lower-cased tokens of ``text`` split on white space and ASCII punctuation.

    Each token is lower-cased on its own (full Unicode mapping), after splitting.
    """
    parts = F.filter(F.split(text, WORD_SEPARATOR_RUN), lambda t: t != F.lit(""))
    return F.transform(parts, lambda t: F.lower(t))


def explode_tokens(df: DataFrame, tokens: Column, keep: list[str] | None = None,
                   name: str = "word") -> DataFrame:
    """One row per token; ``keep`` columns are carried along."""
    return df.select(*(keep or []), F.explode(tokens).alias(name))
