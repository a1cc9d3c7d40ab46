import random

import pytest

SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "pa", "ri", "su", "ta", "ve", "zo"]


@pytest.fixture()
def prose():
    """Makes texts of invented words, the same ones for the same seed."""
    def write(words: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))
    return write


@pytest.fixture()
def odd_docs(spark, prose):
    """Nulls in every column, empty and very long texts, a repeated row and clashing columns."""
    rows = [(1, prose(60, 1), "en", "a", 1, "x"), (1, prose(60, 1), "en", "a", 1, "x"),
            (2, None, None, None, None, None), (3, "", "en", "a", 0, "x"), (4, " \n\t ", "de", None, 0, None),
            (5, prose(60, 1), "en", "b", 1, "x"), (6, prose(30_000, 2), "de", "a", 1, "y"),
            (7, "é" * 50_000, "de", "a", 1, "y"), (8, "1" * 50_000 + "@" + "." * 50, "en", "a", 1, "y"),
            (None, prose(40, 3), "en", "a", 1, "z"), (9, "\x00 \x01 #$% \U0001f600", "en", "a", 1, "z")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_words long, found string")
