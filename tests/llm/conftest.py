"""Small documents made up for the tests of this folder."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n string, score string, rank string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Short words in many arrangements, with null ids, texts and languages, equal rows, one very long text and columns whose names operators use."""
    draw = random.Random(11)
    word = lambda: draw.choice(["the", "THE", "of", "new", "york", "Straße", "Éa", "x1", "a-b", "漢字", "#", "new york"])
    blank = lambda: draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "; ", "\r\n", " "])
    rows = [(i, "".join(word() + blank() for _ in range(draw.randrange(60))), draw.choice(["en", "de", None])) for i in range(120)]
    rows += [(200, None, "en"), (201, "", None), (202, " \n\t. ", "fr"), (None, "new york", "en"), (None, None, None), rows[5], rows[5]]
    rows += [(203, "the new york of the " * 20_000, "en"), (204, "y" * 3000 + " " + "z" * 129, "de")]
    return spark.createDataFrame([(*row, "s", "a", "b", "c") for row in rows], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
