"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

LONG = "one two three, four! " * 6000

#: Missing and empty texts, ties, repeated rows, a repeated id, a row without an id, a very long text.
ODD = [
    (5, "The cat sat on the mat. The cat sat on the mat."),
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "été 42 naïve\ncafé — déjà vu"),
    (4, "été 42 naïve\ncafé — déjà vu"),
    (7, "another text under an id that comes twice"),
    (7, "a text under an id that comes twice"),
    (None, "a text without an id"),
    (9, LONG),
    (8, "#1 &&& $$$ <b>| | |</b>"),
]


def odd_documents(spark):
    """The odd rows, with extra columns named like results of the operators."""
    rows = [(i, t, None if k % 3 else "en", "src", 7, "x") for k, (i, t) in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int, start string")


def no_documents(spark):
    return odd_documents(spark).where("false")
