import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) rows, with extra columns named like the operators' own."""

    def make(rows, **columns):
        table = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
        for name in ("score", "key", "node", "range", "extra", "mix", "tokens", "alike", "start", "found"):
            table = table.withColumn(name, F.lit("x"))
        return table.withColumns(columns)

    return make


# Invented texts: null, empty, blank, one word, repeats, no letters, other scripts, very long.
ODD = [(None, "a row without an id, which has some words"), (1, None), (2, ""), (3, " \n\t "), (4, "word"),
       (5, "word"), (5, "word"), (6, "1234 ... !!"), (7, "日本語のテキスト é ñ 😀"), (8, "long " * 30000),
       (9, "x" * 100000)]


@pytest.fixture(scope="session")
def odd(documents):
    return documents(ODD)


@pytest.fixture(scope="session")
def empty(documents):
    return documents([])
