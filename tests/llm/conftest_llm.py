"""Fixtures for the corpus operators: small documents made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"


def prose(seed: int, words: int) -> str:
    """Invented words, different for every seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(words))


def corpus(spark, texts, sources=None):
    """Documents numbered from 0, with two columns whose names the operators use inside."""
    rows = [(i, t, "en", (sources or ["a", "b", None])[i % 3 if sources is None else i], len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd(spark):
    """Null, empty, blank, short, very long, repeated, and non-ASCII texts; a repeated row; a null id."""
    long = prose(1, 9000)
    texts = [None, "", " \t\n", "one", "two words", long, long, prose(2, 300), prose(2, 300) + " end", "Ünï çödé ﬁ 😀 " * 40, "same line\n" * 30, "a" * 3000]
    docs = corpus(spark, texts)
    return docs.unionAll(docs.where("doc_id = 7")).unionAll(docs.where("doc_id = 8").selectExpr("cast(null AS long) AS doc_id", *[f"`{c}`" for c in docs.columns[1:]]))


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
