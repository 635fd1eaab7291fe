"""Rows that every corpus operator must take: the texts are made up for the tests."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, words string, id string"
PASSAGE = " ".join(f"word{i}" for i in range(30))
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, PASSAGE), (5, f"before it {PASSAGE} and after"), (5, f"before it {PASSAGE} and after"),
    (6, PASSAGE), (7, "x" * 50_000), (8, "a b " * 5_000), (None, "no id here"), (None, None), (9, "one\ntwo\nthree\nfour\n" * 3),
    (9, "another text under the same id"), (10, "Ünï ñ 漢字 \x00   😀 é"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs, empty and very long texts, repeated rows and ids, and columns named as in the operators."""
    rows = [(i, t, None, "s", len(t or ""), "k", "w", "i") for i, t in ODD]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (5, 0, 1), (5, 1, 0), (None, 1, 1), (7, None, None), (8, 0, 0)], "doc_id bigint, quality int, toxic int")
