"""Documents for the corpus tests: odd rows made by hand, and the smallest stored ones."""

from __future__ import annotations

import pytest

LONG_LINE = "this line is found in many documents of the corpus"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls, empty and blank texts, copies, a repeated row and clashing column names."""
    words = " ".join(f"word{i}" for i in range(400))
    rows = [
        (1, words, "a", 1),
        (2, words.replace("word7 ", "other "), "a", 2),
        (3, words, None, 3),
        (4, None, "a", None),
        (5, "", "b", 5),
        (6, " \n\t\n", "b", 6),
        (7, f"first\n{LONG_LINE}\nlast", "b", 7),
        (8, f"{LONG_LINE}\n {LONG_LINE.upper()}\t", "b", 8),
        (9, f"only here\n{LONG_LINE}", "b", 9),
        (10, "ÀÉ one two three ÀÉ one two three ÀÉ one", "c", 10),
        (11, "# * x | y\n\nx\nx\n" * 30, "c", 11),
        (11, "# * x | y\n\nx\nx\n" * 30, "c", 11),
        (12, "x" * 20000 + " " + "ab cd ef " * 5000, "c", 12),
        (None, f"{LONG_LINE}\nno id", None, None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id int").repartition(3)


@pytest.fixture(scope="session")
def corpus(spark, data_dir) -> str:
    """The smallest stored tables."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
