"""Dropped lines against a walk over all documents."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from marketloom.llm import line_dedup, queries

SPACES = " \t\n\x0b\x0c\r"


def walk(texts, min_chars=20, min_docs=3):
    fold = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[fold(line)].add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        drop = lambda k: len(k) >= min_chars and len(holders[k]) >= min_docs and doc != max(holders[k])
        out[doc] = (len(lines), [line for line in lines if not drop(fold(line))])
    return out


def test_stored_documents(spark, corpus, corpus_texts):
    expected = {
        k: (n, n - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
        for k, (n, kept) in walk(corpus_texts).items()
    }
    got = {r[0]: tuple(r)[1:] for r in queries.common_lines_dropped(spark, corpus).collect()}
    assert got == expected
    assert any(v[1] for v in expected.values())


def test_odd_rows(odd_docs):
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    expected = {k: kept for k, (_, kept) in walk({k: t for k, t in texts.items() if k is not None}).items()}
    got = line_dedup.drop_common_lines(odd_docs)
    assert got.columns == odd_docs.columns
    rows = got.collect()
    assert len(rows) == 14
    for row in rows:
        if row["doc_id"] is None or row["text"] is None:
            assert row["text"] == texts[row["doc_id"]]
        else:
            assert row["text"] == "\n".join(expected[row["doc_id"]])
    assert {r["doc_id"]: r["text"] for r in rows}[8] == ""


def test_lines_past_the_first_word_of_the_bitmap(spark):
    shared = "a line of more than twenty characters"
    rows = [(i, "\n".join(["own"] * (60 * i) + [shared] + ["end"])) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_common_lines(docs).collect()}
    assert got == {i: t if i == 4 else t.replace(shared + "\n", "") for i, t in rows}


def test_empty_table(odd_docs):
    assert line_dedup.drop_common_lines(odd_docs.where("false")).count() == 0
