"""Languages of texts: accuracy on documents the model has not seen, and odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.llm import language_id, queries


@pytest.fixture(scope="module")
def predicted(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    langs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    return queries.document_languages(spark, tables).join(langs, "doc_id").collect()


def test_held_out_documents_get_their_language(predicted):
    unseen = [r for r in predicted if r.held_out and r.lang is not None]
    assert len(unseen) > 200
    assert np.mean([r.lang_pred == r.lang for r in unseen]) >= 0.99
    assert all(0 <= r.score <= 1 for r in predicted)


def test_odd_texts(spark, corpus, odd_docs):
    labelled = spark.read.parquet(f"{corpus}/documents.parquet")
    model = language_id.fit_languages(labelled)
    # The names of the made-up extra columns are those that the operator uses inside.
    docs = odd_docs.withColumn("lang", F.lit(1)).withColumn("score", F.lit(None).cast("string"))
    got = language_id.predict_languages(docs, model).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r["__lang"] in model.languages) if lettered else (r["__lang"], r["__score"]) == ("und", 0.0)
    twice = [(r["__lang"], r["__score"]) for r in got if r.doc_id == 11]
    assert twice[0] == twice[1]


def test_models_of_no_and_one_language(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    none = language_id.fit_languages(docs)
    assert {r["__lang"] for r in language_id.predict_languages(docs, none).collect()} == {"und"}
    one = language_id.fit_languages(docs.withColumn("lang", F.lit("xx")))
    got = {r["__lang"] for r in language_id.predict_languages(docs, one).where("text rlike '[a-z]'").collect()}
    assert got == {"xx"}


def test_long_texts_count_as_a_whole(monkeypatch):
    text = "eine kleine Brücke über den Fluss, " * 50
    whole = language_id.gram_shares([text, "ab"])
    monkeypatch.setattr(language_id, "BLOCK", 97)
    pieces = language_id.gram_shares([text, "ab"])
    # Only the n-grams at the seams may count a little more.
    assert np.abs(whole - pieces).max() < 0.05
    assert (whole[0] > 0).sum() == (pieces[0] > 0).sum()


@pytest.mark.parametrize("n", [2, 3, 5, 40])
def test_codewords_are_far_apart(n):
    codes = language_id.codewords(n)
    differing = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert len(codes) == n and min(differing) >= codes.shape[1] / 4
