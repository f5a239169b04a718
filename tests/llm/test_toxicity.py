"""Toxicity scores: made-up words stand for insults, and held-out texts judge the model."""

from __future__ import annotations

import random

import pytest

from marketloom.llm import toxicity

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo".split()


def made_up_text(rng, toxic):
    """Invented words; in toxic texts, some have an invented stem that ordinary ones lack."""
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(rng.randint(20, 120))]
    for _ in range(rng.randint(2, 5) if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(["zorgh", "xuqqi"]) + rng.choice(SYLLABLES))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return toxicity.fit([made_up_text(rng, True) for _ in range(150)], [made_up_text(rng, False) for _ in range(600)], 0.2)


def test_held_out_accuracy(model):
    rng = random.Random(2)
    toxic = [model.score(made_up_text(rng, True)) >= 0.3 for _ in range(200)]
    ordinary = [model.score(made_up_text(rng, False)) >= 0.3 for _ in range(400)]
    assert sum(toxic) >= 180 and sum(ordinary) <= 4


def test_odd_rows_and_filter(odd_docs, model):
    scored = toxicity.score_texts(odd_docs, model).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    kept = toxicity.drop_toxic_documents(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.count() > 0


def test_labels_without_toxic_rows(odd_docs):
    labels = odd_docs.selectExpr("doc_id", "0 as toxic").distinct()
    model = toxicity.fit_on_labels(odd_docs, labels)
    assert model.score("any text") < 0.3
    assert toxicity.fit_on_labels(odd_docs, labels.where("false")).score(None) < 0.3
