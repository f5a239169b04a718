"""Relational BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import byte_pair_encoding as bpe
from marketloom.llm import queries


@pytest.fixture(scope="module")
def plain():
    ranks = bpe.read_ranks(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return tiktoken.Encoding("plain", pat_str=queries.WORDS, mergeable_ranks=ranks, special_tokens={})


def codec():
    return bpe.byte_pair_codec(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"), queries.WORDS)


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text("abé9.'s \n\t\xa0\x1c漢!", max_size=40) | st.text(max_size=20), min_size=1, max_size=20))
def test_ids_and_round_trip(plain, texts):
    ids = codec().encode(texts)
    assert [i.tolist() for i in ids] == [plain.encode_ordinary(t) for t in texts]
    assert codec().decode(ids) == [t.encode() for t in texts]


def test_long_words_and_no_text(plain):
    texts = ["a" * 5000, "ab" * 3000, "!" * 900 + "é" * 63, "x" * 63, "x" * 64, "", None, "line end\n", " a  b "]
    assert [i.tolist() for i in codec().encode(texts)] == [plain.encode_ordinary(t or "") for t in texts]


def test_stored_documents(spark, corpus, corpus_texts, plain):
    sha = lambda b: hashlib.sha256(b).hexdigest()
    for row in queries.encoded_documents(spark, corpus).collect():
        text = corpus_texts[row["doc_id"]] or ""
        ids = plain.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids)).encode()), sha(text.encode()))
