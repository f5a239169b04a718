"""Word-wise encoding, token files and packing against the tokenizer used plainly."""

from __future__ import annotations

import io
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketloom.llm import packing, queries, token_files
from marketloom.llm.word_encoder import WordEncoder, word_encoder


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("aZé9.'s \n\t\xa0\x1c 漢<|>", max_size=30) | st.text(max_size=20), max_size=5))
def test_words_give_the_ids_of_whole_texts(texts):
    path = queries.tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [*texts, "it's  two\n\nlines <|endoftext|> ", None]
    for text, got in zip(texts, word_encoder(path).encode(texts)):
        assert np.frombuffer(got, "<u4").tolist() == ids_of(plain, text)[:-1]


def test_a_repeated_word_is_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    encoder = WordEncoder(queries.tokenizer_path("byte_bpe_50k.json"))
    encoder._known = known = Counted()
    first, second = encoder.encode(["one two " * 500 + "end", "two one"])
    assert len(first) > len(second) > 0
    assert known.lookups <= 2 * len({"\none", "\ntwo", "one", "two", "end"})


def test_token_files_of_stored_documents(spark, corpus, corpus_texts, tokenizer):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.documents_from_token_files(spark, corpus).collect()}
    start, expected = 0, {}
    for doc in sorted(corpus_texts):
        ids = ids_of(tokenizer, corpus_texts[doc])
        expected[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == expected


def test_reader_opens_only_what_is_asked():
    docs = [(3, b"abcd" * 9), (5, b""), (9, b"wxyz")]
    out = io.BytesIO()
    assert token_files.write_frames(out, docs) == ([3, 5, 9], 40)
    stored = bytearray(out.getvalue())
    stored[10] ^= 255  # the first document is damaged, the others are not
    reader = token_files.FrameReader(io.BytesIO(bytes(stored)))
    assert reader.document(9).tobytes() == b"wxyz" and len(reader.document(5)) == 0
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader.document(3)
    with pytest.raises(KeyError):
        reader.document(4)


def test_any_reader_can_decompress_a_file():
    out = io.BytesIO()
    token_files.write_frames(out, [(1, b"abcd"), (2, b"efgh")])
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True)
    assert whole.read() == b"abcdefgh"


def check_packed(rows, expected, capacity):
    """Whole documents in order, no gap or overlap in a sequence, no capacity exceeded."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert docs.keys() == expected.keys()
    for doc, ids in expected.items():
        pieces = sorted(docs[doc], key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        assert len(pieces) == -(-len(ids) // capacity)
        at = 0
        for p in pieces:
            assert p["start"] == at
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"] : at], "<u4").tobytes())
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= capacity
    return len(sequences)


def test_packing_of_stored_documents(spark, corpus, corpus_texts, tokenizer):
    rows = queries.packed_documents(spark, corpus).collect()
    expected = {k: ids_of(tokenizer, t) for k, t in corpus_texts.items()}
    used = check_packed(rows, expected, 2048)
    assert used <= 1.05 * sum(map(len, expected.values())) / 2048 + 1


def test_odd_rows(odd_docs, tokenizer, tmp_path):
    path = queries.tokenizer_path("byte_bpe_50k.json")
    unique = odd_docs.distinct()
    expected = {r["doc_id"]: ids_of(tokenizer, r["text"]) for r in unique.collect() if r["doc_id"] is not None}
    check_packed(packing.pack_documents(unique, path, capacity=packing.Capacity(64)).collect(), expected, 64)
    manifest = token_files.write_token_files(odd_docs, str(tmp_path), path)
    read = token_files.read_token_files(odd_docs.sparkSession, manifest, str(tmp_path)).collect()
    assert sorted(r["id"] for r in read) == sorted([*expected, 11])
    none = odd_docs.where("false")
    assert packing.pack_documents(none, path).count() == 0
    manifest = token_files.write_token_files(none, str(tmp_path / "none"), path)
    assert token_files.read_token_files(none.sparkSession, manifest, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_every_capacity_holds(fit):
    lengths = np.sort(np.random.default_rng(3).integers(1, 60, 500))[::-1]
    capacity = packing.Capacity(100, documents=4, attention=5000, weights=(1, 0.5, 0.5), fit=fit)
    sequence, _ = packing.best_fit(lengths, capacity)
    for s in set(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 5000


def test_best_fit_fills_the_fullest():
    sequence, offset = packing.best_fit(np.array([70, 60, 40, 30]), packing.Capacity(100))
    assert sequence.tolist() == [0, 1, 1, 0] and offset.tolist() == [0, 0, 60, 70]


def test_documents_and_attention_decide_between_sequences(data_dir):
    """On stored documents, the other capacities change the choice of sequence but cost none."""
    texts = pq.read_table(f"{data_dir}/sf0.01/documents.parquet").column("text").to_pylist()
    lengths = [min(2048, 1 + len(t or "") // 4) for t in texts]
    lengths = np.array(sorted(lengths, reverse=True))
    weighed, _ = packing.best_fit(lengths, packing.Capacity())
    plain, _ = packing.best_fit(lengths, packing.Capacity(weights=(1.0, 0.0, 0.0)))
    assert (weighed != plain).any()
    assert weighed.max() <= plain.max()
