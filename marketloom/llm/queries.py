"""The corpus jobs over the stored tables, with their production settings.

Each takes ``(spark, tables_dir)`` and returns a DataFrame with one row per
document, page, vector match or conversation.  The operators return texts,
spans and files; these jobs reduce them to counts and digests, which can be
compared between runs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import byte_pair_encoding, html_text, language_id, line_dedup, near_duplicates, packing, quality
from marketloom.llm import token_files, toxicity, vector_search
from marketloom.llm.storage import read_table
from marketloom.session import new_run_dir

#: How the multilingual vocabulary splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS_AT_ONCE = 500


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def common_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = line_dedup.kept_lines(docs, line_dedup.keep_bitmaps(docs))
    return cut.select(
        "doc_id",
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size("__kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("__kept", "\n"), 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    # The text is measured and not needed again.
    measured = quality.judge_documents(docs)
    return measured.select("doc_id", *(f"__quality.{m}" for m in quality.MEASURES), F.col("__kept").alias("kept"))


def documents_from_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as seekable token files and say what each document reads back as."""
    folder = new_run_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    manifest = token_files.write_token_files(docs, folder, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, manifest, folder).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product in steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings")
    stepped = F.transform("embedding", lambda x: _floor(256 * x.cast("double")))
    asked = vectors.select("vec_id", stepped.alias("stepped"))
    return vector_search.nearest_vectors(asked, F.col("vec_id") % 50 == 0, 5, "vec_id", "stepped")


def _floor(x: Column) -> Column:
    """The floor as a double, also of numbers that no long holds."""
    return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode its ids again; the digests of both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = byte_pair_encoding.byte_pair_codec(ranks, WORDS)
        decimal = [str(i) for i in range(codec.size)].__getitem__
        for batch in batches:
            for i in range(0, len(batch), DOCS_AT_ONCE):
                some = batch.iloc[i : i + DOCS_AT_ONCE]
                ids = codec.encode(some["text"])
                yield pd.DataFrame(
                    {
                        "doc_id": some["doc_id"],
                        "n_tokens": [len(x) for x in ids],
                        "ids_sha256": [_sha256(",".join(map(decimal, x.tolist())).encode()) for x in ids],
                        "decoded_sha256": [_sha256(x) for x in codec.decode(ids)],
                    }
                )

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.mapInPandas(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def in_test_split(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept back to test models on: a fixed quarter by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of the labels outside the test split."""
    return toxicity.fit_on_labels(docs, labels.where(~in_test_split()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it is called toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", in_test_split().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from those outside the test split."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit_languages(docs.where(~in_test_split()))
    found = language_id.predict_languages(docs, model, carry=["doc_id"])
    return found.select(
        "doc_id",
        in_test_split().alias("held_out"),
        F.col("__lang").alias("lang_pred"),
        F.col("__score").alias("score"),
        F.col("__ambiguous").alias("ambiguous"),
    )
