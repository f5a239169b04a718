"""Training sequences from raw documents, stage by stage.

Toxic documents go first, then poor ones and those of failing hosts; lines that
many documents share are cut, near duplicates dropped, and the rest is packed
into sequences.  Every stage takes ``(spark, docs, tables_dir)`` and returns a
table with the columns of ``docs``; only the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import line_dedup, near_duplicates, packing, quality, queries, toxicity
from marketloom.llm.storage import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones calls toxic."""
    model = queries.toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic_documents(docs, model)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules, or whose source does."""
    return quality.drop_poor_documents(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that at least three documents share, and count the characters anew."""
    cut = line_dedup.drop_common_lines(docs)
    n_chars = F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", n_chars)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``, each written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
