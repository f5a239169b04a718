"""Explicit-schema readers for the stored and landed tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom import schemas
from marketloom.session import use_utc

TABLE_SCHEMAS = {
    "symbols": schemas.SYMBOLS,
    "raw_daily_prices": schemas.RAW_DAILY_PRICES,
    "processed_daily_prices": schemas.PROCESSED_DAILY_PRICES,
    "candle_responses": schemas.LANDED_RESPONSES,
    "sentiment_responses": schemas.LANDED_RESPONSES,
    "social_sentiments": schemas.SOCIAL_SENTIMENTS,
    "sentiment_archive": schemas.SOCIAL_SENTIMENTS,
    "trade_frames": schemas.TRADE_FRAMES,
    "realtime_prices": schemas.REALTIME_PRICES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a dataset written by a job, with the declared schema of ``name``."""
    use_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
