"""The watchlist: companies the fetch jobs request and the feed subscribes to.

Membership is exact and case-sensitive.  The watchlist comes from the symbol
master, which grows only with the universe of listed tickers, so joins
against it are planned by Spark's size-based strategy (a broadcast while the
table stays under ``spark.sql.autoBroadcastJoinThreshold``, a shuffled join
beyond it) rather than by a forced broadcast hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def watchlist(symbols: DataFrame) -> DataFrame:
    """Tracked companies: one row per symbols row with ``tracked`` true."""
    return symbols.where(F.col("tracked") == F.lit(True)).select("company")


def keep_tracked(df: DataFrame, watch: DataFrame, column: str = "company") -> DataFrame:
    """Rows of ``df`` whose ``column`` is a watchlist company (exact match)."""
    return df.join(watch.withColumnRenamed("company", column), column, "left_semi")


def drop_tracked(df: DataFrame, watch: DataFrame, column: str = "company") -> DataFrame:
    """Rows of ``df`` whose ``column`` is not a watchlist company."""
    return df.join(watch.withColumnRenamed("company", column), column, "left_anti")
