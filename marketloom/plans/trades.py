"""Jobs over the landed live trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.times import epoch_to_date, floor_div, millis_to_seconds
from marketloom.operators import flushes, trades
from marketloom.operators.sinks import replace_partitions, write_table
from marketloom.session import new_run_dir
from marketloom.sources.tables import read_path, read_table
from marketloom.sources.watchlist import drop_tracked, keep_tracked, watchlist

BAR_COLUMNS = ["company", "seconds_timestamp", "price", "volume", "push_count"]


def _frames(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trade_frames")


def _watch(spark: SparkSession, tables: str) -> DataFrame:
    return watchlist(read_table(spark, tables, "symbols"))


def _ticks(spark: SparkSession, tables: str) -> DataFrame:
    return trades.trade_ticks(_frames(spark, tables))


def _tracked_ticks(spark: SparkSession, tables: str) -> DataFrame:
    return keep_tracked(_ticks(spark, tables), _watch(spark, tables))


def trade_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """One flat row per trade of the landed feed."""
    return _ticks(spark, tables).select(*trades.TICK_COLUMNS)


def frame_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct frame with its kind and trade counts."""
    return trades.frame_audit(_frames(spark, tables))


def feed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Write every unusable frame and single trade to a table, with the reason, and return it."""
    rejected = trades.feed_quarantine(_frames(spark, tables))
    path = f"{new_run_dir(spark, 'feed_quarantine')}/feed_quarantine"
    write_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def second_bars(spark: SparkSession, tables: str) -> DataFrame:
    """One bar per tracked company and second over the whole feed."""
    return trades.second_bars(_tracked_ticks(spark, tables)).select(
        "company", "seconds_timestamp", "price", "volume", "trades"
    )


def minute_bars(spark: SparkSession, tables: str) -> DataFrame:
    """One-minute OHLCV bars per tracked company in exchange-time order."""
    return trades.minute_bars(_tracked_ticks(spark, tables))


def intraday_vwap(spark: SparkSession, tables: str) -> DataFrame:
    """Volume-weighted average price per tracked company."""
    return trades.vwap(_tracked_ticks(spark, tables))


def arrival_order_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds whose last-arriving price differs from the latest-time price."""
    return trades.arrival_conflicts(_tracked_ticks(spark, tables))


def repeated_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Trades delivered more than once."""
    return trades.repeated_trades(_ticks(spark, tables))


def feed_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Arrival delay statistics per ticker."""
    return trades.feed_latency(_ticks(spark, tables))


def untracked_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Trades of tickers that are not on the watchlist."""
    symbols = read_table(spark, tables, "symbols")
    ticks = drop_tracked(_ticks(spark, tables), watchlist(symbols))
    agg = ticks.groupBy("company").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").alias("volume"),
        F.min("t_ms").alias("first_ms"),
        F.max("t_ms").alias("last_ms"),
    )
    known = symbols.select("company").distinct().withColumn("known", F.lit(True))
    out = agg.join(known, "company", "left")
    return out.select(
        "company",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "trades",
        "volume",
        "first_ms",
        "last_ms",
    )


def daily_feed_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per tracked company and UTC day of exchange time: trades, volume, VWAP,
    time range and the exact number of active seconds."""
    ticks = _tracked_ticks(spark, tables).withColumn(
        "day", epoch_to_date(millis_to_seconds(F.col("t_ms")))
    )
    return ticks.groupBy("company", "day").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").alias("volume"),
        F.try_divide(F.sum(F.col("price") * F.col("volume")), F.sum("volume")).alias("vwap"),
        F.min("t_ms").alias("first_ms"),
        F.max("t_ms").alias("last_ms"),
        F.count_distinct("seconds_timestamp").alias("active_seconds"),
    )


def trade_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size per tracked company."""
    return trades.size_quantiles(_tracked_ticks(spark, tables))


def active_seconds_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct active seconds per tracked company."""
    return trades.active_seconds(_tracked_ticks(spark, tables))


def heavy_hitter_tickers(spark: SparkSession, tables: str) -> DataFrame:
    """Tickers carrying at least 1% of all feed trades."""
    return trades.heavy_hitters(_ticks(spark, tables), threshold=0.01)


def replay_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Bars each flush of the replayed collector would write, with their ``trades`` (not stored)."""
    ticks = flushes.assign_flushes(_tracked_ticks(spark, tables), _boundaries(spark, tables))
    return trades.second_bars(ticks, extra_keys=("push_count",))


def _boundaries(spark: SparkSession, tables: str) -> DataFrame:
    return flushes.flush_boundaries(_frames(spark, tables).select("frame_seq", "received_at"))


def realtime_bars_replay(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Replay the landed feed in batch with the collector's 30-second flush rule.

    Bars go to ``realtime_prices`` and unusable frames and trades to ``feed_quarantine``,
    both below ``out_dir`` or a fresh folder.  Bars lie by flush number, a thousand flushes
    a folder, and a rerun into the same place replaces them.
    """
    out = out_dir or new_run_dir(spark, "realtime_bars_replay")
    replace_partitions(trades.feed_quarantine(_frames(spark, tables)), f"{out}/feed_quarantine", ["reason"])
    bars = replay_bars(spark, tables).withColumn("flushes", floor_div(F.col("push_count"), 1000))
    replace_partitions(bars.select(*BAR_COLUMNS, "flushes"), f"{out}/realtime_prices", ["flushes"])
    return read_path(spark, f"{out}/realtime_prices", "realtime_prices").select(*BAR_COLUMNS)


def late_trade_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds that late trades split across several flushes."""
    bars = replay_bars(spark, tables)
    agg = bars.groupBy("company", "seconds_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("volume").alias("volume"),
        F.min("push_count").alias("first_push"),
        F.max("push_count").alias("last_push"),
        F.max_by("price", "push_count").alias("price"),
    )
    return agg.where(F.col("rows") >= 2)


def flush_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per flush of the replayed feed: arrival window, frames, trades and bars."""
    boundaries = _boundaries(spark, tables)
    arrivals = _frames(spark, tables).select("frame_seq", "received_at").distinct()
    per_flush = flushes.assign_flushes(arrivals, boundaries).groupBy("push_count").agg(
        F.count(F.lit(1)).alias("frames"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    ticks = flushes.assign_flushes(_tracked_ticks(spark, tables), boundaries)
    bars = trades.second_bars(ticks, extra_keys=("push_count",)).groupBy("push_count").agg(
        F.sum("trades").alias("trades"), F.count(F.lit(1)).alias("bars")
    )
    return per_flush.join(bars, "push_count", "left").fillna(0, ["trades", "bars"])
