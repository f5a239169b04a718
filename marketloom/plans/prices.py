"""Jobs over the stored daily price tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.times import day_start_epoch, epoch_to_date, weekdays_between
from marketloom.operators import correlation, maintenance, prices
from marketloom.operators.sinks import write_table, written
from marketloom.schemas import PRICE_COLUMNS
from marketloom.session import new_run_dir
from marketloom.sources.tables import read_path, read_table
from marketloom.sources.watchlist import watchlist

DEFAULT_DAY = "2025-05-30"
DEFAULT_AS_OF = "2025-06-06"
DEFAULT_BATCH_START = "2025-04-01"


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_daily_prices")


def _kept(spark: SparkSession, tables: str) -> DataFrame:
    return prices.kept_prices(_raw(spark, tables))


def _returns(spark: SparkSession, tables: str) -> DataFrame:
    return prices.with_returns(_kept(spark, tables))


def _day(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def daily_price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Session-over-session changes over the whole stored raw history."""
    return prices.price_changes(_kept(spark, tables), on_missing="tiny")


def daily_price_changes_null_mode(spark: SparkSession, tables: str) -> DataFrame:
    """As ``daily_price_changes``, with NULL where no usable previous value exists."""
    return prices.price_changes(_kept(spark, tables), on_missing="null")


def session_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Close-to-close simple and log returns of every kept session per company.

    ``ret = c / prev_c - 1`` (NULL for a company's first session or a zero
    previous close) and ``log_ret = ln(c / prev_c)`` where both closes are
    positive; the return table that the risk and correlation jobs build on.
    """
    return _returns(spark, tables).select("company", "date", "c", "prev_c", "ret", "log_ret")


def daily_top_movers(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Ten largest absolute close-to-close moves of each session date."""
    return prices.top_movers(_returns(spark, tables), k)


def rolling_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty-return rolling volatility of daily log returns per company."""
    return prices.rolling_volatility(_returns(spark, tables), 20)


def volume_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions trading over three times their previous twenty-session mean volume."""
    return prices.volume_spikes(_kept(spark, tables), 20, 3.0)


def weekly_candles(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly OHLCV candles per company."""
    return prices.weekly_candles(_kept(spark, tables))


def candle_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive stored sessions with weekdays missing between them."""
    sessions = _raw(spark, tables).select("company", "timestamp").distinct()
    w = Window.partitionBy("company").orderBy("timestamp")
    df = sessions.withColumn("prev_ts", F.lag("timestamp").over(w)).where(F.col("prev_ts").isNotNull())
    df = df.select(
        "company",
        epoch_to_date(F.col("prev_ts")).alias("prev_date"),
        epoch_to_date(F.col("timestamp")).alias("date"),
    )
    df = df.withColumn("missing_weekdays", weekdays_between(F.col("prev_date"), F.col("date")))
    return df.where(F.col("missing_weekdays") >= 1)


def price_freshness(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How current each tracked company's stored raw history is."""
    watch = watchlist(read_table(spark, tables, "symbols"))
    stats = _raw(spark, tables).groupBy("company").agg(
        F.count_distinct("timestamp").alias("sessions"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
    )
    df = watch.join(stats, "company", "left")
    last = epoch_to_date(F.col("hi"))
    return df.select(
        "company",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        epoch_to_date(F.col("lo")).alias("first_date"),
        last.alias("last_date"),
        F.datediff(F.lit(_day(as_of)), last).alias("days_behind"),
    )


def candle_range_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct stored candles whose prices contradict each other."""
    raw = _raw(spark, tables)
    distinct = raw.groupBy("company", "timestamp", *PRICE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    complete = F.lit(True)
    for x in PRICE_COLUMNS:
        complete = complete & F.col(x).isNotNull()
    c, o, low, h, v = (F.col(x) for x in ["c", "o", "l", "h", "v"])
    negative = (c < 0) | (o < 0) | (low < 0) | (h < 0) | (v < 0)
    rules = F.array_compact(
        F.array(
            F.when(low > h, F.lit("low_above_high")),
            F.when((o < low) | (o > h), F.lit("open_outside")),
            F.when((c < low) | (c > h), F.lit("close_outside")),
            F.when(negative, F.lit("negative")),
        )
    )
    out = distinct.where(complete).withColumn("rules", rules)
    return out.where(F.size("rules") > 0)


def raw_price_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Stored raw rows the change computation cannot use, with the reason."""
    status = prices.raw_row_status(_raw(spark, tables))
    return status.where(F.col("reason").isNotNull()).select(
        "company", "timestamp", *PRICE_COLUMNS, "copies", "reason"
    )


def return_correlation(spark: SparkSession, tables: str, min_sessions: int = 60) -> DataFrame:
    """Pearson correlation of daily returns for every pair of tracked companies."""
    watch = watchlist(read_table(spark, tables, "symbols"))
    rets = _returns(spark, tables).where(F.col("ret").isNotNull())
    rets = rets.join(watch, "company", "left_semi").select("company", "timestamp", "ret")
    return correlation.pairwise_correlation(rets, min_sessions)


def clear_day(spark: SparkSession, tables: str, day=DEFAULT_DAY) -> DataFrame:
    """Raw prices without one day's rows of tracked companies."""
    watch = watchlist(read_table(spark, tables, "symbols"))
    epoch = day_start_epoch(F.lit(_day(day)))
    return maintenance.clear_day(_raw(spark, tables), epoch, watch)


def purge_day(spark: SparkSession, tables: str, day=DEFAULT_DAY) -> DataFrame:
    """Raw prices without one day's rows of any company."""
    epoch = day_start_epoch(F.lit(_day(day)))
    return maintenance.purge_day(_raw(spark, tables), epoch)


def _batch(spark: SparkSession, tables: str, start=DEFAULT_BATCH_START) -> DataFrame:
    changes = daily_price_changes(spark, tables)
    return changes.where(F.col("timestamp") >= day_start_epoch(F.lit(_day(start))))


def replace_prices_cross(spark: SparkSession, tables: str) -> DataFrame:
    """Processed rows replaced by recent changes, deleting on company and timestamp separately."""
    old = read_table(spark, tables, "processed_daily_prices")
    return maintenance.replace_rows(old, _batch(spark, tables), match="cross")


def replace_prices_pair(spark: SparkSession, tables: str) -> DataFrame:
    """Processed rows replaced by recent changes, deleting exact (company, timestamp) pairs."""
    old = read_table(spark, tables, "processed_daily_prices")
    return maintenance.replace_rows(old, _batch(spark, tables), match="pair")


def processed_drift(spark: SparkSession, tables: str, tolerance: float = 1e-9) -> DataFrame:
    """Stored change rows that are stale, missing or differ from a fresh recomputation."""
    fresh = daily_price_changes(spark, tables)
    stored = read_table(spark, tables, "processed_daily_prices").distinct()
    compare = [*PRICE_COLUMNS, *[f"{x}_diff" for x in PRICE_COLUMNS]]
    s_cols = [F.col(x).alias(f"s_{x}") for x in compare]
    f_cols = [F.col(x).alias(f"f_{x}") for x in compare]
    s = stored.select("company", "timestamp", *s_cols).withColumn("_s", F.lit(True))
    f = fresh.select("company", "timestamp", *f_cols).withColumn("_f", F.lit(True))
    joined = s.join(f, ["company", "timestamp"], "full_outer")

    inf = F.lit(float("inf"))

    def same(a, b):
        finite = (F.abs(a) < inf) & (F.abs(b) < inf)
        close = finite & (F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b)))
        return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))

    row_same = F.lit(True)
    for x in compare:
        row_same = row_same & same(F.col(f"s_{x}"), F.col(f"f_{x}"))
    per_key = joined.groupBy("company", "timestamp").agg(
        F.max("_s").alias("has_s"),
        F.max("_f").alias("has_f"),
        F.min(F.coalesce(row_same, F.lit(False)).cast("int")).alias("all_same"),
        F.first("s_c_diff", ignorenulls=True).alias("stored_c_diff"),
        F.first("f_c_diff", ignorenulls=True).alias("fresh_c_diff"),
    )
    bounds = stored.groupBy("company").agg(
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    per_key = per_key.join(bounds, "company", "left")
    status = (
        F.when(F.col("has_s") & F.col("has_f").isNull(), F.lit("stale_only"))
        .when(
            F.col("has_f") & F.col("has_s").isNull() & F.col("timestamp").between(F.col("lo"), F.col("hi")),
            F.lit("missing"),
        )
        .when(F.col("has_s") & F.col("has_f") & (F.col("all_same") == 0), F.lit("differs"))
    )
    out = per_key.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select("company", "timestamp", "status", "stored_c_diff", "fresh_c_diff")


def price_change_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute changes over all raw history and replace matching processed rows.

    The new processed table is written to a fresh folder under the shared
    root and returned as read back.  Quarantined raw rows are written beside
    it.  An empty raw table leaves the processed rows unchanged.
    """
    run = new_run_dir(spark, "price_change_refresh")
    raw = _raw(spark, tables)
    write_table(
        prices.raw_row_status(raw).where(F.col("reason").isNotNull()), f"{run}/raw_quarantine"
    )
    fresh = written(prices.price_changes(prices.kept_prices(raw), on_missing="tiny"), f"{run}/price_changes")
    old = read_table(spark, tables, "processed_daily_prices")
    write_table(maintenance.replace_rows(old, fresh, match="cross"), f"{run}/processed_daily_prices")
    return read_path(spark, f"{run}/processed_daily_prices", "processed_daily_prices")
