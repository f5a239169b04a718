"""Jobs over landed daily candle responses and the daily price load.

The daily load runs as the fetch and processing tasks do, over a whole range
of landed days at once: clear the range's days of tracked companies from the
raw table, append the validated candles, recompute every change over the
whole raw history and replace the matching processed rows (cross match).
Invalid responses and unusable raw rows are written to quarantine tables with
their reason; every table is written to a fresh folder under the shared root.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.times import day_start_epoch
from marketloom.operators import candles, catchup, maintenance, prices
from marketloom.operators.sinks import write_table, written
from marketloom.session import new_run_dir
from marketloom.sources import requests
from marketloom.sources.tables import read_path, read_table
from marketloom.sources.watchlist import keep_tracked, watchlist

log = logging.getLogger(__name__)

DEFAULT_SESSION = "2025-06-02"


def _landed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "candle_responses")


def _watch(spark: SparkSession, tables: str) -> DataFrame:
    return watchlist(read_table(spark, tables, "symbols"))


def tracked_companies(spark: SparkSession, tables: str) -> DataFrame:
    """The tracked companies."""
    return _watch(spark, tables)


def candle_requests(spark: SparkSession, tables: str, start="2025-05-01", end="2025-06-06") -> DataFrame:
    """One candle request per tracked company and calendar day."""
    return requests.candle_requests(_watch(spark, tables), start, end)


def candle_response_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct landed candle response with its outcome."""
    return candles.response_audit(_landed(spark, tables))


def candle_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Typed raw price rows of the latest usable response of each company-day."""
    return candles.candle_rows(_landed(spark, tables))


def candle_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Company-days whose valid responses disagree across fetches."""
    return candles.revisions(_landed(spark, tables))


def candle_history_as_known(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each landed candle with the time it was known, for experiments on past knowledge."""
    return candles.known_periods(_landed(spark, tables))


def missing_candle_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Candle requests over the landed range that have no landed row at all."""
    landed = _landed(spark, tables)
    lo = landed.select(F.min("ds")).scalar()
    hi = landed.select(F.max("ds")).scalar()
    grid = requests.day_grid(_watch(spark, tables), lo, hi)
    return grid.join(landed.select("company", "ds"), ["company", "ds"], "left_anti")


@dataclass
class LoadResult:
    """Locations of the tables written by one daily price load.

    ``changes_path`` holds the recomputed rows alone; None if nothing had landed.
    """

    raw_path: str
    processed_path: str
    changes_path: str | None = None


def _load_stages(landed: DataFrame, raw: DataFrame, processed: DataFrame, watch: DataFrame, days: DataFrame):
    """The DataFrames of every stage of a load; nothing runs until written."""
    latest = candles.classify(candles.latest_responses(landed))
    new_candles = candles.candle_values(latest)
    rejected = candles.quarantined(latest)
    stamps = days.select(day_start_epoch(F.col("ds")).alias("timestamp"))
    kept_raw = maintenance.clear_days(raw, stamps, watch)
    new_raw = kept_raw.unionByName(new_candles)
    return latest, new_candles, rejected, kept_raw, new_raw


def _range_days(landed: DataFrame) -> DataFrame:
    lo = landed.select(F.min("ds")).scalar()
    hi = landed.select(F.max("ds")).scalar()
    spark = landed.sparkSession
    seq = F.when(hi >= lo, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))
    return spark.range(1).select(F.explode(seq).alias("ds"))


def run_daily_load(
    spark: SparkSession,
    landed: DataFrame,
    raw: DataFrame,
    processed: DataFrame,
    watch: DataFrame,
    out_dir: str,
    days: DataFrame | None = None,
    on_error: str = "quarantine",
) -> LoadResult:
    """Load landed candle responses into the raw table and refresh changes.

    ``days`` lists the days (column ``ds``) whose tracked rows are replaced;
    by default every day from the least to the greatest landed ``ds``.
    Writes ``raw_daily_prices``, ``processed_daily_prices`` and the two
    quarantine tables under ``out_dir``.  Reruns give the same tables, and
    an empty landing changes nothing.  With ``on_error='raise'`` a rejected
    response fails the load before any table is written, as one bad company
    failed the whole day's batch in the original tasks.
    """
    if days is None and landed.isEmpty():
        stored = LoadResult(f"{out_dir}/raw_daily_prices", f"{out_dir}/processed_daily_prices")
        write_table(raw, stored.raw_path)
        write_table(processed, stored.processed_path)
        return stored
    days = _range_days(landed) if days is None else days
    _, _, rejected, _, new_raw = _load_stages(landed, raw, processed, watch, days)
    _check_rejections(rejected, on_error)
    write_table(rejected, f"{out_dir}/candle_quarantine")
    raw_path = f"{out_dir}/raw_daily_prices"
    write_table(new_raw, raw_path)
    stored_raw = read_path(spark, raw_path, "raw_daily_prices")
    write_table(
        prices.raw_row_status(stored_raw).where(F.col("reason").isNotNull()),
        f"{out_dir}/raw_quarantine",
    )
    changes_path = f"{out_dir}/price_changes"
    fresh = written(prices.price_changes(prices.kept_prices(stored_raw), on_missing="tiny"), changes_path)
    processed_path = f"{out_dir}/processed_daily_prices"
    write_table(maintenance.replace_rows(processed, fresh, match="cross"), processed_path)
    log.info("daily price load written to %s", out_dir)
    return LoadResult(raw_path, processed_path, changes_path)


def _check_rejections(rejected: DataFrame, on_error: str) -> None:
    if on_error == "quarantine":
        return
    if on_error != "raise":
        raise ValueError(f"unknown on_error mode: {on_error!r}")
    bad = rejected.select("company", "ds", "reason").limit(5).collect()
    if bad:
        raise ValueError(f"rejected landed responses, for example: {[tuple(r) for r in bad]}")


def raw_price_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Clear the landed range's days of tracked companies from raw and append the candles."""
    landed = _landed(spark, tables)
    raw = read_table(spark, tables, "raw_daily_prices")
    processed = read_table(spark, tables, "processed_daily_prices")
    watch = _watch(spark, tables)
    latest, _, rejected, _, new_raw = _load_stages(landed, raw, processed, watch, _range_days(landed))
    out = new_run_dir(spark, "raw_price_ingest")
    read_rows = write_table(latest.select("company", "ds", "outcome"), f"{out}/latest_outcomes", count=True)
    rejected_rows = write_table(rejected, f"{out}/candle_quarantine", count=True)
    written = write_table(new_raw, f"{out}/raw_daily_prices", count=True)
    log.info("raw ingest: %d responses read, %d quarantined, %d rows written", read_rows, rejected_rows, written)
    return read_path(spark, f"{out}/raw_daily_prices", "raw_daily_prices")


def daily_price_load(
    spark: SparkSession, tables: str, on_error: str = "quarantine", start: str | None = None, end: str | None = None
) -> DataFrame:
    """Load the landed candle range, then recompute changes and replace processed rows.

    ``start`` and ``end`` limit the load to the responses for those days.
    """
    result = run_daily_load(
        spark,
        requests.landed_between(_landed(spark, tables), start, end),
        read_table(spark, tables, "raw_daily_prices"),
        read_table(spark, tables, "processed_daily_prices"),
        _watch(spark, tables),
        new_run_dir(spark, "daily_price_load"),
        on_error=on_error,
    )
    return read_path(spark, result.processed_path, "processed_daily_prices")


def daily_load_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts of every stage of the daily price load, as one small table.

    The latest responses and the state of every raw row are stored once.  Each table then
    adds what it knows to the stages it has part in, in one aggregation.
    """
    out = new_run_dir(spark, "daily_load_counts")
    landed = _landed(spark, tables)
    raw = read_table(spark, tables, "raw_daily_prices")
    latest = written(candles.classify(candles.latest_responses(landed)), f"{out}/latest")
    stamps = _range_days(landed).select(day_start_epoch(F.col("ds")).alias("timestamp"))
    new_raw = maintenance.clear_days(raw, stamps, _watch(spark, tables)).unionByName(candles.candle_values(latest))
    status = written(prices.raw_row_status(new_raw).select("company", "timestamp", "copies", "reason"), f"{out}/raw_status")
    usable = status.where(F.col("reason").isNull())
    kept = maintenance.delete_where_both(read_table(spark, tables, "processed_daily_prices"), usable, usable)

    def stages(df: DataFrame, **counts: Column) -> DataFrame:
        totals = [F.struct(F.lit(name).alias("stage"), F.coalesce(n, F.lit(0)).alias("records")) for name, n in counts.items()]
        return df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))

    rows, ok = F.count(F.lit(1)), F.count_if(F.col("outcome") == "ok")
    no_data, computed = F.count_if(F.col("outcome") == "no_data"), F.count_if(F.col("reason").isNull())
    copies, bad = F.sum("copies"), F.sum(F.when(F.col("reason").isNotNull(), F.col("copies")))
    parts = [
        stages(landed, landed=rows),
        stages(latest, latest=rows, candles=ok, no_data=no_data, rejected=rows - ok - no_data, raw_cleared=ok),
        stages(raw, raw_cleared=rows),
        stages(
            status, raw_written=copies, raw_cleared=-copies, raw_quarantined=bad, recomputed=computed, processed_written=computed
        ),
        stages(kept, processed_kept=rows, processed_written=rows),
    ]
    added = parts[0]
    for part in parts[1:]:
        added = added.unionByName(part)
    return added.groupBy("stage").agg(F.sum("records").alias("records"))


def daily_catchup_replay(spark: SparkSession, tables: str) -> DataFrame:
    """The processed table after running the daily load once per landed day, in order.

    The final raw and processed tables are derived in one pass (see
    ``operators.catchup``), equal to running the days one by one, and
    written under the shared root with the day quarantine.
    """
    landed = _landed(spark, tables)
    span = landed.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    processed = read_table(spark, tables, "processed_daily_prices")
    if span is None or span["lo"] is None:
        return processed
    latest = candles.classify(candles.latest_responses(landed))
    lo = (span["lo"] - dt.date(1970, 1, 1)).days
    hi = (span["hi"] - dt.date(1970, 1, 1)).days
    final_raw, final_processed = catchup.replay_final_state(
        read_table(spark, tables, "raw_daily_prices"),
        processed,
        candles.candle_values(latest),
        _watch(spark, tables),
        lo,
        hi,
    )
    out = new_run_dir(spark, "daily_catchup_replay")
    write_table(candles.quarantined(latest), f"{out}/candle_quarantine")
    write_table(final_raw, f"{out}/raw_daily_prices")
    write_table(final_processed, f"{out}/processed_daily_prices")
    return read_path(spark, f"{out}/processed_daily_prices", "processed_daily_prices")


def replay_days_in_order(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily load once per landed day, in order, each on the previous state.

    Each run's tables are written before the next run reads them, so a run
    that fails can be repeated from the last written state and a rerun of a
    day leaves the same tables.  This costs one full rewrite of both tables
    per day; ``daily_catchup_replay`` reaches the same final state in one pass.
    """
    landed = _landed(spark, tables)
    watch = _watch(spark, tables)
    span = landed.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    raw = read_table(spark, tables, "raw_daily_prices")
    processed = read_table(spark, tables, "processed_daily_prices")
    if span is None or span["lo"] is None:
        return processed
    root = new_run_dir(spark, "daily_catchup_replay")
    day = span["lo"]
    while day <= span["hi"]:
        todays = landed.where(F.col("ds") == F.lit(day))
        days = spark.range(1).select(F.lit(day).alias("ds"))
        result = run_daily_load(spark, todays, raw, processed, watch, f"{root}/{day.isoformat()}", days)
        raw = read_path(spark, result.raw_path, "raw_daily_prices")
        processed = read_path(spark, result.processed_path, "processed_daily_prices")
        day = day + dt.timedelta(days=1)
    return processed


def trade_candle_reconciliation(spark: SparkSession, tables: str, session=DEFAULT_SESSION) -> DataFrame:
    """Feed trades of one session against that session's daily candle, per company."""
    from marketloom.operators.trades import trade_ticks

    day = dt.date.fromisoformat(session) if isinstance(session, str) else session
    lo = day_start_epoch(F.lit(day)) * F.lit(1000)
    ticks = trade_ticks(read_table(spark, tables, "trade_frames"))
    ticks = keep_tracked(ticks, _watch(spark, tables)).where(
        (F.col("t_ms") >= lo) & (F.col("t_ms") < lo + F.lit(86_400_000))
    )
    stats = ticks.groupBy("company").agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("price").alias("trade_low"),
        F.max("price").alias("trade_high"),
        F.sum("volume").alias("trade_volume"),
    )
    rows = candle_rows(spark, tables).where(F.col("timestamp") == day_start_epoch(F.lit(day)))
    candle = rows.select(
        "company",
        F.col("l").alias("candle_low"),
        F.col("h").alias("candle_high"),
        F.col("v").alias("candle_volume"),
    )
    outside = (
        ticks.join(candle, "company")
        .where((F.col("price") < F.col("candle_low")) | (F.col("price") > F.col("candle_high")))
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("outside"))
    )
    both = stats.join(candle, "company", "full_outer").join(outside, "company", "left")
    return both.select(
        "company",
        F.coalesce(F.col("trades"), F.lit(0)).cast("long").alias("trades"),
        "trade_low",
        "trade_high",
        F.coalesce(F.col("trade_volume"), F.lit(0.0)).alias("trade_volume"),
        "candle_low",
        "candle_high",
        "candle_volume",
        F.coalesce(F.col("outside"), F.lit(0)).cast("long").alias("outside"),
    )
