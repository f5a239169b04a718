"""Both scheduled loads for one date, over tables that last between runs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from marketloom.functions.times import SECONDS_PER_DAY
from marketloom.operators import candles, maintenance, prices, sentiment
from marketloom.operators.day_tables import DayStore, day_of
from marketloom.operators.sinks import write_table, written
from marketloom.schemas import PRICE_COLUMNS, PROCESSED_DAILY_PRICES, RAW_DAILY_PRICES, SOCIAL_SENTIMENTS
from marketloom.session import new_run_dir
from marketloom.sources.tables import read_table, table_path
from marketloom.sources.watchlist import watchlist

RAW, PROCESSED, SOCIAL = "raw_daily_prices", "processed_daily_prices", "social_sentiments"
# Rows that earlier jobs left and no run has computed anew are told apart.
STORED_CHANGES = StructType([*PROCESSED_DAILY_PRICES.fields, StructField("recomputed", BooleanType())])
SCHEMAS = {RAW: (RAW_DAILY_PRICES, "timestamp"), PROCESSED: (STORED_CHANGES, "timestamp"), SOCIAL: (SOCIAL_SENTIMENTS, "seconds_timestamp")}
# How many stored days around a changed one are searched for a company's neighbouring session before all are.
NEAR_DAYS = 5


def daily_run(spark: SparkSession, tables: str, day: str = "2025-05-15", store: str | None = None) -> DataFrame:
    """Load one day's prices and sentiment and return its sheet per tracked company.

    ``store`` is the folder of the tables that last between runs (read them with
    :func:`stored_table`).  Its first run starts from those in ``tables`` and computes all
    price changes; each later one writes only the days that it changes.  All changes of a
    run take effect together at its end, so one that fails leaves the tables as they
    were.  Running a day again gives the same tables and the same sheet.  Without a
    ``store`` the run gets a fresh one.

    The sheet has the outcomes of the day's latest responses, the recomputed
    close, volume and changes, and the sentiment rows and mentions written.
    """
    store = store or new_run_dir(spark, "daily_run")
    date = dt.date.fromisoformat(day)
    watch = watchlist(read_table(spark, tables, "symbols"))
    landed_prices = read_table(spark, tables, "candle_responses").where(F.col("ds") == F.lit(date))
    landed_posts = read_table(spark, tables, "sentiment_responses").where(F.col("ds") == F.lit(date))
    out = f"{store}/runs/{day}-{uuid.uuid4().hex[:12]}"

    days = DayStore(spark, store)
    for name in (RAW, SOCIAL):
        if not days.has(name):
            days.start_from(name, table_path(tables, name))
    changes = load_prices(spark, days, landed_prices, watch, date, out, read_table(spark, tables, PROCESSED))
    posts = sentiment.latest_classified(landed_posts)
    points = load_sentiment(days, posts, out)

    candle = candles.classify(candles.latest_responses(landed_prices)).select("company", F.col("outcome").alias("candle"))
    outcome = F.when(F.col("outcome") == "ok", "ok").otherwise("rejected")
    totals = points.groupBy("company").agg(F.count("*").alias("points"), F.sum("mention").alias("mention"))
    sheet = (
        watch.join(candle, "company", "left")
        .join(posts.select("company", outcome.alias("sentiment")), "company", "left")
        .join(changes.select("company", "c", "v", "c_diff", "v_diff"), "company", "left")
        .join(totals, "company", "left")
        .fillna("missing", ["candle", "sentiment"])
        .fillna(0, ["points", "mention"])
    )
    sheet = written(sheet, f"{out}/day_sheet")
    days.commit()
    return sheet


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One of the tables that the runs of a ``store`` maintain, as the last finished run left it."""
    return _read(DayStore(spark, store), name).drop("recomputed")


def _read(days: DayStore, name: str, wanted=None) -> DataFrame:
    return days.read(name, *SCHEMAS[name], wanted)


def load_sentiment(days: DayStore, posts: DataFrame, out: str) -> DataFrame:
    """Replace the stored sentiment of the companies and minutes that ``posts`` give; returns the new rows."""
    rejected = posts.where(F.col("outcome") != "ok")
    rejected = rejected.select("company", "ds", "fetched_at", "payload", F.col("outcome").alias("reason"))
    write_table(rejected, f"{out}/sentiment_quarantine")
    new = written(sentiment.blend_accepted(posts).select(*sentiment.STORED_COLUMNS), f"{out}/sentiment_rows")
    touched = [r["day"] for r in new.select(day_of("seconds_timestamp").alias("day")).distinct().collect()]
    if touched:
        merged = maintenance.upsert_rows(_read(days, SOCIAL, touched), new, ["company", "seconds_timestamp"])
        days.replace_days(SOCIAL, merged, "seconds_timestamp", touched)
    return new


def load_prices(
    spark: SparkSession, days: DayStore, landed: DataFrame, watch: DataFrame, date: dt.date, out: str, earlier: DataFrame
) -> DataFrame:
    """Replace a day's raw candles of tracked companies and bring the change table up to date.

    ``earlier`` is the change table before the first run.  Returns the day's computed rows.
    """
    day = (date - dt.date(1970, 1, 1)).days
    midnight = F.lit(day * SECONDS_PER_DAY).cast("long")
    latest = candles.classify(candles.latest_responses(landed))
    write_table(candles.quarantined(latest), f"{out}/candle_quarantine")
    raw = maintenance.clear_day(_read(days, RAW, [day]), midnight, watch).unionByName(candles.candle_values(latest))
    days.replace_days(RAW, raw, "timestamp", [day])
    raw = _read(days, RAW, [day])
    unusable = prices.raw_row_status(raw).where(F.col("reason").isNotNull())
    write_table(unusable, f"{out}/raw_quarantine")

    if not days.has(PROCESSED):
        fresh = written(prices.price_changes(prices.kept_prices(_read(days, RAW))), f"{out}/price_changes")
        kept = maintenance.delete_where_both(earlier, fresh, fresh).withColumn("recomputed", F.lit(False))
        days.replace_days(PROCESSED, kept.unionByName(fresh.withColumn("recomputed", F.lit(True))), "timestamp")
        return fresh.where(F.col("timestamp") == midnight)
    fresh = written(changed_sessions(days, prices.kept_prices(raw), day), f"{out}/price_changes")
    replace_sessions(days, fresh, day)
    return fresh.where(F.col("timestamp") == midnight)


def changed_sessions(days: DayStore, kept: DataFrame, day: int) -> DataFrame:
    """The computed rows of a day's usable prices ``kept``, and of each company's next session where it changes."""
    companies = _read(days, PROCESSED, [day]).select("company").union(kept.select("company")).distinct()
    before, after = (_next_session(days, companies, day, earlier).select(*prices.RAW_COLUMNS) for earlier in (True, False))
    rows = prices.price_changes(before.unionByName(kept).unionByName(after))
    rows = rows.where(F.col("timestamp") >= day * SECONDS_PER_DAY)
    of_day = day_of("timestamp") == day
    later = [r["day"] for r in rows.where(~of_day).select(day_of("timestamp").alias("day")).distinct().collect()]
    if not later:
        return rows
    stored = _read(days, PROCESSED, later).where("recomputed").drop("recomputed")
    # Rows that come out as they are stored are no change; -Infinity equals itself here.
    return rows.where(of_day).unionByName(rows.where(~of_day).exceptAll(stored))


def _next_session(days: DayStore, companies: DataFrame, day: int, earlier: bool) -> DataFrame:
    """Each company's nearest usable session before or after a day, from the nearest stored days first."""
    beyond = [d for d in days.days(PROCESSED) if (d < day if earlier else d > day)]
    near = beyond[-NEAR_DAYS:] if earlier else beyond[:NEAR_DAYS]
    values = F.struct(*PRICE_COLUMNS)

    def nearest(wanted: list[int], asked: DataFrame) -> DataFrame:
        rows = _read(days, PROCESSED, wanted).where("recomputed").join(asked, "company", "left_semi")
        time, pick = (F.max("timestamp"), F.max_by) if earlier else (F.min("timestamp"), F.min_by)
        found = rows.groupBy("company").agg(time.alias("timestamp"), pick(values, "timestamp").alias("p"))
        return found.select("company", "timestamp", "p.*")

    found = nearest(near, companies)
    if len(near) == len(beyond):
        return found
    others = companies.join(found, "company", "left_anti")
    return found.unionByName(nearest(beyond[:-NEAR_DAYS] if earlier else beyond[NEAR_DAYS:], others))


def replace_sessions(days: DayStore, fresh: DataFrame, day: int) -> None:
    """Put computed rows in the place of those of the same session, and clear what they supersede.

    A row that earlier jobs left goes once its company and its timestamp each occur among
    all computed rows, not necessarily together.
    """
    touched = {r["day"] for r in fresh.select(day_of("timestamp").alias("day")).distinct().collect()} | {day}
    left = _read(days, PROCESSED).where("not recomputed").select("company", "timestamp")
    if left.isEmpty():
        doomed = left
    else:
        computed = _read(days, PROCESSED).where("recomputed").where(day_of("timestamp") != day)
        computed = computed.select("company", "timestamp").unionByName(fresh.select("company", "timestamp"))
        doomed = left.join(computed.select("company").distinct(), "company", "left_semi")
        doomed = doomed.join(computed.select("timestamp").distinct(), "timestamp", "left_semi").distinct()
        touched |= {r["day"] for r in doomed.select(day_of("timestamp").alias("day")).distinct().collect()}
    doomed = doomed.select(F.col("company").alias("__c"), F.col("timestamp").alias("__t"))
    stored = _read(days, PROCESSED, touched)
    new = fresh.select(F.col("company").alias("__c"), F.col("timestamp").alias("__t"))
    same = F.col("company").eqNullSafe(F.col("__c")) & F.col("timestamp").eqNullSafe(F.col("__t"))
    kept = stored.where("recomputed").where(day_of("timestamp") != day).join(new, same, "left_anti")
    leftover = stored.where("not recomputed").join(doomed, same, "left_anti")
    rows = kept.unionByName(leftover).unionByName(fresh.withColumn("recomputed", F.lit(True)))
    days.replace_days(PROCESSED, rows, "timestamp", touched)
