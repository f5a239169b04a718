"""Jobs over landed social-sentiment responses and the stored sentiment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.times import epoch_to_date, text_time, window_from_text, window_to_text
from marketloom.operators import maintenance, prices, sentiment
from marketloom.operators.sinks import write_table
from marketloom.session import new_run_dir
from marketloom.sources import requests
from marketloom.sources.tables import read_path, read_table
from marketloom.sources.watchlist import watchlist

STORED_KEY = ["company", "seconds_timestamp"]


def _landed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sentiment_responses")


def _stored(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "social_sentiments")


def sentiment_requests(spark: SparkSession, tables: str, start="2025-04-07", end="2025-06-06") -> DataFrame:
    """One sentiment request per tracked company and run date."""
    return requests.sentiment_requests(watchlist(read_table(spark, tables, "symbols")), start, end)


def missing_sentiment_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Sentiment requests over the landed range that have no landed row at all."""
    landed = _landed(spark, tables)
    lo = landed.select(F.min("ds")).scalar()
    hi = landed.select(F.max("ds")).scalar()
    grid = requests.day_grid(watchlist(read_table(spark, tables, "symbols")), lo, hi)
    return grid.join(landed.select("company", "ds"), ["company", "ds"], "left_anti")


def sentiment_response_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct landed sentiment response with its outcome."""
    return sentiment.response_audit(_landed(spark, tables))


def sentiment_points(spark: SparkSession, tables: str) -> DataFrame:
    """Flat first points of both sources of the readable latest responses."""
    return sentiment.usable_points(_landed(spark, tables)).select(
        "company", "ds", "source", "pos", "atTime", *sentiment.MENTIONS, *sentiment.SCORES
    )


def sentiment_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Which sources hold each exact time text of the readable latest responses."""
    return sentiment.alignment(_landed(spark, tables))


def sentiment_blend(spark: SparkSession, tables: str) -> DataFrame:
    """Mention-weighted blend of Twitter and Reddit points, as the job stores them."""
    return sentiment.blended(_landed(spark, tables))


def blend_rows(landed: DataFrame) -> DataFrame:
    """Stored-table rows of the blend."""
    return sentiment.blended(landed).select(*sentiment.STORED_COLUMNS)


def sentiment_load(
    spark: SparkSession, tables: str, on_error: str = "quarantine", start: str | None = None, end: str | None = None
) -> DataFrame:
    """Validate, blend and upsert landed sentiment into the stored table.

    Rejected responses go to a quarantine table with their reason (or, with
    ``on_error='raise'``, fail the load before anything is written); the new
    stored table replaces every stored row whose (company, minute) the new
    rows cover, so a rerun adds no duplicates and an empty landing changes
    nothing.  ``start`` and ``end`` limit the load to the responses for those days.
    """
    out = new_run_dir(spark, "sentiment_load")
    landed = requests.landed_between(_landed(spark, tables), start, end)
    run_sentiment_load(landed, _stored(spark, tables), out, on_error)
    return read_path(spark, f"{out}/social_sentiments", "social_sentiments")


def run_sentiment_load(landed: DataFrame, stored: DataFrame, out: str, on_error: str = "quarantine") -> None:
    """Write ``stored`` with the landed sentiment, and the rejected responses, under ``out``."""
    if on_error not in ("quarantine", "raise"):
        raise ValueError(f"unknown on_error mode: {on_error!r}")
    # One row per (company, ds): classified once, used by both writes.
    latest = sentiment.latest_classified(landed).persist()
    try:
        if on_error == "raise":
            bad = latest.where(F.col("outcome") != F.lit("ok")).select("company", "ds", "outcome").limit(5).collect()
            if bad:
                raise ValueError(f"rejected landed responses, for example: {[tuple(r) for r in bad]}")
        write_table(
            latest.where(F.col("outcome") != F.lit("ok")).select(
                "company", "ds", "fetched_at", "payload", F.col("outcome").alias("reason")
            ),
            f"{out}/sentiment_quarantine",
        )
        new = sentiment.blend_accepted(latest).select(*sentiment.STORED_COLUMNS)
        write_table(maintenance.upsert_rows(stored, new, STORED_KEY), f"{out}/social_sentiments")
    finally:
        latest.unpersist()


def sentiment_catchup_replay(spark: SparkSession, tables: str) -> DataFrame:
    """The stored table after running the sentiment job once per run date, in order.

    A run deletes the stored rows of every key it writes and appends its own
    rows, so after all runs each key holds exactly the rows of the last run
    that wrote it, and keys no run wrote keep their stored rows.  That final
    state is computed directly: the latest run date per key is found with one
    aggregation and only that run's rows are kept, which equals replaying the
    runs one by one without rewriting the table once per date.
    """
    runs = sentiment.blended(_landed(spark, tables))
    last = runs.groupBy(*(F.col(k).alias(f"_{k}") for k in STORED_KEY)).agg(F.max("ds").alias("_ds"))
    of_last_run = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*STORED_KEY, "ds")]
    final_rows = runs.join(last, of_last_run, "left_semi").select(*sentiment.STORED_COLUMNS)
    table = maintenance.upsert_rows(_stored(spark, tables), final_rows, STORED_KEY)
    out = new_run_dir(spark, "sentiment_catchup_replay")
    write_table(table, f"{out}/social_sentiments")
    return read_path(spark, f"{out}/social_sentiments", "social_sentiments")


def sentiment_window_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Points whose time lies outside the window their request asked for."""
    pts = sentiment.usable_points(_landed(spark, tables))
    t = text_time(F.col("atTime"))
    lo = text_time(window_from_text(F.col("ds")))
    hi = text_time(window_to_text(F.col("ds")))
    reason = (
        F.when(t.isNull(), F.lit("unreadable"))
        .when(t < lo, F.lit("before"))
        .when(t > hi, F.lit("after"))
    )
    out = pts.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select("company", "ds", "source", "atTime", "reason")


def stored_sentiment_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Stored versus newly blended sentiment for the same company and minute.

    Distinct rows of the two sides are matched on all eight columns; a key's
    two sides are the same exactly when no row of either side is unmatched.
    """
    cols = sentiment.STORED_COLUMNS
    new = blend_rows(_landed(spark, tables)).distinct().withColumn("_n", F.col("mention"))
    stored = _stored(spark, tables).distinct().withColumn("_s", F.col("mention"))
    new = new.withColumn("_in_n", F.lit(1))
    stored = stored.withColumn("_in_s", F.lit(1))
    matched = stored.join(new, cols, "full_outer")
    per_key = matched.groupBy(*STORED_KEY).agg(
        F.count("_in_s").alias("stored_rows"),
        F.count("_in_n").alias("new_rows"),
        F.sum("_s").alias("stored_mention"),
        F.sum("_n").alias("new_mention"),
        F.count(F.when(F.col("_in_s").isNull() | F.col("_in_n").isNull(), 1)).alias("_unmatched"),
    )
    both = per_key.where((F.col("stored_rows") > 0) & (F.col("new_rows") > 0))
    return both.select(
        *STORED_KEY,
        "stored_rows",
        "new_rows",
        "stored_mention",
        "new_mention",
        (F.col("_unmatched") == 0).alias("same"),
    )


def stored_sentiment_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Keys of the stored sentiment table holding several rows."""
    stored = _stored(spark, tables)
    per_row = stored.groupBy(*sentiment.STORED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*STORED_KEY).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("copies") >= 2)


def stored_sentiment_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """The stored sentiment table without exact repeats, written to a new location."""
    deduped = _stored(spark, tables).distinct()
    out = new_run_dir(spark, "stored_sentiment_dedupe")
    write_table(deduped, f"{out}/social_sentiments")
    return read_path(spark, f"{out}/social_sentiments", "social_sentiments")


def summarize_days(blended: DataFrame) -> DataFrame:
    """Per company and UTC day: point count, mention sums and weighted scores."""
    m = F.col("mention")

    def weighted(col: str):
        return F.try_divide(F.sum(F.col(col) * m), F.sum(m).cast("double"))

    total = F.sum(m)
    return (
        blended.withColumn("day", epoch_to_date(F.col("seconds_timestamp")))
        .groupBy("company", "day")
        .agg(
            F.count(F.lit(1)).alias("points"),
            total.alias("mention"),
            F.sum("positiveMention").alias("positiveMention"),
            F.sum("negativeMention").alias("negativeMention"),
            F.when(total != 0, weighted("positiveScore")).alias("positive_score"),
            F.when(total != 0, weighted("negativeScore")).alias("negative_score"),
            F.when(total != 0, weighted("twitter_reddit_ratio")).alias("twitter_share"),
        )
    )


def daily_sentiment_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Blended sentiment summarised per company and UTC day."""
    return summarize_days(sentiment.blended(_landed(spark, tables)))


def top_mentioned_daily(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten most mentioned companies of each day."""
    summary = daily_sentiment_summary(spark, tables)
    w = Window.partitionBy("day").orderBy(F.col("mention").desc(), F.col("company").asc())
    ranked = summary.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "company", "mention", "positive_score")


def sentiment_rolling_7d(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing seven-day mentions and mention-weighted positive score per company."""
    summary = daily_sentiment_summary(spark, tables)
    w = (
        Window.partitionBy("company")
        .orderBy(F.unix_date(F.col("day")))
        .rangeBetween(-6, 0)
    )
    weighted = F.when(F.col("positive_score").isNotNull(), F.col("positive_score") * F.col("mention"))
    scored_mentions = F.sum(F.when(F.col("positive_score").isNotNull(), F.col("mention"))).over(w)
    return summary.select(
        "company",
        "day",
        F.sum("mention").over(w).alias("mention_7d"),
        F.when(scored_mentions != 0, F.sum(weighted).over(w) / scored_mentions).alias("positive_score_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )


def sentiment_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Twitter versus Reddit share of each company's attention."""
    pts = sentiment.usable_points(_landed(spark, tables))
    tw = F.col("source") == F.lit("twitter")
    rd = F.col("source") == F.lit("reddit")
    agg = pts.groupBy("company").agg(
        F.count(F.when(tw, 1)).alias("twitter_points"),
        F.count(F.when(rd, 1)).alias("reddit_points"),
        F.coalesce(F.sum(F.when(tw, F.col("mention"))), F.lit(0)).alias("twitter_mentions"),
        F.coalesce(F.sum(F.when(rd, F.col("mention"))), F.lit(0)).alias("reddit_mentions"),
    )
    total = F.col("twitter_mentions") + F.col("reddit_mentions")
    return agg.withColumn(
        "twitter_share", F.when(total != 0, F.col("twitter_mentions") / total)
    )


def sentiment_vs_next_return(spark: SparkSession, tables: str) -> DataFrame:
    """Each company-day of sentiment with the company's next stored session return."""
    summary = daily_sentiment_summary(spark, tables)
    rets = prices.with_returns(prices.kept_prices(read_table(spark, tables, "raw_daily_prices")))
    sessions = rets.select("company", F.col("date").alias("next_date"), F.col("ret").alias("next_ret"))
    # The next session after each day: an as-of lookup within each company,
    # done by sorting the day rows among the session rows.
    days = summary.select(
        "company", F.col("day").alias("d"), F.lit(0).alias("kind"), "mention", "positive_score",
        F.lit(None).cast("date").alias("next_date"), F.lit(None).cast("double").alias("next_ret"),
    )
    sess = sessions.select(
        "company", F.col("next_date").alias("d"), F.lit(1).alias("kind"),
        F.lit(None).cast("long").alias("mention"), F.lit(None).cast("double").alias("positive_score"),
        "next_date", "next_ret",
    )
    w = (
        Window.partitionBy("company")
        .orderBy(F.col("d").desc(), F.col("kind").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    nxt = F.last(F.when(F.col("kind") == 1, F.struct("next_date", "next_ret")), ignorenulls=True).over(w)
    merged = days.unionByName(sess).withColumn("n", nxt).where(F.col("kind") == 0)
    return merged.where(F.col("n").isNotNull()).select(
        "company",
        F.col("d").alias("day"),
        "mention",
        "positive_score",
        F.col("n.next_date").alias("next_date"),
        F.col("n.next_ret").alias("next_ret"),
    )
