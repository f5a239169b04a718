"""Live bars with what was known when they were made, and the market as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.times import SECONDS_PER_DAY, floor_div
from marketloom.operators import prices, sentiment
from marketloom.operators.sinks import written
from marketloom.plans import trades
from marketloom.session import new_run_dir
from marketloom.sources.tables import read_table

POST = ["mention", "positiveScore", "negativeScore"]


def closes_by_next_day(spark: SparkSession, tables: str) -> DataFrame:
    """The close of every stored session as ``prev_close``, ``at`` the UTC midnight from which it is known."""
    next_day = (floor_div(F.col("timestamp"), SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY
    return (
        prices.kept_prices(read_table(spark, tables, "raw_daily_prices"))
        .groupBy("company", next_day.alias("at"))
        .agg(F.max_by("c", "timestamp").alias("prev_close"))
    )


def live_features(spark: SparkSession, tables: str) -> DataFrame:
    """Every one-second bar with the previous session's close and the latest sentiment.

    A close is known from the next UTC day on and a sentiment row from its own
    minute, so both are looked up once per company and minute with bars.  These
    are sorted among the closes and sentiment rows; however many trades a
    company has, its window holds at most a row per minute and source.
    """
    path = f"{new_run_dir(spark, 'live_features')}/second_bars"
    bars = trades.second_bars(spark, tables).select("company", "seconds_timestamp", "price", "volume")
    bars = written(bars, path).withColumn("at", floor_div(F.col("seconds_timestamp"), 60) * 60)

    closes = closes_by_next_day(spark, tables)
    posts = (
        sentiment.blended(read_table(spark, tables, "sentiment_responses"))
        .where(F.col("seconds_timestamp").isNotNull())
        .groupBy("company", F.col("seconds_timestamp").alias("at"))
        .agg(F.max_by(F.struct(F.col("seconds_timestamp").alias("at"), *POST), F.struct("ds", "atTime")).alias("post"))
    )
    minutes = bars.select("company", "at", F.lit(True).alias("asked")).distinct()
    events = minutes.unionByName(closes, allowMissingColumns=True).unionByName(posts, allowMissingColumns=True)
    so_far = (
        Window.partitionBy("company")
        .orderBy("at", F.col("asked").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = events.select(
        "company",
        "at",
        "asked",
        F.last("prev_close", ignorenulls=True).over(so_far).alias("prev_close"),
        F.last("post", ignorenulls=True).over(so_far).alias("post"),
    ).where("asked")
    return bars.join(known, ["company", "at"], "left").select(
        "company",
        "seconds_timestamp",
        "price",
        "volume",
        "prev_close",
        F.when(F.col("prev_close") != 0, F.col("price") / F.col("prev_close") - 1).alias("change"),
        *(f"post.{name}" for name in POST),
        (F.col("seconds_timestamp") - F.col("post.at")).alias("sentiment_age"),
    )


def live_market_breadth(spark: SparkSession, tables: str) -> DataFrame:
    """Per minute with trades: how many companies stand above or below their previous close, and by how much.

    A company counts from its first bar on, at the close of its latest bar, if its
    previous session closed above 0.  It adds to the totals only when its standing
    changes, so the work grows with the bars, not with companies times minutes.
    """
    bars = trades.minute_bars(spark, tables).select(
        "company", F.col("minute").alias("at"), F.col("close").alias("price")
    )
    events = bars.unionByName(closes_by_next_day(spark, tables), allowMissingColumns=True)
    order = Window.partitionBy("company").orderBy("at", F.col("price").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    price, prev_close = (F.last(c, ignorenulls=True).over(so_far) for c in ("price", "prev_close"))
    stands = events.select(
        "company", "at", "price", F.col("price").isNotNull().alias("traded"), price.alias("now"), prev_close.alias("was")
    )
    counts = F.col("now").isNotNull() & (F.col("was") > 0)
    # Decimals add up without rounding, so what a company added can be taken out again.
    measures = {
        "companies": F.lit(1),
        "advancers": (F.col("now") > F.col("was")).cast("int"),
        "decliners": (F.col("now") < F.col("was")).cast("int"),
        "change": (F.col("now") / F.col("was") - 1).cast("decimal(36,18)"),
    }
    stands = stands.withColumns({m: F.when(counts, value).otherwise(F.lit(0)) for m, value in measures.items()})
    steps = stands.select("at", "traded", *((F.col(m) - F.coalesce(F.lag(m).over(order), F.lit(0))).alias(m) for m in measures))
    minutes = steps.groupBy("at").agg(F.max("traded").alias("traded"), *(F.sum(m).alias(m) for m in measures))
    # One row per minute of the feed and per stored day is left.
    all_before = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = minutes.select("at", "traded", *(F.sum(m).over(all_before).alias(m) for m in measures)).where("traded")
    return totals.select(
        F.col("at").alias("minute"),
        "companies",
        "advancers",
        "decliners",
        F.when(F.col("companies") > 0, F.col("change").cast("double") / F.col("companies")).alias("mean_change"),
    )
