"""Trading strategies tested over the stored price history.

Windows per company hold one row per session or week, and those over the whole
market one row per company of a week, so none grows with anything but the
calendar and the number of companies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.operators import prices
from marketloom.sources.tables import read_table

SHORT_AVERAGES, LONG_AVERAGES = (5, 10, 20), (30, 60, 100)


def momentum_portfolio_backtest(
    spark: SparkSession, tables: str, past_weeks: int = 12, held_share: int = 5
) -> DataFrame:
    """Hold the companies with the strongest past quarter, week by week.

    Momentum is the change of the weekly close over the ``past_weeks`` before
    last week's.  The first of every ``held_share`` companies, rounded up, are
    held in equal weights for the week; one that does not trade in it returns 0.
    Returns a row per week with ``eligible`` and ``held`` companies, the returns
    of the portfolio and of all eligible companies, and equity and drawdown.
    """
    kept = prices.kept_prices(read_table(spark, tables, "raw_daily_prices"))
    weekly = prices.weekly_candles(kept).where(F.col("close") > 0).select("company", "week", "close")

    # Seen from last week's row: the close a quarter before and the one to come.
    by_day = Window.partitionBy("company").orderBy(F.unix_date("week"))
    past, coming = -7 * past_weeks, 7
    candidates = weekly.select(
        "company",
        F.date_add("week", 7).alias("week"),
        (F.col("close") / F.first("close").over(by_day.rangeBetween(past, past)) - 1).alias("momentum"),
        (F.first("close").over(by_day.rangeBetween(coming, coming)) / F.col("close") - 1).alias("gain"),
    ).where(F.col("momentum").isNotNull())
    candidates = candidates.join(weekly.select("week").distinct(), "week", "left_semi")

    strongest = Window.partitionBy("week").orderBy(F.desc("momentum"), "company")
    ranked = candidates.select(
        "week",
        F.coalesce("gain", F.lit(0.0)).alias("gain"),
        F.row_number().over(strongest).alias("place"),
        F.count("*").over(Window.partitionBy("week")).alias("eligible"),
    )
    is_held = F.col("place") <= F.ceil(F.col("eligible") / held_share)
    weeks = ranked.groupBy("week").agg(
        F.count("*").cast("int").alias("eligible"),
        F.count_if(is_held).cast("int").alias("held"),
        F.avg(F.when(is_held, F.col("gain"))).alias("portfolio_return"),
        F.avg("gain").alias("market_return"),
    )
    # One row per week of history is left.
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    equity = weeks.withColumn("equity", F.product(1 + F.col("portfolio_return")).over(so_far))
    return equity.withColumn("drawdown", F.col("equity") / F.max("equity").over(so_far) - 1)


def moving_average_experiments(spark: SparkSession, tables: str, test_from: str = "2025-01-01") -> DataFrame:
    """Try nine moving-average rules on every company and choose one on past data.

    A rule holds a session if the short average of closes was above the long one
    at the session before.  The first hundred sessions only feed the averages.
    ``chosen`` marks the rule with the best return before ``test_from``;
    ``test_return`` says how each did from then on, beside ``buy_hold_return``.
    Companies without sessions on both sides are left out.
    """
    kept = prices.kept_prices(read_table(spark, tables, "raw_daily_prices")).where(F.col("c") > 0)
    by_session = prices.session_window()
    averages = {f"avg_{n}": F.avg("c").over(by_session.rowsBetween(-n, -1)) for n in SHORT_AVERAGES + LONG_AVERAGES}
    split = int(dt.datetime.fromisoformat(test_from).replace(tzinfo=dt.timezone.utc).timestamp())
    sessions = kept.select(
        "company",
        (F.col("timestamp") >= split).alias("is_test"),
        (F.col("c") / F.lag("c").over(by_session)).alias("growth"),
        F.row_number().over(by_session).alias("nth"),
        *(average.alias(name) for name, average in averages.items()),
    ).where(F.col("nth") > max(LONG_AVERAGES))

    def earned(where: Column) -> Column:
        return prices.compounded(F.when(where, F.col("growth")))

    def tried(short: int, long: int) -> Column:
        above = F.col(f"avg_{short}") > F.col(f"avg_{long}") * (1 + 1e-9)
        return F.struct(
            F.lit(short).alias("short"),
            F.lit(long).alias("long"),
            earned(above & ~F.col("is_test")).alias("train_return"),
            earned(above & F.col("is_test")).alias("test_return"),
        )

    companies = (
        sessions.groupBy("company")
        .agg(
            F.array(*(tried(short, long) for short in SHORT_AVERAGES for long in LONG_AVERAGES)).alias("rules"),
            earned(F.col("is_test")).alias("buy_hold_return"),
            F.count_if("is_test").alias("n_test"),
            F.count_if(~F.col("is_test")).alias("n_train"),
        )
        .where((F.col("n_test") > 0) & (F.col("n_train") > 0))
    )

    def merit(rule: Column) -> Column:
        return F.struct(F.round(rule["train_return"], 9), -rule["short"], -rule["long"])

    best = F.array_max(F.transform("rules", merit))
    rules = companies.select("company", "buy_hold_return", best.alias("best"), F.explode("rules").alias("rule"))
    return rules.select(
        "company",
        "rule.short",
        "rule.long",
        "rule.train_return",
        "rule.test_return",
        "buy_hold_return",
        (merit(F.col("rule")) == F.col("best")).alias("chosen"),
    )
