"""Trading on paper while the feed runs: buy after a sudden fall, sell on a rebound or a further loss.

Each company trades alone, with at most one position.  It is bought at the close of a
minute bar with an alert on a falling price, and sold at the first later close that lies
a target share above or below the price paid.

Bars and alerts are corrected when older trades land later, so every micro-batch replays
the companies whose bars it changed, from the first changed minute on, and revises the
ledger.  Positions lie by the hour of their sale, open ones in a folder of their own, so a
batch reads only what may change.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.session import new_run_dir
from marketloom.sources.tables import read_table
from marketloom.sources.watchlist import watchlist
from marketloom.streaming.frames import landed_frames_stream
from marketloom.streaming.hour_tables import hour_of, merge_parts, read_hours, stored_hours, write_batch
from marketloom.streaming.minutes import (
    ALERTS,
    PARTIAL_BARS,
    THRESHOLD,
    latest_alerts,
    run_minute_bars_stream,
)

TARGET = 0.02
POSITION = ["company", "entry_minute", "entry_price", "exit_minute", "exit_price", "gain"]
POSITIONS = (
    "company string, entry_minute bigint, entry_price double, exit_minute bigint, exit_price double, gain double"
)
# A revision that is not held takes the position back.
REVISIONS = f"{POSITIONS}, held boolean, revision bigint"
# Stands for the hour of sale of an open position.
OPEN = -1


def _sale_hour() -> Column:
    return F.coalesce(hour_of(F.col("exit_minute")), F.lit(OPEN))


def trade_company(bars: pd.DataFrame) -> pd.DataFrame:
    """The positions of one company over its ``bars`` (``minute, close, fell``).

    The columns ``entry_minute`` and ``entry_price`` hold the position that is open before
    the first bar, if there is one; it is returned with the others.
    """
    bars = bars.sort_values("minute")
    bought, paid = bars["entry_minute"].iloc[0], bars["entry_price"].iloc[0]
    holds = not pd.isna(bought)
    company, rows = bars["company"].iloc[0], []
    for minute, close, fell in zip(bars["minute"], bars["close"], bars["fell"]):
        if holds:
            gain = close / paid - 1
            if abs(gain) >= TARGET:
                rows.append((company, int(bought), paid, minute, close, gain))
                holds = False
        elif fell and close > 0:
            bought, paid, holds = minute, close, True
    if holds:
        rows.append((company, int(bought), paid, None, None, None))
    types = {"entry_minute": "int64", "entry_price": "float64", "exit_minute": "Int64", "exit_price": "float64", "gain": "float64"}
    return pd.DataFrame(rows, columns=POSITION).astype(types)


def latest_positions(revisions: DataFrame) -> DataFrame:
    """The last revision of every position within its folder, taken back or not."""
    last = F.max(F.struct("revision", "held", *POSITION[2:])).alias("last")
    latest = revisions.groupBy("company", "entry_minute", _sale_hour().alias("sale_hour")).agg(last)
    return latest.select("company", "entry_minute", *(f"last.{c}" for c in (*POSITION[2:], "held", "revision")))


def revise_ledger(
    spark: SparkSession,
    out_dir: str,
    batch_id: int,
    own: DataFrame,
    closed_before: int | None,
    closed_now: int | None,
) -> None:
    """Replay the companies whose closed bars a batch changed and write what differs in the ledger.

    ``own`` are the partial bars of the batch; minutes that end by ``closed_now`` are closed,
    those by ``closed_before`` were so before it.
    """
    if closed_now is None:
        return
    bars_path, ledger_path = f"{out_dir}/minute_bars", f"{out_dir}/paper_trades"
    known = stored_hours(spark, bars_path)
    opened = min(known, default=0) * 3600 if closed_before is None else closed_before - 60
    closing = [h for h in known if opened < (h + 1) * 3600 and h * 3600 < closed_now]
    newly_closed = read_hours(spark, bars_path, PARTIAL_BARS, closing, before=batch_id)
    if closed_before is not None:
        newly_closed = newly_closed.where(F.col("minute") + 60 > closed_before)
    changed = own.select("company", "minute").unionByName(newly_closed.select("company", "minute"))
    since = changed.where(F.col("minute") + 60 <= closed_now).groupBy("company").agg(F.min("minute").alias("since"))
    since = since.persist()
    first = since.agg(F.min("since")).first()[0]
    if first is not None:
        hours = [h for h in known if h >= first // 3600]
        bars = read_hours(spark, bars_path, PARTIAL_BARS, hours).join(since, "company")
        bars = bars.where((F.col("minute") >= F.col("since")) & (F.col("minute") + 60 <= closed_now))
        bars = bars.groupBy("company", "minute").agg(F.max("last")["price"].alias("close"))
        alerts = latest_alerts(read_hours(spark, f"{out_dir}/price_alerts", ALERTS, hours))
        falls = alerts.where("raised and change < 0").select("company", "minute", F.lit(True).alias("fell"))

        sales = [h for h in stored_hours(spark, ledger_path) if h == OPEN or h >= first // 3600]
        old = latest_positions(read_hours(spark, ledger_path, REVISIONS, sales, before=batch_id)).where("held")
        old = old.join(since, "company").where("exit_minute is null or exit_minute >= since").persist()
        carried = old.where("entry_minute < since").select("company", "entry_minute", "entry_price")
        replayed = bars.join(falls, ["company", "minute"], "left").join(carried, "company", "left")
        # A group holds one company's minutes since the first changed one.
        new = replayed.fillna(False, ["fell"]).groupBy("company").applyInPandas(trade_company, POSITIONS)

        both = new.withColumn("held", F.lit(True)).unionByName(old.select(*POSITION, F.lit(False).alias("held")))
        news = both.groupBy(*POSITION).agg(F.max("held").alias("held"), F.count("*").alias("n")).where("n = 1").drop("n")
        news = news.withColumns({"revision": F.lit(batch_id).cast("long"), "hour": _sale_hour()})
        write_batch(news.repartition("hour"), ledger_path, batch_id)
        old.unpersist()
        merge_parts(spark, ledger_path, REVISIONS, sales, batch_id, lambda rows: latest_positions(rows).where("held"))
    since.unpersist()


def ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every position that a stream has taken so far; those still open have no sale."""
    revisions = read_hours(spark, f"{out_dir}/paper_trades", REVISIONS)
    return latest_positions(revisions).where("held").select(*POSITION)


def paper_trading_stream(
    spark: SparkSession, tables: str, out_dir: str | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Trade the landed feed on paper as a stream and return the ledger.

    With an ``out_dir``, a later call resumes there with its open positions and reads only new files.
    """
    out = out_dir or new_run_dir(spark, "paper_trading_stream")
    watch = watchlist(read_table(spark, tables, "symbols"))
    frames = landed_frames_stream(spark, tables)
    run_minute_bars_stream(spark, frames, watch, out, threshold=threshold, follow=revise_ledger).awaitTermination()
    return ledger(spark, out)
