"""One-minute bars from the trade feed in exchange time, and alerts on price jumps, as a stream.

A trade is late if it arrived more than an allowance after its minute ended; only its
own arrival decides, not what the stream had read before.  Late trades are set aside.
A minute is closed once any frame has arrived that long after its end.

Every micro-batch stores partial bars, which can be combined in any order.  Where older
trades turn up in a later file, the bar is corrected, and so are the alerts of its
minute and the next.  Bars, late trades and alerts are thus the same however the feed
is cut into files and in whatever order they land.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.operators import trades
from marketloom.session import new_run_dir
from marketloom.sources.tables import read_table
from marketloom.sources.watchlist import keep_tracked, watchlist
from marketloom.streaming.frames import (
    landed_frames_stream,
    latest_arrival,
    merge_seen,
    new_frames,
    note_frames,
    start_stream,
)
from marketloom.streaming.hour_tables import hour_of, merge_parts, read_hours, stored_hours, write_batch

LATENESS = 120
THRESHOLD = 0.03
_TRADE = "struct<t_ms:bigint,frame_seq:bigint,pos:int,price:double>"
PARTIAL_BARS = (
    f"company string, minute bigint, first {_TRADE}, last {_TRADE}, high double, low double, volume double, trades bigint"
)
LATE_COLUMNS = ["company", "minute", "t_ms", "price", "volume", "frame_seq", "pos"]
LATE_TRADES = "company string, minute bigint, t_ms bigint, price double, volume double, frame_seq bigint, pos int"
ALERT_COLUMNS = ["company", "minute", "prev_minute", "prev_close", "close", "change"]
ALERTS = (
    "company string, minute bigint, prev_minute bigint, prev_close double, close double, change double, "
    "raised boolean, revision bigint"
)
# How many stored hours on either side of a bar are searched for its neighbour before all others are.
NEAR_HOURS = 3


def partial_bars(ticks: DataFrame) -> DataFrame:
    """Bars of some trades of each company and minute, to be combined with those of the others."""
    trade = F.struct("t_ms", "frame_seq", "pos", "price")
    return ticks.groupBy("company", "minute").agg(
        F.min(trade).alias("first"),
        F.max(trade).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("trades"),
    )


def combined_bars(partials: DataFrame) -> DataFrame:
    """One partial bar per company and minute from several."""
    return partials.groupBy("company", "minute").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
    )


def write_batch_minutes(
    batch: DataFrame,
    batch_id: int,
    watch: DataFrame,
    out_dir: str,
    lateness: int,
    threshold: float | None,
    follow: Callable[..., None] | None = None,
) -> None:
    """Add one micro-batch to the stored bars and late trades, and revise the alerts it touches."""
    spark = batch.sparkSession
    seen_path, bars_path, alerts_path = (f"{out_dir}/{name}" for name in ("seen_frames", "minute_bars", "price_alerts"))
    frames = new_frames(batch, batch_id, seen_path).persist()
    try:
        ticks = keep_tracked(trades.decode_ticks(frames), watch)
        ticks = ticks.withColumn("minute", trades.millis_to_minute(F.col("t_ms")))
        ticks = ticks.withColumn("hour", hour_of(F.col("minute"))).persist()
        late = F.unix_micros("received_at") > (F.col("minute") + 60 + lateness) * 1_000_000
        set_aside = ticks.where(late).select(*LATE_COLUMNS, "hour")
        write_batch(set_aside.repartition("hour"), f"{out_dir}/late_trades", batch_id)
        own = partial_bars(ticks.where(~late)).withColumn("hour", hour_of(F.col("minute"))).persist()
        write_batch(own.repartition("hour"), bars_path, batch_id)
        note_frames(frames, batch_id, seen_path)

        hours = {r["hour"] for r in own.select("hour").distinct().collect()}
        if threshold is not None:
            closed = [closed_to(latest_arrival(spark, seen_path, b), lateness) for b in (batch_id, batch_id + 1)]
            revise_alerts(spark, bars_path, alerts_path, batch_id, own, hours, *closed, threshold)
            if follow is not None:
                follow(spark, out_dir, batch_id, own, *closed)
        own.unpersist()
        ticks.unpersist()
        merge_parts(spark, bars_path, PARTIAL_BARS, hours, batch_id, combined_bars)
        merge_parts(spark, alerts_path, ALERTS, hours, batch_id, latest_alerts)
        merge_parts(spark, f"{out_dir}/late_trades", LATE_TRADES, hours, batch_id)
        merge_seen(spark, seen_path, batch_id)
    finally:
        frames.unpersist()


def closed_to(arrived: int | None, lateness: int) -> int | None:
    """The end of the last minute that a frame arriving then (in epoch microseconds) closes."""
    return None if arrived is None else (arrived // 1_000_000 - lateness) // 60 * 60


def revise_alerts(
    spark: SparkSession,
    bars_path: str,
    alerts_path: str,
    batch_id: int,
    own: DataFrame,
    hours: set[int],
    closed_before: int | None,
    closed_now: int | None,
    threshold: float,
) -> None:
    """Write the alerts that a batch raises, changes or takes back.

    Only closed bars that the batch changed or closed, and those next to them, are judged.
    ``hours`` are those of its partial bars ``own``.
    """
    if closed_now is None:
        return
    known = stored_hours(spark, bars_path)
    if closed_before is not None:
        hours = hours | {h for h in known if closed_before - 60 < (h + 1) * 3600 and h * 3600 < closed_now}
    newly_closed = F.lit(True) if closed_before is None else F.col("minute") + 60 > closed_before
    changed = own.select("company", "minute", "last", F.lit(True).alias("changed"))

    def bars_in_order(spans: list[list[int]], companies: DataFrame | None = None) -> DataFrame:
        """Closed bars of some spans of hours, each beside the one before it in its span."""
        read = {h for span in spans for h in span}
        bars = read_hours(spark, bars_path, PARTIAL_BARS, read, before=batch_id)
        bars = bars.select("company", "minute", "last", F.lit(False).alias("changed")).unionByName(changed)
        if companies is not None:
            bars = bars.join(companies, "company", "left_semi")
        bars = bars.where(F.col("minute") + 60 <= closed_now).groupBy("company", "minute").agg(
            F.max("last")["price"].alias("close"), F.max("changed").alias("changed")
        )
        ends = [(h, i, span[0] > known[0], span[-1] < known[-1]) for i, span in enumerate(spans) for h in span]
        ends = spark.createDataFrame(ends, "hour long, span int, more_before boolean, more_after boolean")
        bars = bars.withColumns({"changed": F.col("changed") | newly_closed, "hour": hour_of(F.col("minute"))})
        order = Window.partitionBy("company", "span").orderBy("minute")
        before = {f"prev_{c}": F.lag(c).over(order) for c in ("minute", "close", "changed")}
        return bars.join(ends, "hour").withColumns({**before, "next_minute": F.lead("minute").over(order)})

    spans = hour_spans(known, hours)
    bars = bars_in_order(spans).persist()
    if spans != [known]:
        # Companies with no bar in the hours around a changed one are looked up in all hours.
        cut = "changed and (prev_minute is null and more_before or next_minute is null and more_after)"
        rare = bars.where(cut).select("company").distinct()
        if not rare.isEmpty():
            bars = bars.join(rare, "company", "left_anti").unionByName(bars_in_order([known], rare))

    pairs = bars.where("prev_minute is not null and (changed or prev_changed)")
    change = F.when(F.col("prev_close") > 0, F.col("close") / F.col("prev_close") - 1)
    judged = pairs.withColumn("change", change).select(*ALERT_COLUMNS, "hour")
    judged = judged.withColumn("raised", F.coalesce(F.abs("change") >= threshold, F.lit(False)))
    judged_hours = [r["hour"] for r in judged.select("hour").distinct().collect()] if batch_id else []
    values = F.struct("raised", "prev_minute", "prev_close", "close")
    old = latest_alerts(read_hours(spark, alerts_path, ALERTS, judged_hours, before=batch_id))
    news = judged.join(old.select("company", "minute", values.alias("old")), ["company", "minute"], "left")
    was_raised = F.coalesce(F.col("old.raised"), F.lit(False))
    news = news.where((F.col("raised") | was_raised) & ~values.eqNullSafe(F.col("old")))
    news = news.select(*ALERT_COLUMNS, "raised", F.lit(batch_id).cast("long").alias("revision"), "hour")
    write_batch(news.repartition("hour"), alerts_path, batch_id)
    bars.unpersist()


def hour_spans(known: list[int], hours: set[int]) -> list[list[int]]:
    """The stored hours within ``NEAR_HOURS`` of the given ones, as runs that leave out no stored hour between."""
    touched = [i for i, h in enumerate(known) if h in hours]
    near = sorted({j for i in touched for j in range(max(0, i - NEAR_HOURS), min(len(known), i + NEAR_HOURS + 1))})
    spans: list[list[int]] = []
    for last, i in zip([None, *near], near):
        if last is None or i > last + 1:
            spans.append([])
        spans[-1].append(known[i])
    return spans


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """The last revision of every alert, taken back or not."""
    values = [*ALERT_COLUMNS[2:], "raised", "revision"]
    last = F.max_by(F.struct(*values), "revision").alias("last")
    return alerts.groupBy("company", "minute").agg(last).select("company", "minute", "last.*")


def run_minute_bars_stream(
    spark: SparkSession,
    frames: DataFrame,
    watch: DataFrame,
    out_dir: str,
    lateness: int = LATENESS,
    threshold: float | None = None,
    trigger: dict | None = None,
    follow: Callable[..., None] | None = None,
):
    """Start the one-minute bar stream; returns the query.

    ``lateness`` is the allowance in seconds.  With a ``threshold``, it also keeps alerts on
    bars whose close differs from the previous one by at least that share.  Read the
    tables in ``out_dir`` with :func:`minute_bars`, :func:`late_trades` and :func:`price_alerts`.
    ``follow`` is called once a batch has revised the alerts, with the session, ``out_dir``, the
    batch's number and partial bars, and the ends of the last closed minute before and after it.
    """
    watch = watch.persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_minutes(batch, batch_id, watch, out_dir, lateness, threshold, follow)

    return start_stream(frames, handle, out_dir, trigger)


def minute_bars(spark: SparkSession, out_dir: str, lateness: int = LATENESS) -> DataFrame:
    """The bars that a stream has built so far; ``closed`` says whether the minute has closed."""
    front = closed_to(latest_arrival(spark, f"{out_dir}/seen_frames", 1 << 62), lateness)
    closed: Column = F.lit(False) if front is None else F.col("minute") + 60 <= front
    return combined_bars(read_hours(spark, f"{out_dir}/minute_bars", PARTIAL_BARS)).select(
        "company", "minute", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
        "volume", "trades", closed.alias("closed"),
    )


def late_trades(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trades that a stream has set aside for arriving too late."""
    return read_hours(spark, f"{out_dir}/late_trades", LATE_TRADES)


def price_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that stand, each as last revised."""
    return latest_alerts(read_hours(spark, f"{out_dir}/price_alerts", ALERTS)).where("raised").select(*ALERT_COLUMNS)


def realtime_minute_bars_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the landed feed into one-minute bars and return them, the open ones included."""
    out = new_run_dir(spark, "realtime_minute_bars_stream")
    watch = watchlist(read_table(spark, tables, "symbols"))
    run_minute_bars_stream(spark, landed_frames_stream(spark, tables), watch, out).awaitTermination()
    return minute_bars(spark, out)


def price_alerts_stream(
    spark: SparkSession, tables: str, threshold: float = THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Watch the landed feed as a stream for jumps from one closed minute bar to the next.

    With an ``out_dir``, a later call resumes there and reads only new files.
    """
    out = out_dir or new_run_dir(spark, "price_alerts_stream")
    watch = watchlist(read_table(spark, tables, "symbols"))
    frames = landed_frames_stream(spark, tables)
    run_minute_bars_stream(spark, frames, watch, out, threshold=threshold).awaitTermination()
    return price_alerts(spark, out)
