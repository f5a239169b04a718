"""One-second bars from the trade feed, as a stream.

The job follows the collector: each micro-batch rolls its trades into per-company
one-second bars and appends them, stamped with the batch number as ``push_count``.
Late trades are never dropped: a trade for a second that an earlier batch has
written starts a new row for that second.

Bars lie by the hour of their trades, so a batch reads and writes only the hours it
touches.  A batch that is retried after a failure replaces its own bars, and the
checkpoint makes a restart resume where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.decode import object_keys
from marketloom.operators import trades
from marketloom.operators.sinks import replace_partitions
from marketloom.schemas import FRAME_PAYLOAD
from marketloom.session import new_run_dir
from marketloom.sources.tables import read_table
from marketloom.sources.watchlist import keep_tracked, watchlist
from marketloom.streaming.frames import landed_frames_stream, merge_seen, new_frames, note_frames, start_stream
from marketloom.streaming.hour_tables import hour_of, merge_parts, read_hours, write_batch

BAR_COLUMNS = ["company", "seconds_timestamp", "price", "volume", "push_count"]
STORED_BARS = (
    "company string, seconds_timestamp bigint, volume double, price double, frame_seq bigint, pos int, push_count bigint"
)


def write_batch_bars(batch: DataFrame, batch_id: int, watch: DataFrame, out_dir: str) -> None:
    """Roll one micro-batch of frames into bars and write them under its number.

    A second that an earlier batch has stored gets a row more.  If that batch
    had a trade which arrived later, the new row repeats its price, so the row
    of the greatest ``push_count`` always has the last price.
    """
    spark, bars_path, seen_path = batch.sparkSession, f"{out_dir}/realtime_prices", f"{out_dir}/seen_frames"
    number = F.lit(batch_id).cast("long").alias("push_count")
    frames = new_frames(batch, batch_id, seen_path).persist()
    try:
        undecodable = frames.where(
            object_keys(F.col("payload")).isNull()
            | F.from_json(F.col("payload"), FRAME_PAYLOAD)["type"].isNull()
        ).drop("hour")
        replace_partitions(undecodable.select("*", number), f"{out_dir}/frame_quarantine", ["push_count"])
        replace_partitions(
            trades.rejected_trades(frames).select("*", number), f"{out_dir}/trade_quarantine", ["push_count"]
        )
        ticks = keep_tracked(trades.decode_ticks(frames), watch)
        last = F.max_by(F.struct("price", "frame_seq", "pos"), F.struct("frame_seq", "pos"))
        bars = ticks.groupBy("company", "seconds_timestamp").agg(last.alias("last"), F.sum("volume").alias("volume"))
        bars = bars.withColumn("hour", hour_of(F.col("seconds_timestamp"))).persist()
        hours = [r["hour"] for r in bars.select("hour").distinct().collect()]
        final = with_later_prices(bars, read_hours(spark, bars_path, STORED_BARS, hours, before=batch_id))
        final = final.select("company", "seconds_timestamp", "volume", "last.*", number, "hour")
        write_batch(final.repartition("hour"), bars_path, batch_id)
        bars.unpersist()
        note_frames(frames, batch_id, seen_path)
        merge_parts(spark, bars_path, STORED_BARS, hours, batch_id)
        merge_seen(spark, seen_path, batch_id)
    finally:
        frames.unpersist()


def with_later_prices(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Replace the last trade of a bar where a stored one of that second arrived later."""
    before = stored.groupBy("company", "seconds_timestamp").agg(
        F.max_by(F.struct("price", "frame_seq", "pos"), F.struct("frame_seq", "pos")).alias("before")
    )
    arrived = [F.struct(F.col(f"{c}.frame_seq"), F.col(f"{c}.pos")) for c in ("before", "last")]
    later = F.col("before").isNotNull() & (arrived[0] > arrived[1])
    joined = bars.join(before, ["company", "seconds_timestamp"], "left")
    return joined.withColumn("last", F.when(later, F.col("before")).otherwise(F.col("last"))).drop("before")


def run_second_bars_stream(
    spark: SparkSession,
    frames: DataFrame,
    watch: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
):
    """Start the one-second bar stream; returns the :class:`StreamingQuery`.

    Bars go to ``out_dir/realtime_prices`` (see :func:`stored_bars`),
    undecodable frames to ``out_dir/frame_quarantine``, unusable trades to
    ``out_dir/trade_quarantine`` and the checkpoint to ``out_dir/_checkpoint``.
    ``trigger`` defaults to ``availableNow``.  No frame is dropped for
    lateness, in whatever order files land.
    """
    watch = watch.persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_bars(batch, batch_id, watch, out_dir)

    return start_stream(frames, handle, out_dir, trigger)


def stored_bars(spark: SparkSession, out_dir: str, hours: list[int] | None = None) -> DataFrame:
    """The bars that a stream has written to ``out_dir``, of all hours or the given ones."""
    return read_hours(spark, f"{out_dir}/realtime_prices", STORED_BARS, hours).select(*BAR_COLUMNS)


def realtime_bars_stream(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed feed into one-second bars and return the bar table.

    With an ``out_dir``, a later call resumes there and reads only new files.
    """
    out = out_dir or new_run_dir(spark, "realtime_bars_stream")
    frames = landed_frames_stream(spark, tables)
    watch = watchlist(read_table(spark, tables, "symbols"))
    run_second_bars_stream(spark, frames, watch, out).awaitTermination()
    return stored_bars(spark, out)
