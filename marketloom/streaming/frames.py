"""The trade feed as a stream, and which of its frames were seen before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.schemas import TRADE_FRAMES
from marketloom.session import is_directory, use_utc
from marketloom.sources.tables import table_path
from marketloom.streaming.hour_tables import hour_of, merge_parts, read_hours, stored_hours, write_batch

# Numbers first to last arrived, the latest of them at ``latest`` (epoch microseconds).
SEEN = "first bigint, last bigint, latest bigint"
# Ranges of numbers end at multiples of this, so that no window holds more rows.
RANGE_BITS = 20


def read_frames_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int = 1000
) -> DataFrame:
    """Frames landed as Parquet files under ``folder`` (sub-folders included),
    read as a stream with the declared schema.  Files may land in any order."""
    use_utc(spark)
    return (
        spark.readStream.schema(TRADE_FRAMES)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def landed_frames_stream(spark: SparkSession, tables: str, max_files: int = 1000) -> DataFrame:
    """The ``trade_frames`` table of a tables folder as a stream, whether it is
    stored as one Parquet file or as a folder of part files."""
    path = table_path(tables, "trade_frames")
    if is_directory(spark, path):
        return read_frames_stream(spark, path, max_files=max_files)
    return read_frames_stream(spark, tables, "trade_frames.parquet")


def start_stream(frames: DataFrame, handle, out_dir: str, trigger: dict | None):
    """Hand every micro-batch of ``frames`` to ``handle``; a restart resumes from the checkpoint in ``out_dir``."""
    return (
        frames.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def new_frames(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """The frames of a micro-batch that no earlier batch had, each once, with their arrival ``hour``.

    Copies of a frame share its number and arrival time, so only the hours of this batch
    are looked up, and a copy is known however late it lands.
    """
    frames = batch.dropDuplicates(["frame_seq"]).withColumn("hour", hour_of(F.unix_timestamp("received_at")))
    if not batch_id:
        return frames
    hours = [r["hour"] for r in batch.select(hour_of(F.unix_timestamp("received_at")).alias("hour")).distinct().collect()]
    seen = read_hours(batch.sparkSession, seen_path, SEEN, hours, before=batch_id)
    # Ranges and single numbers in one order: a number was seen if a range that began before it ends behind it.
    asked = frames.select(F.col("frame_seq").alias("first"), F.lit(None).cast("long").alias("last"))
    order = Window.partitionBy(F.shiftright("first", RANGE_BITS)).orderBy("first", F.col("last").desc_nulls_last())
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = asked.unionByName(seen.select("first", "last")).withColumn("reached", reached)
    known = known.where(F.col("last").isNull() & (F.col("reached") >= F.col("first")))
    return frames.join(known.select(F.col("first").alias("frame_seq")), "frame_seq", "left_anti")


def note_frames(frames: DataFrame, batch_id: int, seen_path: str) -> None:
    """Remember the numbers of :func:`new_frames` as ranges, a row for each run without a gap."""
    number = F.col("frame_seq")
    ranges = frames.select("hour", number.alias("first"), number.alias("last"), F.unix_micros("received_at").alias("latest"))
    write_batch(joined_ranges(ranges, "hour").repartition("hour"), seen_path, batch_id)


def merge_seen(spark: SparkSession, seen_path: str, batch_id: int) -> None:
    """Join the ranges of the newest hours once many batches have written them."""
    merge_parts(spark, seen_path, SEEN, stored_hours(spark, seen_path)[-2:], batch_id, joined_ranges)


def joined_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Join ranges ``first`` to ``last`` that touch or overlap, per ``keys``."""
    block = F.shiftright("first", RANGE_BITS).alias("block")
    order = Window.partitionBy(*keys, "block").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") <= F.col("reached") + 1, 0).otherwise(1)
    runs = ranges.select("*", block).withColumn("reached", reached).withColumn("apart", apart)
    runs = runs.withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = runs.groupBy(*keys, "block", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("latest").alias("latest")
    )
    return joined.drop("block", "run")


def latest_arrival(spark: SparkSession, seen_path: str, before: int) -> int | None:
    """When the latest frame of the batches under ``before`` arrived, in epoch microseconds."""
    for hour in reversed(stored_hours(spark, seen_path) if before > 0 else []):
        latest = read_hours(spark, seen_path, SEEN, [hour], before).agg(F.max("latest")).first()[0]
        if latest is not None:
            return latest
    return None
