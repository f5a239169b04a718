"""Flush numbering of the trade collector, replayed from arrival times.

The collector writes its buffer when a frame arrives at least 30 seconds
after the previous write: every frame joins the open flush, then, if its
``received_at - last >= 30 s``, the flush closes, its number rises by one and
``last`` becomes that frame's arrival time.  Numbering starts at 0 with
``last`` set to the first frame's arrival.

The closing frames form a chain, ``next(v)`` being the first frame that arrives at or
after ``v + 30 s``.  Only the frame that closes last before a stretch of the feed
matters to that stretch, and its first closing frame arrives within 30 seconds of its
start.  So every stretch is solved by itself for all frames that may close first in it:
which frame closes last.  Chains meet soon, so few answers differ.
The driver passes the state from stretch to stretch, and each then lists its closing
frames.  A stretch is a partition of the feed by arrival, so more frames make more of
them.  Arrival times must be non-decreasing in ``frame_seq`` order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.times import floor_div
from marketloom.session import shared_root

FLUSH_INTERVAL_US = 30_000_000

# Window tables (one row per 30-second window of the span) up to this many
# rows are broadcast; longer spans fall back to a shuffled join.
BROADCAST_WINDOWS = 2_000_000


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_WINDOWS else df


def _persist(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def flush_boundaries(frames: DataFrame, interval_us: int = FLUSH_INTERVAL_US) -> DataFrame:
    """Windows of the closing-frame chain, one row per ``interval_us`` window.

    ``frames`` has ``frame_seq`` and ``received_at`` (copies allowed).  The
    result has ``z`` (window number counted from the first arrival), ``us0``
    (first arrival), ``before`` (closing frames in earlier windows) and the
    closing frame inside the window if any (``c_us``, ``c_seq``).  Closing
    frames are at least ``interval_us`` apart, so a window holds at most one.
    The table has one row per window of the span, so its size is bounded by
    the time span, never by the number of frames.
    """
    spark = frames.sparkSession
    arrivals = frames.select(F.unix_micros("received_at").alias("us"), "frame_seq")
    nodes = arrivals.groupBy("us").agg(F.min("frame_seq").alias("seq")).repartitionByRange("us")
    nodes = _persist(nodes.withColumn("part", F.spark_partition_id()))

    def answers(group: pd.DataFrame) -> pd.DataFrame:
        return possible_chains(np.sort(group["us"].to_numpy()), interval_us).assign(part=group["part"].iloc[0])

    chains = nodes.groupBy("part").applyInPandas(answers, "start long, upto long, last long, part int")
    parts = chains.toPandas().sort_values(["start", "upto"])
    if parts.empty:
        return spark.createDataFrame([], "z long, us0 long, before long, c_us long, c_seq long")
    lo, entries = int(parts["start"].iloc[0]), {}
    last = lo
    for part, rows in parts.groupby("part", sort=False):
        entries[part] = last + interval_us
        row = int(np.searchsorted(rows["upto"].to_numpy(), last + interval_us))
        if row < len(rows):
            last = int(rows["last"].iloc[row])

    def closing_frames(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("us")
        times, found = group["us"].to_numpy(), []
        at = np.searchsorted(times, entries[group["part"].iloc[0]])
        while at < len(times):
            found.append(at)
            at = np.searchsorted(times, times[at] + interval_us)
        return group.iloc[found][["us", "seq"]].set_axis(["c_us", "c_seq"], axis=1)

    closing = nodes.groupBy("part").applyInPandas(closing_frames, "c_us long, c_seq long")
    closing = closing.withColumn("z", floor_div(F.col("c_us") - F.lit(lo), interval_us))
    windows = (nodes.agg(F.max("us")).first()[0] - lo) // interval_us + 1
    dense = spark.range(windows).select(F.col("id").alias("z"))
    # One row per window of the span, ordered once in a single small task.
    running = Window.orderBy("z").rowsBetween(Window.unboundedPreceding, -1)
    table = (
        dense.join(closing, "z", "left")
        .withColumn("before", F.coalesce(F.count("c_us").over(running), F.lit(0)).cast("long"))
        .withColumn("us0", F.lit(lo).cast("long"))
        .select("z", "us0", "before", "c_us", "c_seq")
    )
    return _persist(table)


def assign_flushes(
    frames: DataFrame, boundaries: DataFrame, interval_us: int = FLUSH_INTERVAL_US
) -> DataFrame:
    """Add ``push_count`` to each frame row from ``flush_boundaries``.

    A frame's flush is the number of closing frames before it in arrival
    order; the closing frame itself still belongs to the flush it closes.
    The boundary table is bounded by the time span, so it is broadcast.
    """
    us = F.unix_micros("received_at")
    info = boundaries.agg(F.first("us0").alias("lo"), F.count(F.lit(1)).alias("n")).first()
    if info is None or info["lo"] is None:
        return frames.withColumn("push_count", F.lit(None).cast("long"))
    z = floor_div(us - F.lit(int(info["lo"])), interval_us)
    table = _small(boundaries.drop("us0"), int(info["n"]))
    tagged = frames.withColumn("z", z).join(table, "z", "left")
    own = F.col("c_us").isNotNull() & (
        (F.col("c_us") < us) | ((F.col("c_us") == us) & (F.col("c_seq") < F.col("frame_seq")))
    )
    push = F.col("before") + F.when(own, F.lit(1)).otherwise(F.lit(0))
    return tagged.withColumn("push_count", push.cast("long")).drop("z", "before", "c_us", "c_seq")


def possible_chains(times: np.ndarray, interval: int) -> pd.DataFrame:
    """What sorted arrival ``times`` make of every frame that may be the first to close a flush.

    One row for all first frames up to ``upto`` that share the ``last`` closing frame.
    """
    following = np.searchsorted(times, times + interval)
    first = np.arange(min(len(times), following[0] + 1))
    at = first
    while (going := following[at] < len(times)).any():
        at = np.where(going, following[at], at)
    ends = np.append(np.diff(at) != 0, True)
    return pd.DataFrame({"start": times[0], "upto": times[first[ends]], "last": times[at[ends]]})
