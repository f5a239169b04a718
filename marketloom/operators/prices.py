"""Daily price rows: cleaning, session-over-session changes and price analytics.

The change columns follow the stored convention: ``x_diff = 1 - x / (p + m)``
where ``p`` is the previous stored session's value (0 when there is none) and
``m`` is the smallest normal double.  The sign is opposite to a return (100
then 110 gives -0.1) and a missing or zero previous value gives -Infinity for
``x >= 4``, a huge negative number for ``0 < x < 4`` and 1.0 for ``x = 0``.

Per-company windows are safe at any scale: a company's history holds one row
per trading session, so a window partition is bounded by the calendar, not by
the size of the data.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.times import date_text, epoch_to_date, iso_week_monday
from marketloom.schemas import DIFF_COLUMNS, PRICE_COLUMNS

# Smallest normal double, added to every divisor of the change columns.
SMALLEST_NORMAL = sys.float_info.min

RAW_COLUMNS = ["company", "timestamp", *PRICE_COLUMNS]
PROCESSED_COLUMNS = [*RAW_COLUMNS, "date", *DIFF_COLUMNS]


def _values(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + x).alias(x) for x in PRICE_COLUMNS])


def raw_row_status(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``copies`` and the reason a row is unusable.

    ``reason`` is ``null_value`` when a price is null, else ``conflict`` when
    its (company, timestamp) holds two or more distinct rows, else NULL.
    The distinct rows are built by one aggregation with map-side combining,
    so heavily repeated rows never reach the shuffle one by one.
    """
    distinct = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = Window.partitionBy("company", "timestamp")
    versions = F.count(F.lit(1)).over(per_key)
    has_null = F.lit(False)
    for x in PRICE_COLUMNS:
        has_null = has_null | F.col(x).isNull()
    return distinct.withColumn(
        "reason",
        F.when(has_null, F.lit("null_value")).when(versions > 1, F.lit("conflict")),
    )


def kept_prices(raw: DataFrame) -> DataFrame:
    """Raw rows usable for change computation, one per (company, timestamp).

    Full-row repeats count once; a key is dropped when any of its rows has a
    null price or when it holds several distinct rows.  One aggregation per
    key keeps the least and greatest row: the key is clean exactly when the
    two are equal and carry no null.
    """
    agg = raw.groupBy("company", "timestamp").agg(
        F.min(_values()).alias("lo"), F.max(_values()).alias("hi")
    )
    clean = agg.lo.eqNullSafe(agg.hi)
    for x in PRICE_COLUMNS:
        clean = clean & F.col(f"lo.{x}").isNotNull()
    return agg.where(clean).select(
        "company", "timestamp", *[F.col(f"lo.{x}").alias(x) for x in PRICE_COLUMNS]
    )


def session_window():
    return Window.partitionBy("company").orderBy("timestamp")


def price_changes(kept: DataFrame, on_missing: str = "tiny") -> DataFrame:
    """Add ``date`` and the five change columns over kept rows.

    ``on_missing='tiny'`` keeps the stored convention (previous value 0 when
    there is none, smallest normal added to the divisor); ``'null'`` gives
    NULL where there is no previous session or its value is 0.
    """
    w = session_window()
    cols = {"date": date_text(epoch_to_date(F.col("timestamp")))}
    for x in PRICE_COLUMNS:
        if on_missing == "tiny":
            prev = F.lag(F.col(x), 1, 0.0).over(w)
            cols[f"{x}_diff"] = F.lit(1.0) - F.col(x) / (prev + F.lit(SMALLEST_NORMAL))
        elif on_missing == "null":
            prev = F.lag(F.col(x), 1).over(w)
            cols[f"{x}_diff"] = F.when(
                prev.isNotNull() & (prev != 0.0), F.lit(1.0) - F.col(x) / prev
            )
        else:
            raise ValueError(f"unknown on_missing mode: {on_missing!r}")
    return kept.withColumns(cols).select(*PROCESSED_COLUMNS)


def with_returns(kept: DataFrame) -> DataFrame:
    """Add ``prev_c``, ``ret = c / prev_c - 1`` and the log return ``log_ret``.

    ``ret`` is NULL for a company's first row or when ``prev_c`` is 0; the log
    return exists only where both closes are positive.
    """
    w = session_window()
    prev_c = F.lag("c", 1).over(w)
    return (
        kept.withColumn("prev_c", prev_c)
        .withColumn(
            "ret",
            F.when(F.col("prev_c") != 0.0, F.col("c") / F.col("prev_c") - F.lit(1.0)),
        )
        .withColumn(
            "log_ret",
            F.when(
                (F.col("c") > 0.0) & (F.col("prev_c") > 0.0),
                F.log(F.col("c") / F.col("prev_c")),
            ),
        )
        .withColumn("date", epoch_to_date(F.col("timestamp")))
    )


def compounded(growth: Column) -> Column:
    """The return over all rows that have a growth factor; 0 where none has."""
    return F.coalesce(F.product(growth), F.lit(1.0)) - 1


def top_movers(returns: DataFrame, k: int = 10) -> DataFrame:
    """Per session date, the ``k`` largest absolute close-to-close moves.

    The ranking window is partitioned by date and limited to ``k``, which
    Spark plans as a per-partition group limit before the shuffle, so at most
    ``k`` rows per date and input partition are exchanged.
    """
    w = Window.partitionBy("date").orderBy(F.abs("ret").desc(), F.col("company").asc())
    return (
        returns.where(F.col("ret").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int"), "company", "c", "prev_c", "ret")
    )


def rolling_volatility(returns: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``n`` existing log returns.

    ``returns_seen`` numbers the existing log returns in session order.  A
    range frame over that running count, ``[seen - n + 1, seen]``, holds
    exactly the ``n`` most recent log returns at or before each row; rows
    without one add only NULLs, which the aggregates skip.  Both windows share
    the company partitioning, so the plan has a single exchange.
    """
    running = session_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = returns.withColumn(
        "returns_seen", F.count("log_ret").over(running).cast("int")
    )
    frame = Window.partitionBy("company").orderBy("returns_seen").rangeBetween(-(n - 1), 0)
    sd = F.stddev_samp("log_ret").over(frame)
    cnt = F.count("log_ret").over(frame)
    return numbered.select(
        "company",
        "date",
        F.when(cnt >= n, sd).alias("vol_20"),
        "returns_seen",
    )


def volume_spikes(kept: DataFrame, n: int = 20, factor: float = 3.0) -> DataFrame:
    """Sessions whose volume exceeds ``factor`` times the mean of the previous ``n``."""
    w = session_window().rowsBetween(-n, -1)
    avg = F.avg("v").over(w)
    cnt = F.count(F.lit(1)).over(w)
    out = kept.withColumn("avg_v_20", F.when(cnt == n, avg))
    return out.where(
        (F.col("avg_v_20") > 0.0) & (F.col("v") > F.lit(factor) * F.col("avg_v_20"))
    ).select(
        "company",
        epoch_to_date(F.col("timestamp")).alias("date"),
        "v",
        "avg_v_20",
        (F.col("v") / F.col("avg_v_20")).alias("ratio"),
    )


def weekly_candles(kept: DataFrame) -> DataFrame:
    """Weekly open-high-low-close-volume candles (ISO weeks starting Monday)."""
    week = iso_week_monday(epoch_to_date(F.col("timestamp")))
    return (
        kept.withColumn("week", week)
        .groupBy("company", "week")
        .agg(
            F.min_by("o", "timestamp").alias("open"),
            F.max("h").alias("high"),
            F.min("l").alias("low"),
            F.max_by("c", "timestamp").alias("close"),
            F.sum("v").alias("volume"),
            F.count(F.lit(1)).cast("int").alias("sessions"),
        )
    )
