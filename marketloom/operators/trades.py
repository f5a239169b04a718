"""Live trade feed: frame decoding, trade rows, bars and feed analytics.

A trade frame is ``{"data":[{"p":price,"s":"TICKER","t":epoch_ms,"v":volume},..],
"type":"trade"}``; other frame types (``ping``, ``error``) carry no trades.
Arrival order is ``frame_seq`` and then the position inside ``data``; it is
the order in which the collector saw trades, which can differ from the
exchange time ``t``.

Landed copies of a frame share its ``frame_seq`` and are identical rows.  Frames
are decoded where they are read, and copies are dropped from the flat trades: only
narrow columns are shuffled, never the JSON text.  A trade repeated in another frame
is a separate delivery and counts every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.decode import has_key, object_keys
from marketloom.functions.times import millis_to_minute, millis_to_seconds, timestamp_millis
from marketloom.schemas import FRAME_PAYLOAD, NUMBERS_ONLY, TRADE, TRADES_PAYLOAD

TICK_COLUMNS = [
    "frame_seq",
    "pos",
    "company",
    "price",
    "t_ms",
    "volume",
    "seconds_timestamp",
    "received_at",
]

# A ticker that is text in an element's JSON; once decoded, a number looks like text.
TEXT_S = r'"s"\s*:\s*"'
UNQUOTED_S = r'"s"\s*:\s*[^"\s]'

# Trades older than this at arrival miss the flush their second belongs to.
FLUSH_INTERVAL_MS = 30000


def _trade(element: Column) -> Column:
    """The trade that one element of ``data`` holds, from its JSON text."""
    return F.from_json(element, TRADE, NUMBERS_ONLY)


def _text_ticker(element: Column) -> Column:
    """Whether the ``s`` of an element is text; a deeper ``s`` plays no part."""
    own = F.try_variant_get(F.try_parse_json(element), "$.s", "variant")
    return F.when(element.rlike(UNQUOTED_S), F.schema_of_variant(own) == "STRING").otherwise(element.rlike(TEXT_S))


def _trade_ok(element: Column, tr: Column) -> Column:
    """Whether an element has a text ``s`` and numbers ``p``, ``t`` and ``v``; never null."""
    return F.coalesce(
        _text_ticker(element) & tr["s"].isNotNull() & tr["p"].isNotNull() & tr["t"].isNotNull() & tr["v"].isNotNull(), F.lit(False)
    )


def _elements(frames: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``data`` in trade frames: the trade in it and whether that is ``ok``.

    A frame is parsed as a whole.  Only where that leaves a gap, or a ticker may be no
    text, are its elements parsed one by one; only those have their text in ``element``.
    """
    # Parsed below the generator, which is no barrier to reuse as a filter would be.
    parsed = frames.select(
        "frame_seq", "received_at", "payload", *(c for c in carry if c != "payload"),
        F.from_json(F.col("payload"), TRADES_PAYLOAD, NUMBERS_ONLY).alias("whole"),
        F.col("payload").rlike(UNQUOTED_S).alias("unquoted"),
    )
    gap = F.exists("whole.data", lambda t: t.isNull() | t["s"].isNull() | t["p"].isNull() | t["t"].isNull() | t["v"].isNull())
    clean = (F.col("whole.type") == "trade") & ~F.col("unquoted") & ~gap
    body = F.from_json(F.col("payload"), FRAME_PAYLOAD)
    one_by_one = F.transform(
        F.when(body["type"] == "trade", body["data"]),
        lambda e: F.struct(e.alias("element"), _trade(e).alias("tr"), _trade_ok(e, _trade(e)).alias("ok")),
    )
    at_once = F.transform(
        "whole.data", lambda t: F.struct(F.lit(None).cast("string").alias("element"), t.alias("tr"), F.lit(True).alias("ok"))
    )
    items = F.when(clean, at_once).otherwise(one_by_one)
    exploded = parsed.select("frame_seq", "received_at", *carry, F.posexplode_outer(items).alias("pos", "item"))
    return exploded.where(F.col("pos").isNotNull()).select("frame_seq", "received_at", *carry, "pos", "item.*")


def rejected_trades(frames: DataFrame) -> DataFrame:
    """Elements of trade frames that are no usable trade, with their JSON text."""
    bad = _elements(frames).where(~F.col("ok"))
    return bad.select("frame_seq", "received_at", F.col("pos").cast("int").alias("pos"), "element")


def feed_quarantine(frames: DataFrame) -> DataFrame:
    """Frames and single trades that no bar job can use, with the first reason.

    A whole frame has a null ``pos``: it is no JSON object, has no type, or is a
    trade frame without a list.  The elements of other trade frames are judged
    one by one; each is either here or in :func:`trade_ticks`.
    """
    frames = frames.select("frame_seq", "received_at", "payload")
    keys, body = object_keys(F.col("payload")), F.from_json(F.col("payload"), FRAME_PAYLOAD)
    reason = (
        F.when(keys.isNull(), "not_json")
        .when(~has_key(keys, "type"), "untyped")
        .when((body["type"] == "trade") & body["data"].isNull(), "no_data")
    )
    columns = ["frame_seq", "pos", "received_at", "reason", "payload"]
    whole = frames.withColumns({"reason": reason, "pos": F.lit(None).cast("int")}).where("reason is not null")
    element, tr = F.col("element"), F.col("tr")
    why = (
        F.when(element.isNull() | object_keys(element).isNull(), "not_object")
        .when(~F.coalesce(_text_ticker(element), F.lit(False)) | tr["s"].isNull(), "bad_s")
        .when(tr["p"].isNull(), "bad_p")
        .when(tr["t"].isNull(), "bad_t")
        .otherwise("bad_v")
    )
    single = _elements(frames, ("payload",)).where(~F.col("ok")).withColumn("reason", why)
    # Copies of a frame are dropped last, when few rows are left.
    return whole.select(*columns).unionByName(single.withColumn("pos", F.col("pos").cast("int")).select(*columns)).distinct()


def decode_ticks(frames: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flat trades of frames, with their arrival position; copies of a frame give copies.

    Only JSON objects with ``type`` "trade" and an array ``data`` count; an
    element needs a text ``s`` and numbers ``p``, ``t`` and ``v`` and is skipped
    otherwise (``rejected_trades`` returns it).  ``carry`` names frame columns
    copied onto every trade.
    """
    exploded = _elements(frames, carry).where(F.col("ok"))
    return exploded.select(
        *carry,
        "frame_seq",
        F.col("pos").cast("int").alias("pos"),
        F.col("tr.s").alias("company"),
        F.col("tr.p").alias("price"),
        F.col("tr.t").alias("t_ms"),
        F.col("tr.v").alias("volume"),
        millis_to_seconds(F.col("tr.t")).alias("seconds_timestamp"),
        "received_at",
    )


def trade_ticks(frames: DataFrame) -> DataFrame:
    """One row per trade of the landed feed, copies of a frame counted once."""
    return decode_ticks(frames).distinct()


def arrival_order() -> Column:
    """Ordering key of arrival: frame, then position inside the frame.

    One number, so that aggregates over it hash instead of sorting.
    """
    return _in_front(F.col("frame_seq").cast("decimal(19,0)"), 1 << 31) + F.col("pos").cast("decimal(10,0)")


def time_order() -> Column:
    """Ordering key of exchange time within one minute; arrival decides between equal times."""
    time = F.pmod("t_ms", F.lit(60_000)).cast("decimal(5,0)")
    placed = _in_front(time, 1 << 64) + F.col("frame_seq").cast("decimal(19,0)")
    return _in_front(placed, 1 << 31) + F.col("pos").cast("decimal(10,0)")


def _in_front(number: Column, base: int) -> Column:
    """Make room below ``number`` for one under ``base``."""
    return number * F.lit(str(base)).cast(f"decimal({len(str(base))},0)")


def second_bars(ticks: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One bar per company and second: volume sum, trade count and the price of
    the last trade to arrive (greatest frame, then position)."""
    return ticks.groupBy("company", "seconds_timestamp", *extra_keys).agg(
        F.max_by("price", arrival_order()).alias("price"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute OHLCV bars in exchange-time order.

    Open is the trade with the least ``t`` (ties: earliest arrival), close the
    one with the greatest ``t`` (ties: latest arrival).
    """
    return (
        ticks.withColumn("minute", millis_to_minute(F.col("t_ms")))
        .groupBy("company", "minute")
        .agg(
            F.min_by("price", time_order()).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", time_order()).alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def vwap(ticks: DataFrame) -> DataFrame:
    """Per company: trades, volume, volume-weighted price and time range."""
    return ticks.groupBy("company").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").alias("volume"),
        F.try_divide(F.sum(F.col("price") * F.col("volume")), F.sum("volume")).alias("vwap"),
        F.min("t_ms").alias("first_ms"),
        F.max("t_ms").alias("last_ms"),
    )


def arrival_conflicts(ticks: DataFrame) -> DataFrame:
    """Seconds where the last-arriving trade's price differs from the price of
    the trade with the latest exchange time."""
    agg = ticks.groupBy("company", "seconds_timestamp").agg(
        F.max_by("price", arrival_order()).alias("arrival_price"),
        F.max_by("price", time_order()).alias("time_price"),
        F.count(F.lit(1)).alias("trades"),
    )
    return agg.where(F.col("arrival_price") != F.col("time_price"))


def repeated_trades(ticks: DataFrame) -> DataFrame:
    """Trade identities (company, t, price, volume) delivered at two or more places."""
    agg = ticks.groupBy(
        "company", "t_ms", "price", "volume"
    ).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("frame_seq").alias("frames"),
    )
    return agg.where(F.col("occurrences") >= 2)


def feed_latency(ticks: DataFrame) -> DataFrame:
    """Per company: trade count, late and early arrivals, worst and median delay.

    The median is the lower median, an exact discrete percentile whose
    per-group state is a map from distinct delay to count, so it combines
    map-side and grows with the distinct delays rather than the trade count.
    """
    delay = timestamp_millis(F.col("received_at")) - F.col("t_ms")
    return (
        ticks.withColumn("delay_ms", delay)
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(F.col("delay_ms") > FLUSH_INTERVAL_MS, 1)).alias("late"),
            F.count(F.when(F.col("delay_ms") < 0, 1)).alias("ahead"),
            F.max("delay_ms").alias("max_delay_ms"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_ms)")
            .cast("long")
            .alias("median_delay_ms"),
        )
    )


def size_quantiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per company: exact trade count and q50/q90/q99 of trade size.

    ``percentile_approx`` keeps a mergeable quantile sketch per group whose
    rank error is at most ``n / accuracy`` and whose answers are real trade
    sizes; with the default accuracy the error is 0.01% of the count.
    """
    qs = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    agg = ticks.groupBy("company").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return agg.select(
        "company", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def active_seconds(ticks: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per company: exact trade count and an HLL estimate of distinct seconds.

    The HyperLogLog sketch has ``2**lg_k`` buckets (relative standard error
    about ``1.04 / sqrt(2**lg_k)``, under 1% at the default), merges map-side
    and stays a few kilobytes per company whatever the feed size.
    """
    agg = ticks.groupBy("company").agg(
        F.count(F.lit(1)).alias("trades"),
        F.hll_sketch_agg(F.col("seconds_timestamp"), lg_k).alias("sk"),
    )
    return agg.select("company", "trades", F.hll_sketch_estimate("sk").alias("active_seconds"))


def heavy_hitters(ticks: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Tickers carrying at least ``threshold`` of all trades, with their share.

    Counts are combined map-side per ticker, so the one shuffle carries at
    most one row per ticker and input partition; the total is a scalar
    window over the per-ticker counts.  The counts are exact, which meets any
    approximation bound.
    """
    counts = ticks.groupBy("company").agg(F.count(F.lit(1)).alias("trades"))
    # One row per ticker: the total over them is bounded by the universe size.
    total = F.sum("trades").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("trades") >= F.lit(threshold) * F.col("_n"))
        .select("company", "trades", (F.col("trades") / F.col("_n")).alias("share"))
    )


def frame_audit(frames: DataFrame) -> DataFrame:
    """Per distinct frame: copies, kind, trade count, bad and late trades."""
    per_frame = frames.groupBy("frame_seq", "received_at", "payload").agg(
        F.count(F.lit(1)).alias("copies")
    )
    keys = object_keys(F.col("payload"))
    body = F.from_json(F.col("payload"), FRAME_PAYLOAD)
    df = per_frame.withColumns({"_keys": keys, "_b": body})
    kind = (
        F.when(F.col("_keys").isNull(), F.lit("corrupt"))
        .when(~has_key(F.col("_keys"), "type"), F.lit("untyped"))
        .otherwise(F.col("_b.type"))
    )
    is_trade = (kind == F.lit("trade")) & F.col("_b.data").isNotNull()
    data = F.when(is_trade, F.col("_b.data")).otherwise(F.array().cast("array<string>"))
    recv_ms = timestamp_millis(F.col("received_at"))
    bad = F.size(F.filter(data, lambda x: ~_trade_ok(x, _trade(x))))
    late = F.size(F.filter(data, lambda x: _trade(x)["t"] < recv_ms - F.lit(FLUSH_INTERVAL_MS)))
    return df.select(
        "frame_seq",
        "received_at",
        "copies",
        kind.alias("kind"),
        F.size(data).cast("long").alias("trades"),
        bad.cast("long").alias("bad_trades"),
        late.cast("long").alias("late_trades"),
    )
