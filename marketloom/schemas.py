"""Explicit schemas for stored tables and landed payloads.

Nothing is inferred: every read names its columns and types, so an empty or
odd input still flows through with a stable schema.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE_COLUMNS = ["c", "o", "l", "h", "v"]
DIFF_COLUMNS = [f"{x}_diff" for x in PRICE_COLUMNS]

SYMBOLS = _struct(
    ("company", StringType()),
    ("name", StringType()),
    ("exchange", StringType()),
    ("currency", StringType()),
    ("listed_on", DateType()),
    ("delisted_on", DateType()),
    ("tracked", BooleanType()),
    ("tracked_since", TimestampType()),
)

RAW_DAILY_PRICES = _struct(
    ("company", StringType()),
    ("timestamp", LongType()),
    *[(x, DoubleType()) for x in PRICE_COLUMNS],
)

PROCESSED_DAILY_PRICES = _struct(
    ("company", StringType()),
    ("timestamp", LongType()),
    *[(x, DoubleType()) for x in PRICE_COLUMNS],
    ("date", StringType()),
    *[(x, DoubleType()) for x in DIFF_COLUMNS],
)

LANDED_RESPONSES = _struct(
    ("company", StringType()),
    ("ds", DateType()),
    ("fetched_at", TimestampType()),
    ("payload", StringType()),
)

SOCIAL_SENTIMENTS = _struct(
    ("company", StringType()),
    ("seconds_timestamp", LongType()),
    ("mention", LongType()),
    ("positiveMention", LongType()),
    ("negativeMention", LongType()),
    ("positiveScore", DoubleType()),
    ("negativeScore", DoubleType()),
    ("twitter_reddit_ratio", DoubleType()),
)

TRADE_FRAMES = _struct(
    ("frame_seq", LongType()),
    ("received_at", TimestampType()),
    ("payload", StringType()),
)

REALTIME_PRICES = _struct(
    ("company", StringType()),
    ("seconds_timestamp", LongType()),
    ("price", DoubleType()),
    ("volume", DoubleType()),
    ("push_count", LongType()),
)

# Candle response body.  The arrays are decoded as text so that numbers
# written as strings ("12.50") can be accepted and checked afterwards.
CANDLE_PAYLOAD = _struct(
    ("s", StringType()),
    *[(x, ArrayType(StringType())) for x in ["c", "h", "l", "o", "v"]],
    ("t", StringType()),
)

SENTIMENT_POINT = _struct(
    ("atTime", StringType()),
    ("mention", LongType()),
    ("positiveMention", LongType()),
    ("negativeMention", LongType()),
    ("positiveScore", DoubleType()),
    ("negativeScore", DoubleType()),
)

SENTIMENT_PAYLOAD = _struct(
    ("symbol", StringType()),
    ("reddit", ArrayType(SENTIMENT_POINT)),
    ("twitter", ArrayType(SENTIMENT_POINT)),
)

TRADE = _struct(
    ("s", StringType()),
    ("p", DoubleType()),
    ("t", LongType()),
    ("v", DoubleType()),
)

# The trades of a frame are decoded one by one, so that a bad one costs only itself.
FRAME_PAYLOAD = _struct(
    ("type", StringType()),
    ("data", ArrayType(StringType())),
)

# A frame whose trades are all good, decoded at once.
TRADES_PAYLOAD = _struct(
    ("type", StringType()),
    ("data", ArrayType(TRADE)),
)

# JSON text such as "NaN" is no number.
NUMBERS_ONLY = {"allowNonNumericNumbers": "false"}
