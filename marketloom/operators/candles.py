"""Landed daily candle responses: decoding, validation and typed rows.

An ok response is ``{"c":[..],"h":[..],"l":[..],"o":[..],"s":"ok","t":[..],"v":[..]}``.
Rules, in order, first failure wins:

1. ``no_data``      -- ``s`` is ``"no_data"``: a valid empty answer, no row.
2. ``bad_status``   -- the payload is not a JSON object, or ``s`` is missing
   or anything but ``"ok"``.
3. ``missing_keys`` -- one of ``c h l o s t v`` is absent.
4. ``bad_value``    -- element 0 of ``c``, ``o``, ``l``, ``h`` or ``v`` is
   absent, null, or neither a number nor text holding a decimal number.
5. ``ok``           -- one row: element 0 of each array as a double.

The vendor's own ``t`` and elements after the first are ignored; the row's
timestamp is the requested day's 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.decode import first_element_decimal, object_keys
from marketloom.functions.times import day_start_epoch
from marketloom.schemas import CANDLE_PAYLOAD, PRICE_COLUMNS

# Keys an ok candle response must carry, in reporting order.
REQUIRED_KEYS = ["c", "h", "l", "o", "s", "t", "v"]

OUTCOMES = ["ok", "no_data", "bad_status", "missing_keys", "bad_value"]


def latest_responses(landed: DataFrame) -> DataFrame:
    """The latest landed row of each (company, ds): greatest ``fetched_at``,
    then greatest payload text.

    Built with one aggregation (``max`` of a struct), so repeated landings and
    refetches are combined map-side and no key's rows are ever gathered.
    """
    latest = F.max(F.struct("fetched_at", "payload")).alias("m")
    return landed.groupBy("company", "ds").agg(latest).select(
        "company", "ds", F.col("m.fetched_at").alias("fetched_at"), F.col("m.payload").alias("payload")
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``outcome``, ``missing_keys`` and the five decoded values."""
    keys = object_keys(F.col("payload"))
    body = F.from_json(F.col("payload"), CANDLE_PAYLOAD)
    df = responses.withColumns({"_keys": keys, "_body": body})
    is_obj = F.col("_keys").isNotNull()
    status = F.when(is_obj, F.col("_body.s"))
    absent = F.filter(
        F.array(*[F.lit(k) for k in REQUIRED_KEYS]),
        lambda k: ~F.coalesce(F.array_contains(F.col("_keys"), k), F.lit(False)),
    )
    values = {x: first_element_decimal(F.col(f"_body.{x}")) for x in PRICE_COLUMNS}
    df = df.withColumns({"status": status, "missing_keys": absent, **{f"_{x}": v for x, v in values.items()}})
    all_values = F.lit(True)
    for x in PRICE_COLUMNS:
        all_values = all_values & F.col(f"_{x}").isNotNull()
    outcome = (
        F.when(F.col("status") == F.lit("no_data"), F.lit("no_data"))
        .when(F.col("status").isNull() | (F.col("status") != F.lit("ok")), F.lit("bad_status"))
        .when(F.size("missing_keys") > 0, F.lit("missing_keys"))
        .when(~all_values, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("outcome", outcome).drop("_keys", "_body")


def candle_values(classified: DataFrame) -> DataFrame:
    """Typed raw price rows of the ``ok`` responses of ``classify``."""
    return classified.where(F.col("outcome") == F.lit("ok")).select(
        "company",
        day_start_epoch(F.col("ds")).alias("timestamp"),
        *[F.col(f"_{x}").alias(x) for x in PRICE_COLUMNS],
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Responses that are neither usable nor a valid empty answer, with the reason."""
    return classified.where(~F.col("outcome").isin("ok", "no_data")).select(
        "company", "ds", "fetched_at", "payload", F.col("outcome").alias("reason")
    )


def candle_rows(landed: DataFrame) -> DataFrame:
    """One typed raw price row per (company, ds) whose latest response is ok."""
    return candle_values(classify(latest_responses(landed)))


def response_audit(landed: DataFrame) -> DataFrame:
    """Every distinct landed row with its copy count, outcome and latest flag."""
    distinct = landed.groupBy("company", "ds", "fetched_at", "payload").agg(
        F.count(F.lit(1)).alias("count")
    )
    latest = latest_responses(landed).withColumn("latest", F.lit(True))
    audited = classify(distinct).join(latest, ["company", "ds", "fetched_at", "payload"], "left")
    return audited.select(
        "company",
        "ds",
        "fetched_at",
        "payload",
        "count",
        "status",
        "outcome",
        "missing_keys",
        F.coalesce(F.col("latest"), F.lit(False)).alias("latest"),
    )


def revisions(landed: DataFrame) -> DataFrame:
    """Company-days whose valid responses disagree across fetches.

    Each landed row is validated on its own.  A company-day appears when its
    valid rows carry at least two distinct (c, o, l, h, v) tuples.
    """
    valid = classify(landed.select("company", "ds", "fetched_at", "payload")).where(
        F.col("outcome") == F.lit("ok")
    )
    tup = F.struct(*[F.col(f"_{x}").alias(x) for x in PRICE_COLUMNS])
    # Ties on fetched_at go to the greatest payload text at both ends.
    earliest = F.struct((-F.unix_micros("fetched_at")).alias("f"), F.col("payload"))
    latest = F.struct("fetched_at", "payload")
    agg = valid.groupBy("company", "ds").agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.count_distinct(tup).alias("candles"),
        F.max_by(F.col("_c"), earliest).alias("first_c"),
        F.max_by(F.col("_c"), latest).alias("latest_c"),
    )
    return agg.where(F.col("candles") >= 2).select(
        "company", "ds", "fetches", "candles", "first_c", "latest_c"
    )


def known_periods(landed: DataFrame) -> DataFrame:
    """Every candle of a company and day with the time it was known from and to.

    A response decides what is known from its ``fetched_at`` on; of several fetched
    at once, the one with the greatest payload does.  A refetch with equal values
    changes nothing, and an empty or invalid one ends what was known.  ``known_to``
    is null for what still holds, which is what :func:`candle_rows` gives.
    """
    fetches = landed.groupBy("company", "ds", "fetched_at").agg(F.max("payload").alias("payload"))
    values = F.struct(*[F.col(f"_{x}").alias(x) for x in PRICE_COLUMNS])
    candle = F.when(F.col("outcome") == F.lit("ok"), values).alias("candle")
    states = classify(fetches).select("company", "ds", "fetched_at", candle)
    # A window holds the fetches of one request.
    in_order = Window.partitionBy("company", "ds").orderBy("fetched_at")
    changes = states.withColumn("before", F.lag("candle").over(in_order)).where(
        ~F.col("candle").eqNullSafe(F.col("before"))
    )
    periods = changes.withColumn("known_to", F.lead("fetched_at").over(in_order)).where(F.col("candle").isNotNull())
    return periods.select(
        "company",
        day_start_epoch(F.col("ds")).alias("timestamp"),
        F.col("fetched_at").alias("known_from"),
        "known_to",
        "candle.*",
    )


__all__ = [
    "REQUIRED_KEYS",
    "OUTCOMES",
    "latest_responses",
    "classify",
    "candle_values",
    "quarantined",
    "candle_rows",
    "known_periods",
    "response_audit",
    "revisions",
]
