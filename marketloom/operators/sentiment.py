"""Landed social-sentiment responses: validation, flattening, alignment, blend.

A response is ``{"reddit":[point..],"symbol":"..","twitter":[point..]}`` where a
point carries ``atTime`` text, three integer mention counts and two scores.
Validation rules, in order, first failure wins: ``not_json``, ``no_reddit``,
``no_symbol``, ``no_twitter``, ``wrong_symbol`` (exact, case-sensitive),
``bad_point`` (a point without text time, integer mentions or numeric
scores), ``zero_mentions`` (a time present in both sources with zero mentions
in both, after keeping the first point per repeated time), else ``ok``.

Points are flattened with ``posexplode`` and the two sources are aligned on
the exact ``atTime`` text by one aggregation per (company, ds, atTime) that
picks each source's first point.  After the latest response of each
(company, ds) has been chosen, the data is already clustered by
(company, ds), so flattening, alignment and blending add no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.decode import has_key, object_keys
from marketloom.functions.times import text_time_minute_epoch
from marketloom.schemas import NUMBERS_ONLY, SENTIMENT_PAYLOAD

SOURCES = ["twitter", "reddit"]
MENTIONS = ["mention", "positiveMention", "negativeMention"]
SCORES = ["positiveScore", "negativeScore"]
POINT_FIELDS = ["atTime", *MENTIONS, *SCORES]

# A point's time that is not text; once decoded, a number looks like text.
UNTEXTUAL_TIME = r'"atTime"\s*:\s*[^"\s]'

# Outcomes that still allow the points to be read (only the blend rejects
# zero-mention times).
READABLE = ["ok", "zero_mentions"]


def _point_ok(p: Column) -> Column:
    ok = p.isNotNull() & p["atTime"].isNotNull()
    for f in MENTIONS + SCORES:
        ok = ok & p[f].isNotNull()
    return ok


def _is_first(arr: Column, x: Column, i: Column) -> Column:
    """True when no earlier element of ``arr`` has the same atTime as ``x``."""
    earlier = F.slice(arr, F.lit(1), i)
    return ~F.exists(earlier, lambda z: z["atTime"] == x["atTime"])


def _first_points(arr: Column) -> Column:
    """The list without points whose atTime already occurred earlier in it."""
    return F.filter(arr, lambda x, i: _is_first(arr, x, i))


def _zero_mentions(tw_first: Column, rd_first: Column) -> Column:
    """Some atTime has first points in both lists with zero mentions in both.

    Evaluated within the row from the two de-duplicated lists, so the check
    needs no shuffle; its cost is quadratic in the points of one response
    (hourly points, a few dozen per source).
    """
    def rd_zero(x):
        return F.exists(rd_first, lambda y: (y["atTime"] == x["atTime"]) & (y["mention"] == F.lit(0)))

    return F.coalesce(
        F.exists(tw_first, lambda x: (x["mention"] == F.lit(0)) & rd_zero(x)), F.lit(False)
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``twitter_points``, ``reddit_points`` and the decoded ``_body``."""
    keys = object_keys(F.col("payload"))
    df = responses.withColumns(
        {"_keys": keys, "_body": F.from_json(F.col("payload"), SENTIMENT_PAYLOAD, NUMBERS_ONLY)}
    )
    df = df.withColumns(
        {"_tw1": _first_points(F.col("_body.twitter")), "_rd1": _first_points(F.col("_body.reddit"))}
    )
    is_obj = F.col("_keys").isNotNull()
    tw, rd = F.col("_body.twitter"), F.col("_body.reddit")
    points_ok = F.coalesce(F.forall(tw, _point_ok), F.lit(False)) & F.coalesce(
        F.forall(rd, _point_ok), F.lit(False)
    )
    outcome = (
        F.when(~is_obj, F.lit("not_json"))
        .when(~has_key(F.col("_keys"), "reddit"), F.lit("no_reddit"))
        .when(~has_key(F.col("_keys"), "symbol"), F.lit("no_symbol"))
        .when(~has_key(F.col("_keys"), "twitter"), F.lit("no_twitter"))
        .when(~F.col("_body.symbol").eqNullSafe(F.col("company")), F.lit("wrong_symbol"))
        .when(~points_ok | F.col("payload").rlike(UNTEXTUAL_TIME), F.lit("bad_point"))
        .when(_zero_mentions(F.col("_tw1"), F.col("_rd1")), F.lit("zero_mentions"))
        .otherwise(F.lit("ok"))
    )

    def count(arr: Column) -> Column:
        return F.when(is_obj, F.coalesce(F.size(arr), F.lit(0))).otherwise(F.lit(0))

    return df.withColumns(
        {
            "outcome": outcome,
            "twitter_points": count(tw).cast("long"),
            "reddit_points": count(rd).cast("long"),
        }
    ).drop("_keys", "_tw1", "_rd1")


def flatten_points(classified: DataFrame, keys: list[str], outcomes: list[str] | None = None) -> DataFrame:
    """One row per list element of both sources: ``keys``, source, pos and fields.

    Both lists are exploded by one generator, and only responses whose
    outcome is in ``outcomes`` (all when None) contribute.  Guarding the
    generator's input instead of filtering rows keeps the decoded payload
    from being recomputed inside a pushed-down filter.
    """
    def tag(source: str):
        return lambda p, i: F.struct(F.lit(source).alias("source"), i.alias("pos"), p.alias("p"))

    tagged = [F.transform(F.coalesce(F.col(f"_body.{s}"), F.array()), tag(s)) for s in SOURCES]
    both = F.concat(*tagged)
    if outcomes is not None:
        both = F.when(F.col("outcome").isin(*outcomes), both)
    exploded = classified.select(*keys, F.explode(both).alias("e"))
    return exploded.select(
        *keys,
        F.col("e.source").alias("source"),
        F.col("e.pos").alias("pos"),
        *[F.col(f"e.p.{f}").alias(f) for f in POINT_FIELDS],
    )


def first_points(points: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first point (lowest position) of each repeated atTime per source."""
    value = F.struct(*[F.col(f) for f in [*MENTIONS, *SCORES]])
    agg = points.groupBy(*keys, "source", "atTime").agg(
        F.min_by(F.struct(F.col("pos"), value.alias("v")), F.col("pos")).alias("m")
    )
    return agg.select(
        *keys,
        "source",
        F.col("m.pos").cast("int").alias("pos"),
        "atTime",
        *[F.col(f"m.v.{f}").alias(f) for f in [*MENTIONS, *SCORES]],
    )


def align(points: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct atTime text with each source's first point (or NULL)."""
    value = F.struct(*[F.col(f) for f in [*MENTIONS, *SCORES]])
    cols = []
    for source in SOURCES:
        mine = F.col("source") == F.lit(source)
        cols.append(F.min_by(F.when(mine, value), F.when(mine, F.col("pos"))).alias(source))
    return points.groupBy(*keys, "atTime").agg(*cols)


def blend(aligned: DataFrame) -> DataFrame:
    """Mention-weighted blend of the aligned points.

    Both sources: ``r = tw.mention / (tw.mention + rd.mention)``, each score is
    ``tw * r + rd * (1 - r)`` and the counts add.  One source: its values,
    with ratio 1.0 for Twitter only and 0.0 for Reddit only.
    """
    tw, rd = F.col("twitter"), F.col("reddit")
    both = tw.isNotNull() & rd.isNotNull()
    r = F.try_divide(
        tw["mention"].cast("double"), (tw["mention"] + rd["mention"]).cast("double")
    )
    out = {}
    for f in MENTIONS:
        out[f] = F.when(both, tw[f] + rd[f]).when(tw.isNotNull(), tw[f]).otherwise(rd[f])
    for f in SCORES:
        mixed = tw[f] * r + rd[f] * (F.lit(1.0) - r)
        out[f] = F.when(both, mixed).when(tw.isNotNull(), tw[f]).otherwise(rd[f])
    out["twitter_reddit_ratio"] = (
        F.when(both, r).when(tw.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    )
    out["seconds_timestamp"] = text_time_minute_epoch(F.col("atTime"))
    return aligned.withColumns(out)


BLEND_COLUMNS = [
    "ds",
    "atTime",
    "company",
    "seconds_timestamp",
    *MENTIONS,
    *SCORES,
    "twitter_reddit_ratio",
]

STORED_COLUMNS = ["company", "seconds_timestamp", *MENTIONS, *SCORES, "twitter_reddit_ratio"]


def latest_classified(landed: DataFrame) -> DataFrame:
    """Latest response per (company, ds), classified."""
    from marketloom.operators.candles import latest_responses

    return classify(latest_responses(landed))


def usable_points(landed: DataFrame) -> DataFrame:
    """First points of the readable latest responses."""
    points = flatten_points(latest_classified(landed), ["company", "ds"], READABLE)
    return first_points(points, ["company", "ds"])


def alignment(landed: DataFrame) -> DataFrame:
    """Which sources hold each exact atTime text of the readable latest responses."""
    aligned = align(usable_points(landed), ["company", "ds"])
    return aligned.select(
        "company",
        "ds",
        "atTime",
        F.col("twitter").isNotNull().alias("in_twitter"),
        F.col("reddit").isNotNull().alias("in_reddit"),
    )


def blend_accepted(classified: DataFrame) -> DataFrame:
    """Blended rows of classified latest responses that pass every rule."""
    points = flatten_points(classified, ["company", "ds"], ["ok"])
    return blend(align(points, ["company", "ds"])).select(*BLEND_COLUMNS)


def blended(landed: DataFrame) -> DataFrame:
    """Blended rows of the latest responses that pass every rule."""
    return blend_accepted(latest_classified(landed))


def response_audit(landed: DataFrame) -> DataFrame:
    """Every distinct landed row with copies, outcome, point counts and latest flag."""
    from marketloom.operators.candles import latest_responses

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
        "outcome",
        "twitter_points",
        "reddit_points",
        F.coalesce(F.col("latest"), F.lit(False)).alias("latest"),
    )
