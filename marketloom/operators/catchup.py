"""The daily price job replayed once per day over a range, computed in one pass.

A catch-up schedule runs the daily job for each day ``e`` of a range in
order.  Run ``e`` clears the tracked companies' raw rows at ``e``'s midnight,
appends ``e``'s candles, recomputes the changes over the whole raw table and
then deletes every processed row whose company and whose timestamp each occur
among the recomputed rows before inserting them.

Rewriting both tables once per day costs one full pass per day.  The final
state can instead be derived directly, because each raw key changes at most
once during the replay: a key ``(company, ts)`` holds its stored rows before
run ``day(ts)`` and, from that run on, the candle of that day (plus the
stored rows if the company is not tracked, since only tracked rows are
cleared).  So every key is kept (clean, single-valued) on at most two runs
intervals, ``[lo, t* - 1]`` and ``[t*, hi]``, and the sets of companies and
timestamps of each run's recomputed rows are unions of such intervals, held
as two numbers per company and per timestamp.  From these:

* keys kept at the last run get the last run's change rows;
* keys kept only before their own day were last inserted at run ``t* - 1``;
  their previous session at that run is already final, so their change rows
  are computed against the final rows before them, and they survive unless a
  later run deletes them;
* stored processed rows survive unless some run deletes them.

A row survives when no run in its window has both its company and its
timestamp among the recomputed rows, which is an interval test.  The result
equals replaying the runs one by one (``tests`` compare the two).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.times import date_text, epoch_to_date
from marketloom.operators.prices import PROCESSED_COLUMNS, SMALLEST_NORMAL, price_changes
from marketloom.schemas import PRICE_COLUMNS

def _value() -> Column:
    return F.struct(*[F.col(x) for x in PRICE_COLUMNS])


def _day(ts: Column) -> Column:
    return F.unix_date(epoch_to_date(ts))


def _phase_stats(rows: DataFrame, flag: str, tag: str) -> list[Column]:
    mine = F.col(flag)
    lo = F.min(F.when(mine, _value()))
    hi = F.max(F.when(mine, _value()))
    n = F.count(F.when(mine, 1))
    return [lo.alias(f"{tag}_lo"), hi.alias(f"{tag}_hi"), n.alias(f"{tag}_n")]


def _kept(tag: str) -> Column:
    lo, hi = F.col(f"{tag}_lo"), F.col(f"{tag}_hi")
    ok = (F.col(f"{tag}_n") > 0) & lo.eqNullSafe(hi)
    for x in PRICE_COLUMNS:
        ok = ok & lo[x].isNotNull()
    return ok


def _killed(a_x, b_x, a_t, b_t, start, hi) -> Column:
    """Some run in ``[start, hi]`` lies in both ``[lo, a_x] u [b_x, hi]`` and
    ``[lo, a_t] u [b_t, hi]`` (empty parts have ``a < lo`` or ``b > hi``)."""
    return (
        (start <= F.least(a_x, a_t))
        | (F.greatest(b_t, start) <= F.least(a_x, hi))
        | (F.greatest(b_x, start) <= F.least(a_t, hi))
        | (F.greatest(b_x, b_t, start) <= hi)
    )


def replay_final_state(
    raw: DataFrame,
    processed: DataFrame,
    candles: DataFrame,
    watch: DataFrame,
    lo: int,
    hi: int,
) -> tuple[DataFrame, DataFrame]:
    """Raw and processed tables after daily runs ``lo..hi`` (unix day numbers).

    ``candles`` holds the typed rows of each day's latest valid responses.
    """
    tracked = watch.select("company").distinct().withColumn("_tracked", F.lit(True))
    stored = raw.join(tracked, "company", "left").withColumn(
        "_in_range", (_day(F.col("timestamp")) >= lo) & (_day(F.col("timestamp")) <= hi)
    )
    midnight = F.col("timestamp") == _day(F.col("timestamp")).cast("long") * F.lit(86400)
    cleared = F.coalesce(F.col("_tracked"), F.lit(False)) & F.col("_in_range") & midnight
    stored = stored.select(
        "company",
        "timestamp",
        *PRICE_COLUMNS,
        F.when(cleared, _day(F.col("timestamp"))).alias("t_clear"),
        F.lit(None).cast("int").alias("t_add"),
        F.lit(True).alias("in_a"),
        (~cleared).alias("in_b"),
    )
    new = candles.select(
        "company",
        "timestamp",
        *PRICE_COLUMNS,
        F.lit(None).cast("int").alias("t_clear"),
        _day(F.col("timestamp")).alias("t_add"),
        F.lit(False).alias("in_a"),
        F.lit(True).alias("in_b"),
    )
    rows = stored.unionByName(new)
    final_raw = rows.where(
        F.col("t_add").isNotNull() | F.col("t_clear").isNull()
    ).select("company", "timestamp", *PRICE_COLUMNS)

    keys = rows.groupBy("company", "timestamp").agg(
        F.max("t_clear").alias("t_clear"),
        F.max("t_add").alias("t_add"),
        *_phase_stats(rows, "in_a", "a"),
        *_phase_stats(rows, "in_b", "b"),
    )
    t_star = F.coalesce(F.col("t_clear"), F.col("t_add"))
    keys = keys.withColumn("t_star", t_star)
    single = F.col("t_star").isNull()
    kept_a, kept_b = _kept("a"), _kept("b")
    keys = keys.withColumns(
        {
            "final": F.when(single, kept_a).otherwise(kept_b),
            "stale": ~single & kept_a & ~kept_b & (F.col("t_star") > lo),
            "a_end": F.when(single & kept_a, F.lit(hi))
            .when(~single & kept_a & (F.col("t_star") > lo), F.col("t_star") - 1)
            .otherwise(F.lit(lo - 1)),
            "b_start": F.when(single & kept_a, F.lit(lo))
            .when(~single & kept_b, F.col("t_star"))
            .otherwise(F.lit(hi + 1)),
        }
    )
    by_company = keys.groupBy("company").agg(
        F.max("a_end").alias("a_x"), F.min("b_start").alias("b_x")
    )
    by_stamp = keys.groupBy("timestamp").agg(
        F.max("a_end").alias("a_t"), F.min("b_start").alias("b_t")
    )

    final_rows = keys.where(F.col("final")).select(
        "company",
        "timestamp",
        *[F.when(single, F.col(f"a_lo.{x}")).otherwise(F.col(f"b_lo.{x}")).alias(x) for x in PRICE_COLUMNS],
    )
    fresh = price_changes(final_rows, on_missing="tiny")

    # Rows last inserted before their own day: changes against the final rows
    # before them, kept unless a later run deletes them.
    stale = keys.where(F.col("stale")).select(
        "company", "timestamp", "t_star", *[F.col(f"a_lo.{x}").alias(x) for x in PRICE_COLUMNS]
    )
    both = final_rows.withColumn("t_star", F.lit(None).cast("int")).withColumn(
        "_final", F.lit(True)
    ).unionByName(stale.withColumn("_final", F.lit(False)))
    before = Window.partitionBy("company").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev = {
        f"_p_{x}": F.coalesce(F.last(F.when(F.col("_final"), F.col(x)), ignorenulls=True).over(before), F.lit(0.0))
        for x in PRICE_COLUMNS
    }
    stale_rows = both.withColumns(prev).where(~F.col("_final"))
    stale_rows = stale_rows.join(by_company, "company").join(by_stamp, "timestamp")
    stale_rows = stale_rows.where(
        ~_killed(F.col("a_x"), F.col("b_x"), F.col("a_t"), F.col("b_t"), F.col("t_star"), F.lit(hi))
    )
    stale_out = stale_rows.select(
        "company",
        "timestamp",
        *PRICE_COLUMNS,
        date_text(epoch_to_date(F.col("timestamp"))).alias("date"),
        *[
            (F.lit(1.0) - F.col(x) / (F.col(f"_p_{x}") + F.lit(SMALLEST_NORMAL))).alias(f"{x}_diff")
            for x in PRICE_COLUMNS
        ],
    )

    # Stored processed rows no run deletes.
    old = processed.join(by_company, "company", "left").join(by_stamp, "timestamp", "left")
    never = F.lit(lo - 1)
    after = F.lit(hi + 1)
    old = old.where(
        ~_killed(
            F.coalesce(F.col("a_x"), never),
            F.coalesce(F.col("b_x"), after),
            F.coalesce(F.col("a_t"), never),
            F.coalesce(F.col("b_t"), after),
            F.lit(lo),
            F.lit(hi),
        )
    ).select(*PROCESSED_COLUMNS)
    return final_raw, old.unionByName(fresh).unionByName(stale_out.select(*PROCESSED_COLUMNS))
