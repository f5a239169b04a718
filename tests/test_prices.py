"""Price changes, cleaning rules and price analytics on hand-built rows."""

from __future__ import annotations

import math

from marketloom.plans import prices
from tests.builders import epoch, make_tables


def _raw(company, days_and_close):
    return [(company, epoch(d), c, c, c, c, c) for d, c in days_and_close]


def test_changes_keep_stored_sign_and_divisor(spark):
    closes = [100.0, 110.0, 99.0, 0.0, 0.0, 2.0, 0.0, 4.0]
    days = [f"2024-01-{i + 1:02d}" for i in range(len(closes))]
    tables = make_tables(spark, raw_daily_prices=_raw("AAA", zip(days, closes)))
    rows = prices.daily_price_changes(spark, tables).orderBy("timestamp").collect()
    got = [r.c_diff for r in rows]
    assert got[0] == -math.inf
    assert got[1] == -0.10000000000000009
    assert got[2] == 0.09999999999999998
    assert got[3] == 1.0 and got[4] == 1.0
    assert got[5] == -8.98846567431158e307
    assert got[6] == 1.0
    assert got[7] == -math.inf
    assert rows[0].date == "2024-01-01"


def test_null_mode_gives_null_without_usable_previous(spark):
    tables = make_tables(spark, raw_daily_prices=_raw("AAA", [("2024-01-01", 100.0), ("2024-01-02", 0.0), ("2024-01-03", 5.0), ("2024-01-04", 10.0)]))
    got = [r.c_diff for r in prices.daily_price_changes_null_mode(spark, tables).orderBy("timestamp").collect()]
    assert got == [None, 1.0, None, -1.0]


def test_repeats_count_once_and_conflicts_and_nulls_are_left_out(spark):
    raw = _raw("AAA", [("2024-01-01", 10.0), ("2024-01-01", 10.0), ("2024-01-02", 11.0), ("2024-01-03", 12.0)])
    raw.append(("AAA", epoch("2024-01-02"), 11.5, 11.0, 11.0, 11.0, 11.0))  # corrected close: conflict
    raw.append(("BBB", epoch("2024-01-01"), 5.0, None, 5.0, 5.0, 5.0))  # null open
    tables = make_tables(spark, raw_daily_prices=raw)
    rows = prices.daily_price_changes(spark, tables).orderBy("timestamp").collect()
    assert [(r.company, r.timestamp) for r in rows] == [("AAA", epoch("2024-01-01")), ("AAA", epoch("2024-01-03"))]
    # Gaps are not filled: the third session looks back to the first.
    assert rows[1].c_diff == 1.0 - 12.0 / 10.0
    q = {(r.timestamp, r.reason, r.copies) for r in prices.raw_price_quarantine(spark, tables).collect()}
    assert q == {(epoch("2024-01-02"), "conflict", 1), (epoch("2024-01-01"), "null_value", 1)}


def test_weekly_candles_and_gaps(spark):
    raw = []
    for d, (o, h, l, c, v) in {
        "2024-01-08": (10, 12, 9, 11, 100),  # Monday
        "2024-01-10": (11, 15, 10, 14, 50),
        "2024-01-12": (14, 14, 8, 9, 25),  # Friday
        "2024-01-16": (9, 10, 9, 10, 10),  # Tuesday: Monday missing
    }.items():
        raw.append(("AAA", epoch(d), float(c), float(o), float(l), float(h), float(v)))
    tables = make_tables(spark, raw_daily_prices=raw)
    weeks = {r.week.isoformat(): r for r in prices.weekly_candles(spark, tables).collect()}
    w = weeks["2024-01-08"]
    assert (w.open, w.high, w.low, w.close, w.volume, w.sessions) == (10.0, 15.0, 8.0, 9.0, 175.0, 3)
    gaps = {(r.date.isoformat(), r.missing_weekdays) for r in prices.candle_gaps(spark, tables).collect()}
    assert gaps == {("2024-01-10", 1), ("2024-01-12", 1), ("2024-01-16", 1)}


def test_correlation_blocks_agree_with_one_block(spark, tables):
    from pyspark.sql import functions as F

    from marketloom.operators import correlation, prices as price_ops
    from marketloom.sources.tables import read_table

    rets = price_ops.with_returns(price_ops.kept_prices(read_table(spark, tables, "raw_daily_prices")))
    rets = rets.where(F.col("ret").isNotNull()).select("company", "timestamp", "ret")
    one = {(r.company_a, r.company_b): (r.sessions, r.corr) for r in correlation.pairwise_correlation(rets, 60).collect()}
    many = {(r.company_a, r.company_b): (r.sessions, r.corr) for r in correlation.pairwise_correlation(rets, 60, block=2).collect()}
    assert one.keys() == many.keys() and len(one) >= 10
    for k, (n, c) in one.items():
        assert many[k][0] == n
        assert (c is None and many[k][1] is None) or abs(c - many[k][1]) <= 1e-9
