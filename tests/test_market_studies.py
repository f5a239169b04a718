"""Studies over stored and landed data, each against a plain Python version."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketloom.operators import candles
from marketloom.plans import live, prices, sentiment, trades
from marketloom.plans.candles import candle_history_as_known, candle_rows
from marketloom.sources.tables import read_table
from tests.builders import candle, day, epoch, frame, make_tables, symbols, ts

DAY = 86_400


def _kept(spark, tables):
    return prices.prices.kept_prices(read_table(spark, tables, "raw_daily_prices")).collect()


def test_candle_history_of_made_up_fetches(spark):
    """Equal refetches, a correction, an empty answer and a return; two responses at one moment."""
    first, other = candle(1.0, 1.0, 1.0, 1.0, 5.0), candle(2.0, 1.0, 1.0, 1.0, 5.0)
    payloads = [first, candle("1.0", 1, 1, 1, 5, t=9), other, '{"s":"no_data"}', "{}", other, first]
    moments = [ts(f"2025-05-02T0{i}:00:00") for i in range(7)]
    rows = [("A", day("2025-05-01"), m, p) for m, p in zip(moments, payloads)]
    rows += [rows[2], ("A", day("2025-05-01"), moments[6], "~ not json"), ("B", day("2025-05-01"), moments[0], "{}")]
    periods = candle_history_as_known(spark, make_tables(spark, candle_responses=rows)).orderBy("known_from").collect()
    hour = lambda t: t and t.hour
    assert [(r.company, r.timestamp, hour(r.known_from), hour(r.known_to), r.c) for r in periods] == [
        ("A", epoch("2025-05-01"), 0, 2, 1.0),
        ("A", epoch("2025-05-01"), 2, 3, 2.0),
        # The greatest payload decides at six o'clock: made-up text that is no JSON.
        ("A", epoch("2025-05-01"), 5, 6, 2.0),
    ]


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_candle_history_agrees_with_the_rows_known_at_any_time(spark, folder, request):
    tables = request.getfixturevalue(folder)
    periods = candle_history_as_known(spark, tables).collect()
    landed = read_table(spark, tables, "candle_responses")
    values = ["company", "timestamp", "c", "o", "l", "h", "v"]
    times = sorted({r.known_from for r in periods})
    for moment in [times[len(times) // 4], times[len(times) // 2], None]:
        known = candles.candle_rows(landed.where(F.col("fetched_at") <= moment)) if moment else candle_rows(spark, tables)
        held = [
            r for r in periods
            if (r.known_to is None if moment is None else r.known_from <= moment and (r.known_to is None or r.known_to > moment))
        ]
        assert sorted(tuple(r[v] for v in values) for r in held) == sorted(tuple(r[v] for v in values) for r in known.collect())


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_market_breadth_equals_a_walk_over_the_minutes(spark, folder, request):
    _check_breadth(spark, request.getfixturevalue(folder))


def test_market_breadth_over_midnight(spark):
    """Made up: a session ends between two minutes; one company has no close, one a close of 0."""
    start = epoch("2025-06-02") + DAY - 120
    told = [(0, "A", 10.0), (0, "B", 5.0), (1, "C", 1.0), (2, "B", 5.0), (9, "D", 3.0)]
    frames = [(i, ts("2025-06-03T00:00:00"), frame((c, p, (start + 60 * m) * 1000, 1.0))) for i, (m, c, p) in enumerate(told)]
    closes = [("A", "2025-06-01", 8.0), ("A", "2025-06-02", 10.0), ("B", "2025-06-02", 4.0), ("D", "2025-05-30", 0.0)]
    raw = [(c, epoch(d), x, x, x, x, x) for c, d, x in closes]
    tables = make_tables(spark, symbols=symbols("A", "B", "C", "D"), raw_daily_prices=raw, trade_frames=frames)
    _check_breadth(spark, tables)
    rows = live.live_market_breadth(spark, tables).orderBy("minute").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 1, 0, 0.25), (1, 1, 0, 0.25), (2, 1, 0, 0.125), (2, 1, 0, 0.125)]


def _check_breadth(spark, tables):
    closes = defaultdict(list)
    for r in _kept(spark, tables):
        closes[r.company].append((r.timestamp // DAY, r.c))
    bars = defaultdict(dict)
    for r in trades.minute_bars(spark, tables).collect():
        bars[r.minute][r.company] = r.close
    got = {r.minute: r for r in live.live_market_breadth(spark, tables).collect()}
    assert set(got) == set(bars)
    latest = {}
    for minute in sorted(bars):
        latest.update(bars[minute])
        before = {c: max((x for x in closes[c] if x[0] < minute // DAY), default=(0, 0.0))[1] for c in latest}
        changes = [price / before[c] - 1 for c, price in latest.items() if before[c] > 0]
        r = got[minute]
        assert (r.companies, r.advancers, r.decliners) == (
            len(changes), sum(x > 0 for x in changes), sum(x < 0 for x in changes)
        )
        assert r.mean_change == (pytest.approx(statistics.fmean(changes), rel=1e-9, abs=1e-12) if changes else None)
