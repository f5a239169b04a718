"""The one-pass catch-up replay equals running the daily load day by day.

Rows are made up for the test: tracked and untracked companies, a day whose
responses say no_data, a rejected response, a stored null row, a stored
conflict and stale processed rows.
"""

from __future__ import annotations

from marketloom.plans import candles
from tests.builders import candle, day, epoch, make_tables, symbols, ts
from tests.compare import _close, normalize


def _price(company, d, c):
    return (company, epoch(d), c, c, c, c, 100.0)


def test_one_pass_replay_equals_day_by_day(spark):
    raw = [
        _price("A", "2025-04-28", 10.0),
        _price("A", "2025-04-29", 11.0),
        _price("A", "2025-05-01", 12.0),  # replaced by the landed candle
        _price("A", "2025-05-02", 13.0),  # that day's response is no_data: cleared for good
        _price("B", "2025-05-01", 20.0),
        ("B", epoch("2025-05-02"), 21.0, None, 21.0, 21.0, 1.0),  # null open
        _price("X", "2025-05-01", 30.0),  # untracked: never cleared
        _price("X", "2025-05-02", 31.0),
        ("X", epoch("2025-05-02"), 31.5, 31.0, 31.0, 31.0, 100.0),  # conflict
        _price("C", "2025-05-02", 7.0),  # tracked, only session on a landed day
    ]
    landed = [
        ("A", day("2025-05-01"), ts("2025-05-02T00:10:00"), candle(12.5, 12.0, 11.0, 13.0, 500)),
        ("A", day("2025-05-02"), ts("2025-05-03T00:10:00"), '{"s":"no_data"}'),
        ("B", day("2025-05-01"), ts("2025-05-02T00:10:00"), '{"s":"error"}'),
        ("B", day("2025-05-03"), ts("2025-05-04T00:10:00"), candle(22.0, 21.0, 20.0, 23.0, 300)),
        ("X", day("2025-05-03"), ts("2025-05-04T00:10:00"), candle(32.0, 31.0, 30.0, 33.0, 100)),
        ("C", day("2025-05-03"), ts("2025-05-04T00:10:00"), '{"s":"no_data"}'),
    ]
    processed = [
        ("A", epoch("2025-04-28"), 1.0, 1.0, 1.0, 1.0, 1.0, "2025-04-28", 0.0, 0.0, 0.0, 0.0, 0.0),
        ("A", epoch("2025-04-15"), 1.0, 1.0, 1.0, 1.0, 1.0, "2025-04-15", 0.0, 0.0, 0.0, 0.0, 0.0),
        ("Z", epoch("2025-05-01"), 1.0, 1.0, 1.0, 1.0, 1.0, "2025-05-01", 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    tables = make_tables(
        spark,
        symbols=symbols("A", "B", "C", untracked=("X",)),
        raw_daily_prices=raw,
        candle_responses=landed,
        processed_daily_prices=processed,
    )
    one_pass = normalize([tuple(r) for r in candles.daily_catchup_replay(spark, tables).collect()])
    stepwise = normalize([tuple(r) for r in candles.replay_days_in_order(spark, tables).collect()])
    assert len(one_pass) == len(stepwise)
    assert all(_close(a, b) for a, b in zip(one_pass, stepwise))
