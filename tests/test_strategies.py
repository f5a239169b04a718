"""The strategy backtests against plain Python walks over made-up and stored prices."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from marketloom.plans import prices, strategies
from tests.builders import epoch, make_tables


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_momentum_portfolio_equals_a_walk_over_the_weeks(spark, folder, request):
    tables = request.getfixturevalue(folder)
    close = {(r.company, r.week): r.close for r in prices.weekly_candles(spark, tables).collect() if r.close > 0}
    got = {r.week: r for r in strategies.momentum_portfolio_backtest(spark, tables).collect()}
    companies = {c for c, _ in close}
    equity = peak = None
    expected = 0
    for week in sorted({w for _, w in close}):
        last, base = week - dt.timedelta(7), week - dt.timedelta(91)
        order = sorted(
            (-(close[c, last] / close[c, base] - 1), c) for c in companies if (c, last) in close and (c, base) in close
        )
        if not order:
            continue
        expected += 1
        gains = [close[c, week] / close[c, last] - 1 if (c, week) in close else 0.0 for _, c in order]
        held = gains[: math.ceil(len(gains) / 5)]
        equity = (equity or 1.0) * (1 + sum(held) / len(held))
        peak = max(peak or equity, equity)
        r = got[week]
        assert (r.eligible, r.held) == (len(gains), len(held))
        assert _close(r.portfolio_return, sum(held) / len(held)) and _close(r.market_return, sum(gains) / len(gains))
        assert _close(r.equity, equity) and _close(r.drawdown, equity / peak - 1)
    assert len(got) == expected


def test_moving_averages_equal_a_walk_over_made_up_sessions(spark):
    start = epoch("2024-08-01")
    rows = []
    for company, wave in (("A", 9.0), ("B", 23.0)):
        rows += [
            (company, start + i * 86_400, 50 + 10 * math.sin(i / wave) + i / 40, 1.0, 1.0, 1.0, 1.0) for i in range(260)
        ]
    # Too short for a test period.
    rows += [("C", start + i * 86_400, 5.0, 1.0, 1.0, 1.0, 1.0) for i in range(120)]
    tables = make_tables(spark, raw_daily_prices=rows)
    got = strategies.moving_average_experiments(spark, tables).collect()
    assert len(got) == 18 and {r.company for r in got} == {"A", "B"}

    closes = defaultdict(list)
    for company, stamp, c, *_ in rows:
        closes[company].append((stamp, c))
    for r in got:
        c = [x for _, x in closes[r.company]]
        returns = {"train": 1.0, "test": 1.0, "all": 1.0}
        for i in range(100, len(c)):
            part = "test" if closes[r.company][i][0] >= epoch("2025-01-01") else "train"
            if sum(c[i - r.short : i]) / r.short > sum(c[i - r.long : i]) / r.long * (1 + 1e-9):
                returns[part] *= c[i] / c[i - 1]
            if part == "test":
                returns["all"] *= c[i] / c[i - 1]
        assert _close(r.train_return, returns["train"] - 1) and _close(r.test_return, returns["test"] - 1)
        assert _close(r.buy_hold_return, returns["all"] - 1)
    for company in "AB":
        rules = [r for r in got if r.company == company]
        best = max(rules, key=lambda r: (round(r.train_return, 9), -r.short, -r.long))
        assert [r for r in rules if r.chosen] == [best]
