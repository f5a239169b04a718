"""The daily run over lasting tables, and live bars with their context."""

from __future__ import annotations

import json

import pytest

from marketloom.operators.day_tables import DayStore
from marketloom.plans import candles, daily, live, prices, sentiment, trades
from marketloom.schemas import LANDED_RESPONSES
from marketloom.sources.tables import read_path, read_table, table_path
from marketloom.sources.watchlist import watchlist
from tests.builders import candle, day, epoch, make_tables, symbols, ts

# Made-up sentiment points; the second has a time that cannot be read.
POINT = {"mention": 4, "positiveMention": 3, "negativeMention": 1, "positiveScore": 0.5, "negativeScore": -0.5}
POSTS = {"symbol": "A", "reddit": [], "twitter": [{"atTime": "2025-05-14 10:00:30", **POINT}, {"atTime": "noon", **POINT}]}


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_daily_run_continues_from_its_stored_tables(spark, scratch):
    fetched = ts("2025-05-16T00:00:00")
    old = epoch("2025-05-14")
    tables = make_tables(
        spark,
        symbols=symbols("A", "B", untracked=("U",)),
        raw_daily_prices=[("A", old, 8.0, 1.0, 1.0, 9.0, 10.0), ("U", old, 5.0, 5.0, 5.0, 5.0, 5.0)],
        processed_daily_prices=[],
        candle_responses=[
            ("A", day("2025-05-15"), fetched, candle(10, 9, 8, 11, 20)),
            ("B", day("2025-05-15"), fetched, '{"s":"error"}'),
            ("B", day("2025-05-16"), fetched, candle(3, 3, 3, 3, 3)),
        ],
        sentiment_responses=[("A", day("2025-05-15"), fetched, json.dumps(POSTS))],
        social_sentiments=[],
    )

    def stored():
        return [_rows(daily.stored_table(spark, scratch, name)) for name in daily.SCHEMAS]

    sheet = {r.company: r for r in daily.daily_run(spark, tables, store=scratch).collect()}
    assert set(sheet) == {"A", "B"}
    a, b = sheet["A"], sheet["B"]
    assert (a.candle, a.sentiment, a.c, a.v, a.points, a.mention) == ("ok", "ok", 10.0, 20.0, 2, 8)
    assert (a.c_diff, a.v_diff) == (1 - 10 / 8, 1 - 20 / 10)
    assert (b.candle, b.sentiment, b.c, b.c_diff, b.points, b.mention) == ("bad_status", "missing", None, None, 0, 0)

    first = stored()
    assert [len(t) for t in first] == [3, 3, 2]
    assert {r.company: r for r in daily.daily_run(spark, tables, store=scratch).collect()} == sheet
    assert stored() == first
    following = {r.company: r for r in daily.daily_run(spark, tables, "2025-05-16", scratch).collect()}
    assert (following["A"].candle, following["B"].c) == ("missing", 3.0)
    assert [len(t) for t in stored()] == [4, 4, 2]


def test_changed_days_equal_a_full_computation(spark, scratch):
    """Made-up days run out of order and again: sessions are added, corrected and taken back, a company
    appears late, and old rows of the change table wait for it."""
    fetched = ts("2025-06-01T00:00:00")
    days = ["2025-05-12", "2025-05-13", "2025-05-14", "2025-05-15", "2025-05-16"]
    ok = lambda x: candle(x, x, x, x, x)
    none = '{"s":"no_data"}'
    landings = [
        (days[4], {"A": ok(5), "B": ok(6)}),
        (days[2], {"A": ok(7), "B": ok(8)}),
        (days[2], {"A": none, "B": ok(8)}),
        (days[3], {"A": ok(9), "C": ok(1)}),
        (days[1], {"A": ok(3), "B": none}),
        (days[3], {"A": ok(9), "C": ok(2)}),
    ]
    stale = [("C", epoch(d), 9.0, 9.0, 9.0, 9.0, 9.0, d, 0.0, 0.0, 0.0, 0.0, 0.0) for d in (days[0], days[4], "2025-01-01")]
    old = [("A", epoch(days[0]), 1.0, 2.0, 3.0, 4.0, 5.0), ("U", epoch(days[3]), 1.0, 1.0, 1.0, 1.0, 1.0)]
    tables = make_tables(
        spark, symbols=symbols("A", "B", "C"), raw_daily_prices=old, processed_daily_prices=stale,
        candle_responses=[], sentiment_responses=[], social_sentiments=[],
    )
    raw, processed = read_table(spark, tables, daily.RAW), read_table(spark, tables, daily.PROCESSED)
    watch = watchlist(read_table(spark, tables, "symbols"))
    changed = []
    for i, (d, answers) in enumerate(landings):
        landed = spark.createDataFrame([(c, day(d), fetched, p) for c, p in answers.items()], LANDED_RESPONSES)
        one_day = spark.createDataFrame([(day(d),)], "ds date")
        full = candles.run_daily_load(spark, landed, raw, processed, watch, f"{scratch}/full-{i}", one_day)
        raw, processed = read_path(spark, full.raw_path, daily.RAW), read_path(spark, full.processed_path, daily.PROCESSED)

        store = DayStore(spark, f"{scratch}/store")
        before = dict(store._current.get(daily.PROCESSED, {}))
        if not i:
            store.start_from(daily.RAW, table_path(tables, daily.RAW))
        daily.load_prices(spark, store, landed, watch, day(d), f"{scratch}/run-{i}", read_table(spark, tables, daily.PROCESSED))
        # Until the run is committed, readers see the tables as they were.
        if i:
            assert DayStore(spark, f"{scratch}/store")._current[daily.PROCESSED] == before
        store.commit()
        assert _rows(daily.stored_table(spark, f"{scratch}/store", daily.RAW)) == _rows(raw)
        assert _rows(daily.stored_table(spark, f"{scratch}/store", daily.PROCESSED)) == _rows(processed)
        changed.append({d for d, folder in store._current[daily.PROCESSED].items() if before.get(d) != folder})
    # Only the day itself and the sessions that follow it in some company are written.
    first = epoch(days[0]) // 86_400
    assert changed[2] == {first + 2, first + 4}
    assert changed[5] == {first + 3}


def test_loads_can_be_limited_to_days(spark):
    fetched = ts("2025-05-16T00:00:00")
    days = ["2025-05-13", "2025-05-14", "2025-05-15"]
    tables = make_tables(
        spark,
        symbols=symbols("A"),
        raw_daily_prices=[("A", epoch(d), 1.0, 1.0, 1.0, 1.0, 1.0) for d in days],
        processed_daily_prices=[],
        candle_responses=[("A", day(d), fetched, candle(9, 9, 9, 9, 9)) for d in days],
        sentiment_responses=[("A", day(d), fetched, json.dumps(POSTS)) for d in days],
        social_sentiments=[],
    )
    loaded = candles.daily_price_load(spark, tables, start=days[1], end=days[1])
    assert sorted((r.date, r.c) for r in loaded.collect()) == [(days[0], 1.0), (days[1], 9.0), (days[2], 1.0)]
    assert sentiment.sentiment_load(spark, tables, start=days[2]).count() == 2
    assert sentiment.sentiment_load(spark, tables, end="2025-05-01").count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_live_features_use_the_latest_known_rows(spark, data_dir, name):
    tables = str(data_dir / name)
    closes, posts = {}, {}
    for r in prices.daily_price_changes(spark, tables).collect():
        closes.setdefault(r.company, []).append((r.timestamp // 86_400, r.timestamp, r.c))
    for r in sentiment.sentiment_blend(spark, tables).collect():
        if r.seconds_timestamp is not None:
            values = (r.mention, r.positiveScore, r.negativeScore)
            posts.setdefault(r.company, []).append((r.seconds_timestamp, r.ds, r.atTime, values))
    bars = {(r.company, r.seconds_timestamp): r for r in trades.second_bars(spark, tables).collect()}
    got = live.live_features(spark, tables).collect()
    assert len(got) == len(bars) > 0
    for r in got:
        bar = bars[r.company, r.seconds_timestamp]
        assert (r.price, r.volume) == (bar.price, bar.volume)
        close = max((x for x in closes.get(r.company, []) if x[0] < r.seconds_timestamp // 86_400), default=None)
        assert r.prev_close == (close and close[2])
        assert r.change == (r.price / close[2] - 1 if close and close[2] else None)
        post = max((x for x in posts.get(r.company, []) if x[0] <= r.seconds_timestamp), default=None)
        assert (r.mention, r.positiveScore, r.negativeScore) == (post[3] if post else (None, None, None))
        assert r.sentiment_age == (r.seconds_timestamp - post[0] if post else None)
