"""Candle and sentiment response validation, alignment and blending on hand-built rows.

All payloads are made up for the tests, including the malformed ones.
"""

from __future__ import annotations

import json

import pytest

from marketloom.plans import candles, sentiment
from tests.builders import candle, day, epoch, make_tables, symbols, ts

REQ = day("2022-11-08")


def _landed(*payloads, company="AAPL", ds=REQ):
    return [(company, ds, ts(f"2022-11-09T00:00:{i:02d}"), p) for i, p in enumerate(payloads)]


@pytest.mark.parametrize(
    "payload,outcome",
    [
        (candle(11, 10, 9, 12, 500), "ok"),
        ('{"s":"ok","c":[11,99],"h":[12],"l":[9],"o":[10],"v":[500],"t":[1]}', "ok"),
        ('{"s":"ok","c":["11.5"],"h":[12],"l":[9],"o":[10],"v":[500],"t":[1]}', "ok"),
        ('{"s":"ok","c":[11],"h":[12],"l":[9],"o":[10],"v":[500]}', "missing_keys"),
        ('{"s":"ok","c":[],"h":[12],"l":[9],"o":[10],"v":[500],"t":[1]}', "bad_value"),
        ('{"s":"ok","c":[null],"h":[12],"l":[9],"o":[10],"v":[500],"t":[1]}', "bad_value"),
        ('{"s":"ok","c":["n/a"],"h":[12],"l":[9],"o":[10],"v":[500],"t":[1]}', "bad_value"),
        ('{"s":"no_data"}', "no_data"),
        ('{"s":"error"}', "bad_status"),
        ("{}", "bad_status"),
        ('{"s":"ok","c":[1', "bad_status"),
        ("[1, 2]", "bad_status"),
    ],
)
def test_candle_outcomes(spark, payload, outcome):
    tables = make_tables(spark, candle_responses=_landed(payload))
    (row,) = candles.candle_response_audit(spark, tables).collect()
    assert row.outcome == outcome


def test_candle_rows_use_requested_day_and_first_element(spark):
    tables = make_tables(
        spark,
        candle_responses=_landed(
            '{"s":"ok","c":["11.5",99],"h":[12],"l":[9],"o":[10],"v":[500],"t":[1]}'
        ),
    )
    (row,) = candles.candle_rows(spark, tables).collect()
    assert row.timestamp == 1667865600 and row.c == 11.5 and row.v == 500.0


def test_latest_fetch_wins_and_earlier_fetch_never_fills_in(spark):
    good = candle(11, 10, 9, 12, 500)
    tables = make_tables(spark, candle_responses=_landed(good, '{"s":"error"}'))
    assert candles.candle_rows(spark, tables).count() == 0
    audit = {r.outcome: r.latest for r in candles.candle_response_audit(spark, tables).collect()}
    assert audit == {"ok": False, "bad_status": True}


T = {"mention": 30, "positiveMention": 20, "negativeMention": 5, "positiveScore": 0.8, "negativeScore": -0.2}
R = {"mention": 10, "positiveMention": 4, "negativeMention": 3, "positiveScore": 0.4, "negativeScore": -0.6}
Z = {"mention": 0, "positiveMention": 0, "negativeMention": 0, "positiveScore": 0.0, "negativeScore": 0.0}


def _point(at, values):
    return {"atTime": at, **values}


def _sentiment(twitter, reddit, symbol="AAPL"):
    return json.dumps({"reddit": reddit, "symbol": symbol, "twitter": twitter})


def _blend(spark, payload):
    tables = make_tables(spark, sentiment_responses=_landed(payload, ds=day("2022-11-09")))
    return sentiment.sentiment_blend(spark, tables).collect()


def test_blend_both_sources(spark):
    (row,) = _blend(spark, _sentiment([_point("2022-11-08 13:00:00", T)], [_point("2022-11-08 13:00:00", R)]))
    assert (row.mention, row.positiveMention, row.negativeMention) == (40, 24, 8)
    assert row.positiveScore == 0.7000000000000001
    assert row.negativeScore == -0.30000000000000004
    assert row.twitter_reddit_ratio == 0.75
    assert row.seconds_timestamp == 1667912400


def test_blend_single_sources_and_first_repeated_time(spark):
    rows = _blend(
        spark,
        _sentiment(
            [_point("2022-11-08 13:00:00", T), _point("2022-11-08 13:00:00", R)],
            [_point("2022-11-08 14:00:00", R)],
        ),
    )
    by_time = {r.atTime: r for r in rows}
    assert by_time["2022-11-08 13:00:00"].mention == 30
    assert by_time["2022-11-08 13:00:00"].twitter_reddit_ratio == 1.0
    assert by_time["2022-11-08 14:00:00"].mention == 10
    assert by_time["2022-11-08 14:00:00"].twitter_reddit_ratio == 0.0


def test_zero_mentions_reject_the_response_but_one_source_is_copied(spark):
    assert _blend(spark, _sentiment([_point("2022-11-08 13:00:00", Z)], [_point("2022-11-08 13:00:00", Z)])) == []
    (row,) = _blend(spark, _sentiment([_point("2022-11-08 13:00:00", Z)], []))
    assert row.mention == 0 and row.twitter_reddit_ratio == 1.0


def test_times_in_one_minute_stay_two_rows(spark):
    rows = _blend(spark, _sentiment([_point("2022-11-08 13:00:45", T)], [_point("2022-11-08 13:00:00", R)]))
    assert sorted((r.atTime, r.seconds_timestamp, r.twitter_reddit_ratio) for r in rows) == [
        ("2022-11-08 13:00:00", 1667912400, 0.0),
        ("2022-11-08 13:00:45", 1667912400, 1.0),
    ]


def test_empty_lists_give_no_rows(spark):
    assert _blend(spark, _sentiment([], [])) == []


@pytest.mark.parametrize(
    "payload,outcome",
    [
        ('{"symbol":"AAPL","twitter":[]}', "no_reddit"),
        ('{"reddit":[],"twitter":[]}', "no_symbol"),
        ('{"reddit":[],"symbol":"AAPL"}', "no_twitter"),
        ('{"reddit":[],"symbol":"aapl","twitter":[]}', "wrong_symbol"),
        ('{"reddit":[{"mention":1}],"symbol":"AAPL","twitter":[]}', "bad_point"),
        ('{"error":"made-up error text"}', "no_reddit"),
        ("not json", "not_json"),
    ],
)
def test_sentiment_rejections(spark, payload, outcome):
    tables = make_tables(spark, sentiment_responses=_landed(payload))
    (row,) = sentiment.sentiment_response_audit(spark, tables).collect()
    assert row.outcome == outcome


def test_request_window_is_the_day_before(spark):
    tables = make_tables(spark, symbols=symbols("AAPL"))
    (row,) = sentiment.sentiment_requests(spark, tables, "2022-11-09", "2022-11-09").collect()
    assert (row.from_time, row.to_time) == ("2022-11-08 00:00:00", "2022-11-08 23:00:00")
    assert sentiment.sentiment_requests(spark, tables, "2022-11-09", "2022-11-08").count() == 0
    (req,) = candles.candle_requests(spark, tables, "2022-11-08", "2022-11-08").collect()
    assert req.from_ts == req.to_ts == epoch("2022-11-08")


def test_sentiment_load_is_idempotent(spark):
    payload = _sentiment([_point("2022-11-08 13:00:00", T)], [_point("2022-11-08 13:00:00", R)])
    stored = [("AAPL", 1667912400, 5, 1, 1, 0.1, -0.1, 0.5), ("AAPL", 1667912400, 5, 1, 1, 0.1, -0.1, 0.5), ("AAPL", 1, 1, 1, 1, 0.1, -0.1, 1.0)]
    tables = make_tables(spark, sentiment_responses=_landed(payload, ds=day("2022-11-09")), social_sentiments=stored)
    once = sorted(map(tuple, sentiment.sentiment_load(spark, tables).collect()))
    assert len(once) == 2 and (40 in [r[2] for r in once])
    again = make_tables(spark, sentiment_responses=_landed(payload, ds=day("2022-11-09")), social_sentiments=once)
    assert sorted(map(tuple, sentiment.sentiment_load(spark, again).collect())) == once


def test_raise_mode_fails_on_a_rejected_response(spark):
    tables = make_tables(
        spark,
        candle_responses=_landed(candle(11, 10, 9, 12, 500), company="AAPL")
        + _landed('{"s":"error"}', company="MSFT"),
        raw_daily_prices=[],
        processed_daily_prices=[],
        symbols=symbols("AAPL", "MSFT"),
        sentiment_responses=_landed("not json"),
        social_sentiments=[],
    )
    with pytest.raises(ValueError):
        candles.daily_price_load(spark, tables, on_error="raise")
    with pytest.raises(ValueError):
        sentiment.sentiment_load(spark, tables, on_error="raise")
    assert candles.daily_price_load(spark, tables).count() == 1
