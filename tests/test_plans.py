"""Physical plans keep the work in the JVM and shuffle only where needed."""

from __future__ import annotations

import re

import pytest

from marketloom.plans import candles, prices, sentiment, trades


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The executed plan after adaptive re-planning."""
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        prices.daily_price_changes,
        prices.rolling_volatility,
        candles.candle_rows,
        candles.candle_response_audit,
        sentiment.sentiment_blend,
        trades.second_bars,
        trades.minute_bars,
        trades.feed_latency,
    ],
)
def test_no_python_evaluation(spark, tables, job):
    text = plan_text(job(spark, tables))
    assert "BatchEvalPython" not in text
    assert "ArrowEvalPython" not in text


def test_change_columns_share_one_window(spark, tables):
    # Five lags on one window spec: one Window operator.  The plan has two
    # exchanges: cleaning combines repeated rows map-side before its shuffle
    # on (company, timestamp), then the window shuffles the clean rows by
    # company.
    text = final_plan(prices.daily_price_changes(spark, tables))
    assert len(re.findall(r"\bWindow \[", text)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 2


def test_sentiment_blend_shuffles_once(spark, tables):
    # After the latest-response aggregation the rows are clustered by
    # (company, ds): flattening, alignment and blending add no exchange.
    text = final_plan(sentiment.sentiment_blend(spark, tables))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1


@pytest.mark.parametrize("job", [trades.second_bars, trades.minute_bars, trades.arrival_order_conflicts])
def test_bars_shuffle_no_payload_and_do_not_sort(spark, tables, job):
    text = final_plan(job(spark, tables))
    assert "SortAggregate" not in text
    details = job(spark, tables)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffles = [part for part in details.split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]
    assert shuffles and not any("payload" in part for part in shuffles)


def test_scan_reads_only_needed_columns(spark, tables):
    df = trades.second_bars(spark, tables)
    text = df._jdf.queryExecution().executedPlan().toString()
    symbols_scan = [line for line in text.splitlines() if "symbols" in line and "FileScan" in line]
    assert symbols_scan, text
    assert all("name" not in line.split("ReadSchema")[-1] for line in symbols_scan)
    assert any("PushedFilters: [IsNotNull(tracked), EqualTo(tracked,true)" in line for line in symbols_scan)
