"""Paper trading on the minute stream against a plain walk over its bars; the frames of the second test are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from marketloom.schemas import TRADE_FRAMES
from marketloom.sources.tables import read_table
from marketloom.sources.watchlist import watchlist
from marketloom.streaming import minutes, paper_trading
from marketloom.streaming.frames import read_frames_stream
from tests.builders import frame, ts

START = 1748858400  # 2025-06-02 10:00 UTC


def _run(spark, watch, folder, threshold, max_files=1):
    frames = read_frames_stream(spark, f"{folder}/in", max_files=max_files)
    minutes.run_minute_bars_stream(
        spark, frames, watch, f"{folder}/out", threshold=threshold, follow=paper_trading.revise_ledger
    ).awaitTermination()
    return sorted(tuple(r) for r in paper_trading.ledger(spark, f"{folder}/out").collect())


def _plain_ledger(bars, threshold):
    out, last, position = [], {}, {}
    for r in sorted(bars, key=lambda r: (r.company, r.minute)):
        before, last[r.company] = last.get(r.company), r.close
        if r.company in position:
            minute, price = position[r.company]
            gain = r.close / price - 1
            if gain >= 0.02 or gain <= -0.02:
                out.append((r.company, minute, price, r.minute, r.close, gain))
                del position[r.company]
        elif before and r.close > 0 and r.close / before - 1 <= -threshold:
            position[r.company] = (r.minute, r.close)
    return sorted(out + [(c, *bought, None, None, None) for c, bought in position.items()])


def test_ledger_does_not_depend_on_files(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    watch = watchlist(read_table(spark, tables, "symbols"))
    feed = read_table(spark, tables, "trade_frames")
    results = []
    for parts in (feed.coalesce(1), feed.repartition(3, "frame_seq")):
        folder = tempfile.mkdtemp(prefix="feed-")
        parts.write.parquet(f"{folder}/in")
        results.append(_run(spark, watch, folder, 0.002))
    built = [r for r in minutes.minute_bars(spark, f"{folder}/out").collect() if r.closed]
    assert results[0] == _plain_ledger(built, 0.002)
    assert len(results[0]) > 3
    assert results[0] == results[1]


def test_open_positions_survive_a_restart_and_older_trades_revise_them(spark):
    """A fall and a later rebound; then an older trade lands that sold the position earlier."""
    watch = spark.createDataFrame([("A",)], "company string")
    folder = tempfile.mkdtemp(prefix="feed-")
    at = ts("2025-06-02T10:00:00")

    def land(name, *trades):
        rows = [(m, at + dt.timedelta(minutes=m), frame(("A", p, (START + 60 * m) * 1000, 1.0))) for m, p in trades]
        spark.createDataFrame(rows, TRADE_FRAMES).coalesce(1).write.parquet(f"{folder}/in/{name}")
        ledger = _run(spark, watch, folder, 0.03, max_files=9)
        return [((bought - START) // 60, price, sold and (sold - START) // 60, sale) for _, bought, price, sold, sale, _ in ledger]

    assert land("a", (0, 100.0), (1, 90.0), (10, 91.0)) == [(1, 90.0, None, None)]
    assert land("b", (200, 93.0), (300, 93.0)) == [(1, 90.0, 200, 93.0)]
    # Sold at minute 100 instead, at a loss; that fall buys nothing, but the next one does.
    assert land("c", (100, 80.0), (101, 70.0), (400, 70.0), (500, 70.0)) == [(1, 90.0, 100, 80.0), (101, 70.0, 200, 93.0), (400, 70.0, None, None)]
