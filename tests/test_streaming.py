"""The one-second bar stream: equal to batch bars, and restart-safe.

Frames are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from marketloom.operators import trades as decoding
from marketloom.plans import trades
from marketloom.schemas import TRADE_FRAMES
from marketloom.sources.tables import read_path, read_table
from marketloom.sources.watchlist import keep_tracked, watchlist
from marketloom.streaming import bars, hour_tables, minutes
from marketloom.streaming.frames import SEEN, joined_ranges, read_frames_stream
from tests.builders import frame, symbols, ts

T0 = ts("2025-06-02T10:00:00")


def _frames(start, count):
    rows = []
    for i in range(start, start + count):
        t_ms = 1748858400000 + (i % 7) * 400 + (i // 7) * 1000
        rows.append((i, T0 + dt.timedelta(seconds=i), frame(("A", 10.0 + i, t_ms, 1.0 + i), ("B", 5.0, t_ms - 90_000, 2.0))))
    return rows


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, TRADE_FRAMES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _check(df, expected_trades):
    got = {}
    for r in df.collect():
        got.setdefault((r.company, r.seconds_timestamp), []).append(r)
    assert set(got) == set(expected_trades)
    for key, rows in got.items():
        pushes = [r.push_count for r in rows]
        assert len(pushes) == len(set(pushes)), "a pair repeats a push_count"
        trades_ = expected_trades[key]
        assert abs(sum(r.volume for r in rows) - sum(v for _, _, v in trades_)) < 1e-9
        last = max(rows, key=lambda r: r.push_count)
        assert last.price == max(trades_)[1]


def _expected(rows, tracked=("A",)):
    import json

    out = {}
    for seq, _, payload in rows:
        for pos, tr in enumerate(json.loads(payload)["data"]):
            if tr["s"] in tracked:
                out.setdefault((tr["s"], tr["t"] // 1000), []).append(((seq, pos), tr["p"], tr["v"]))
    return out


def test_stream_equals_trades_and_survives_restart(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="bars-")
    watch = spark.createDataFrame([r[:1] for r in symbols("A")], "company string")
    first, second = _frames(0, 40), _frames(40, 40)
    _land(spark, f"{landing}/in", first[:20], "part-0")
    _land(spark, f"{landing}/in", first[20:] + first[:3], "part-1")  # three frames land twice
    q = bars.run_second_bars_stream(spark, read_frames_stream(spark, f"{landing}/in"), watch, out)
    q.awaitTermination()
    table = read_path(spark, f"{out}/realtime_prices", "realtime_prices")
    _check(table, _expected(first))
    # Restart from the checkpoint with one more landed file: only the new
    # frames are processed and nothing is duplicated or lost.
    _land(spark, f"{landing}/in", second, "part-2")
    q = bars.run_second_bars_stream(spark, read_frames_stream(spark, f"{landing}/in"), watch, out)
    q.awaitTermination()
    table = read_path(spark, f"{out}/realtime_prices", "realtime_prices")
    _check(table, _expected(first + second))
    # Late trades for already written seconds start new rows in later batches.
    assert table.groupBy("company", "seconds_timestamp").count().where("count > 1").count() > 0


def test_stream_of_landed_table_matches_batch_bars(spark, tables):
    streamed = bars.realtime_bars_stream(spark, tables)
    batch = trades.second_bars(spark, tables)
    left = sorted((r.company, r.seconds_timestamp, r.price, round(r.volume, 6)) for r in streamed.collect())
    right = sorted((r.company, r.seconds_timestamp, r.price, round(r.volume, 6)) for r in batch.collect())
    assert left == right


def test_minute_stream_closes_minutes_and_sets_late_trades_aside(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="minutes-")
    watch = spark.createDataFrame([("A",)], "company string")
    m0 = 1748858400000  # 2025-06-02 10:00:00 UTC in epoch ms

    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    first = [
        (1, at(5), frame(("A", 10.0, m0 + 5_000, 1.0))),
        (2, at(20), frame(("A", 12.0, m0 + 20_000, 2.0), ("A", 9.0, m0 + 15_000, 1.0))),
        (3, at(50), frame(("A", 11.0, m0 + 50_000, 3.0))),
    ]
    second = [(4, at(300), frame(("A", 20.0, m0 + 300_000, 1.0)))]
    third = [(5, at(360), frame(("A", 99.0, m0 + 30_000, 7.0), ("A", 21.0, m0 + 360_000, 1.0)))]
    for i, rows in enumerate([first, second, third]):
        _land(spark, f"{landing}/in", rows, f"part-{i}")
    q = minutes.run_minute_bars_stream(spark, read_frames_stream(spark, f"{landing}/in"), watch, out)
    q.awaitTermination()
    closed = {r.minute: r for r in minutes.minute_bars(spark, out).where("closed").collect()}
    bar = closed[m0 // 1000]
    # Exchange-time order: open is the 5 s trade, close the 50 s trade, even
    # though the 15 s trade arrived after the 20 s one.
    assert (bar.open, bar.high, bar.low, bar.close, bar.volume, bar.trades) == (10.0, 12.0, 9.0, 11.0, 7.0, 4)
    late = [(r.minute, r.price, r.volume) for r in minutes.late_trades(spark, out).collect()]
    assert late == [(m0 // 1000, 99.0, 7.0)]


def _shuffled_feed(spark, tables, folder, parts=4):
    """The stored feed as several files that each span the day; symbols beside it."""
    feed = read_table(spark, tables, "trade_frames").repartition(parts, "frame_seq")
    feed.write.parquet(f"{folder}/trade_frames.parquet")
    read_table(spark, tables, "symbols").write.parquet(f"{folder}/symbols.parquet")
    return read_table(spark, folder, "trade_frames")


def test_feed_of_many_files_loses_nothing(spark, data_dir):
    """One file a batch, each with frames older than those before: bars and minutes still hold every trade."""
    tables, folder = str(data_dir / "sf0.001"), tempfile.mkdtemp(prefix="feed-")
    _shuffled_feed(spark, tables, folder)
    watch = watchlist(read_table(spark, tables, "symbols"))
    frames = read_frames_stream(spark, f"{folder}/trade_frames.parquet", max_files=1)
    bars.run_second_bars_stream(spark, frames, watch, f"{folder}/seconds").awaitTermination()
    table = read_path(spark, f"{folder}/seconds/realtime_prices", "realtime_prices")
    got = table.groupBy("company", "seconds_timestamp").agg(
        F.max_by("price", "push_count").alias("price"), F.sum("volume").alias("volume")
    )
    expected = trades.second_bars(spark, tables)
    as_rows = lambda df: sorted((r.company, r.seconds_timestamp, r.price, round(r.volume, 6)) for r in df.collect())
    assert table.select("push_count").distinct().count() == 4
    assert as_rows(got) == as_rows(expected)


def _as_rows(df):
    """Rows in order, with sums rounded: their last digits depend on the order of adding."""
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def _plain_alerts(bars_, threshold):
    """Every closed bar against the one before it, company by company."""
    out, last = [], {}
    for r in sorted(bars_, key=lambda r: (r.company, r.minute)):
        before = last.get(r.company)
        if before and before.close > 0 and abs(r.close / before.close - 1) >= threshold:
            out.append((r.company, r.minute, before.minute, before.close, r.close, r.close / before.close - 1))
        last[r.company] = r
    return out


def test_minutes_and_alerts_do_not_depend_on_files(spark, data_dir):
    """The same feed as one file, cut by frame number, and shuffled; the cut feeds come one file a batch."""
    tables = str(data_dir / "sf0.001")
    watch = watchlist(read_table(spark, tables, "symbols"))
    feed = read_table(spark, tables, "trade_frames")
    results = []
    for parts in (feed.coalesce(1), feed.repartitionByRange(4, "frame_seq"), feed.repartition(4, "frame_seq")):
        folder = tempfile.mkdtemp(prefix="feed-")
        parts.write.parquet(f"{folder}/in")
        out = f"{folder}/out"
        frames = read_frames_stream(spark, f"{folder}/in", max_files=1)
        minutes.run_minute_bars_stream(spark, frames, watch, out, threshold=0.002).awaitTermination()
        results.append([_as_rows(t(spark, out)) for t in (minutes.minute_bars, minutes.late_trades, minutes.price_alerts)])
        if len(results) > 1:
            continue
        built = minutes.minute_bars(spark, out).collect()
        ticks = keep_tracked(trades.trade_ticks(spark, tables), watch)
        assert sum(r.trades for r in built) + len(results[0][1]) == ticks.count()
        assert results[0][2] == [
            tuple(round(v, 6) if isinstance(v, float) else v for v in r)
            for r in _plain_alerts([r for r in built if r.closed], 0.002)
        ]
    assert len(results[0][2]) > 20
    assert results[0] == results[1] == results[2]


def _minute_feed(prices):
    """A made-up feed: one trade of A in each given minute, arriving at once."""
    start = 1748858400
    return [
        (i, T0 + dt.timedelta(minutes=m), frame(("A", p, (start + 60 * m) * 1000, 1.0))) for i, (m, p) in enumerate(prices)
    ]


def test_an_older_trade_revises_both_alerts_around_it(spark):
    """Bars hours and days apart; the one between two others lands last, after a restart."""
    watch = spark.createDataFrame([("A",)], "company string")
    rows = _minute_feed([(0, 100.0), (1, 100.0), (400, 120.0), (401, 120.0), (6000, 60.0), (6001, 60.0), (9000, 60.0)])
    folder = tempfile.mkdtemp(prefix="feed-")
    seen = []
    for name, some in (("a", rows[:2] + rows[4:]), ("b", rows[2:3]), ("c", rows[3:4] + rows[:3])):
        _land(spark, f"{folder}/in", some, name)
        frames = read_frames_stream(spark, f"{folder}/in")
        minutes.run_minute_bars_stream(spark, frames, watch, f"{folder}/out", threshold=0.1).awaitTermination()
        alerts = minutes.price_alerts(spark, f"{folder}/out").orderBy("minute").collect()
        seen.append([((r.minute - 1748858400) // 60, (r.prev_minute - 1748858400) // 60, r.close, r.prev_close) for r in alerts])
    assert seen == [
        [(6000, 1, 60.0, 100.0)],
        [(400, 1, 120.0, 100.0), (6000, 400, 60.0, 120.0)],
        [(400, 1, 120.0, 100.0), (6000, 401, 60.0, 120.0)],
    ]
    # Nothing is written twice: one row raised at first, two by the second file, one by the third.
    written = hour_tables.read_hours(spark, f"{folder}/out/price_alerts", minutes.ALERTS)
    assert sorted(r.revision for r in written.collect()) == [0, 1, 1, 2]


def test_hours_are_merged_and_read_alone(spark, scratch):
    """Many batches in one hour become one folder; a batch opens only the hours it touches."""
    path, schema = f"{scratch}/t", "first bigint, last bigint, latest bigint"
    for batch in range(5):
        rows = [(hour, batch * 10, batch * 10 + 9, batch) for hour in (1, 2)]
        hour_tables.write_batch(spark.createDataFrame(rows, "hour bigint, " + schema), path, batch)
    hour_tables.merge_parts(spark, path, schema, [1], 4, joined_ranges, most=3)
    assert hour_tables.stored_hours(spark, path) == [1, 2]
    read = hour_tables.read_hours(spark, path, schema, [1])
    assert sorted(map(tuple, read.collect())) == [(0, 39, 3), (40, 49, 4)]
    files = read.inputFiles()
    assert len(files) == 2 and all("hour=1" in f for f in files)
    assert hour_tables.read_hours(spark, path, schema, [2], before=2).count() == 2
    assert hour_tables.read_hours(spark, path, schema, [7]).count() == 0


def test_seen_frames_take_few_rows(spark, scratch):
    """A copy that lands hours late counts once, and a feed without gaps is remembered as a few ranges."""
    watch = spark.createDataFrame([("A",)], "company string")
    rows = _frames(0, 3000)
    for name, some in (("a", rows[:2000]), ("b", rows[2000:] + rows[:5])):
        _land(spark, f"{scratch}/in", some, name)
        bars.run_second_bars_stream(spark, read_frames_stream(spark, f"{scratch}/in"), watch, f"{scratch}/out").awaitTermination()
    assert bars.stored_bars(spark, f"{scratch}/out").agg(F.sum("volume")).first()[0] == sum(1.0 + i for i in range(3000))
    assert hour_tables.read_hours(spark, f"{scratch}/out/seen_frames", SEEN).count() == 2


def test_bad_elements_cost_only_themselves(spark):
    """A number, a null, a numeric ticker and a text price among good trades (made up)."""
    good = '{"s":"A","p":1.5,"t":1748858400000,"v":2}'
    data = f'[{good}, 7, null, {{"s":5,"p":1,"t":1,"v":1}}, {{"s":"A","p":"x","t":1,"v":1}}, {{"s":"A","p":"NaN","t":1,"v":1}}, {good}]'
    frames = spark.createDataFrame([(1, T0, f'{{"type":"trade","data":{data}}}')], TRADE_FRAMES)
    assert sorted((r.pos, r.company, r.price) for r in decoding.trade_ticks(frames).collect()) == [(0, "A", 1.5), (6, "A", 1.5)]
    assert [r.pos for r in decoding.rejected_trades(frames).collect()] == [1, 2, 3, 4, 5]
    reasons = [r.reason for r in decoding.feed_quarantine(frames).orderBy("pos").collect()]
    assert reasons == ["not_object", "not_object", "bad_s", "bad_p", "bad_p"]
    deeper = '[{"s":5,"p":1,"t":1,"v":1,"x":{"s":"A"}},{"s":"B","p":1,"t":1,"v":1,"x":{"s":5}}]'
    nested = spark.createDataFrame([(1, T0, f'{{"type":"trade","data":{deeper}}}')], TRADE_FRAMES)
    assert [(r.pos, r.company) for r in decoding.trade_ticks(nested).collect()] == [(1, "B")]
    assert [(r.pos, r.reason) for r in decoding.feed_quarantine(nested).collect()] == [(0, "bad_s")]
    broken = [(2, T0, "{"), (3, T0, '{"data":[]}'), (4, T0, '{"type":"trade","data":5}'), (5, T0, '{"type":"ping"}')]
    whole = decoding.feed_quarantine(spark.createDataFrame(broken + broken[:1], TRADE_FRAMES)).collect()
    assert sorted((r.frame_seq, r.pos, r.reason) for r in whole) == [(2, None, "not_json"), (3, None, "untyped"), (4, None, "no_data")]
    audit = decoding.frame_audit(frames).first()
    assert (audit.trades, audit.bad_trades) == (7, 5)
