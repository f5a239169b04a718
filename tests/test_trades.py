"""Trade decoding, bars, the collector's flush rule and the sketches.

Frames and trades are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from marketloom.operators import flushes
from marketloom.plans import trades
from tests.builders import frame, make_tables, symbols, ts

T0 = ts("2025-06-02T10:00:00")


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _feed(*frames_at):
    return [(i + 1, _at(sec), payload) for i, (sec, payload) in enumerate(frames_at)]


PING = '{"type":"ping"}'


def _flush_case(spark):
    return make_tables(
        spark,
        symbols=symbols("A"),
        trade_frames=_feed(
            (0, frame(("A", 10.0, 1900, 1.0))),
            (1, frame(("A", 11.0, 1100, 2.0))),
            (30, PING),
            (31, frame(("A", 12.0, 100000, 3.0))),
            (60, PING),
            (61, frame(("A", 13.0, 101000, 4.0))),
            (90, PING),
            (91, frame(("A", 9.0, 1200, 5.0))),
        ),
    )


def test_replay_bars_follow_flushes_and_arrival_order(spark):
    tables = _flush_case(spark)
    got = sorted(
        (r.seconds_timestamp, r.price, r.volume, r.push_count)
        for r in trades.realtime_bars_replay(spark, tables).collect()
    )
    assert got == [(1, 9.0, 5.0, 3), (1, 11.0, 3.0, 0), (100, 12.0, 3.0, 1), (101, 13.0, 4.0, 2)]
    (late,) = trades.late_trade_bars(spark, tables).collect()
    assert (late.rows, late.volume, late.first_push, late.last_push, late.price) == (2, 8.0, 0, 3, 9.0)
    summary = sorted((r.push_count, r.frames, r.trades, r.bars) for r in trades.flush_summary(spark, tables).collect())
    assert summary == [(0, 3, 2, 1), (1, 2, 1, 1), (2, 2, 1, 1), (3, 1, 1, 1)]


def test_second_bars_take_the_last_arrival(spark):
    tables = _flush_case(spark)
    bars = {r.seconds_timestamp: r for r in trades.second_bars(spark, tables).collect()}
    assert (bars[1].price, bars[1].volume, bars[1].trades) == (9.0, 8.0, 3)


def _walk(arrivals_us):
    """The collector's rule, one frame at a time."""
    push, last, out = 0, arrivals_us[0], []
    for us in arrivals_us:
        out.append(push)
        if us - last >= flushes.FLUSH_INTERVAL_US:
            push, last = push + 1, us
    return out


def test_flush_numbers_equal_a_frame_by_frame_walk(spark):
    rng = random.Random(7)
    us, arrivals = 0, []
    for _ in range(600):
        us += rng.choice([0, 1, 250_000, 3_000_000, 29_999_999, 30_000_000, 45_000_000, 600_000_000])
        arrivals.append(us)
    rows = [(i, T0 + dt.timedelta(microseconds=a)) for i, a in enumerate(arrivals)]
    frames = spark.createDataFrame(rows, "frame_seq long, received_at timestamp")
    bounds = flushes.flush_boundaries(frames)
    got = {r.frame_seq: r.push_count for r in flushes.assign_flushes(frames, bounds).collect()}
    assert [got[i] for i in range(len(arrivals))] == _walk(arrivals)


def test_frame_audit_kinds(spark):
    # Made-up frames, two deliberately malformed.
    tables = make_tables(
        spark,
        trade_frames=_feed(
            (0, frame(("A", 1.0, 1, 1.0))),
            (1, PING),
            (2, '{"data":[{"p":1,"s":"A","t":1,"v":1}]}'),
            (3, '{"data":[{"p":1,"s":"A"'),
            (4, '{"data":[{"p":1,"s":"A","t":1},{"p":2,"s":"A","t":1,"v":3}],"type":"trade"}'),
        ),
    )
    got = {r.frame_seq: (r.kind, r.trades, r.bad_trades) for r in trades.frame_audit(spark, tables).collect()}
    assert got == {1: ("trade", 1, 0), 2: ("ping", 0, 0), 3: ("untyped", 0, 0), 4: ("corrupt", 0, 0), 5: ("trade", 2, 1)}
    assert trades.trade_ticks(spark, tables).count() == 2


def test_sketches_meet_their_bounds(spark, tables):
    ticks = trades._tracked_ticks(spark, tables)
    exact = ticks.groupBy("company").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("seconds_timestamp").alias("secs"),
        F.sort_array(F.collect_list("volume")).alias("vs"),
    )
    exact = {r.company: r for r in exact.collect()}
    for r in trades.trade_size_quantiles(spark, tables).collect():
        e = exact[r.company]
        assert r.n == e.n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * e.n)
            positions = [i + 1 for i, x in enumerate(e.vs) if x == v]
            assert positions, "reported size must be a real trade size"
            assert min(abs(p - target) for p in positions) <= 0.01 * e.n
    for r in trades.active_seconds_estimate(spark, tables).collect():
        e = exact[r.company]
        assert r.trades == e.n
        assert abs(r.active_seconds - e.secs) <= 0.05 * e.secs
    all_ticks = trades._ticks(spark, tables)
    total = all_ticks.count()
    counts = {r.company: r["count"] for r in all_ticks.groupBy("company").count().collect()}
    hitters = {r.company: r for r in trades.heavy_hitter_tickers(spark, tables).collect()}
    for company, n in counts.items():
        if n >= 0.02 * total:
            assert company in hitters
        if n < 0.005 * total:
            assert company not in hitters
    for company, r in hitters.items():
        assert abs(r.trades - counts[company]) <= 0.001 * total
        assert r.share == r.trades / total
