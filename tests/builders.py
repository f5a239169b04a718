"""Build small table folders for tests.

Every row here is made up for the tests; payloads imitate the vendor formats,
including deliberately malformed ones.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from marketloom.sources.tables import TABLE_SCHEMAS

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    """A UTC timestamp from ISO text."""
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def epoch(d: str) -> int:
    return int(dt.datetime.fromisoformat(d).replace(tzinfo=UTC).timestamp())


def symbols(*tracked: str, untracked: tuple[str, ...] = ()) -> list[tuple]:
    rows = [(c, f"{c} Corp", "XNAS", "USD", None, None, True, ts("2024-01-01T00:00:00")) for c in tracked]
    rows += [(c, f"{c} Corp", "XNAS", "USD", None, None, False, None) for c in untracked]
    return rows


def candle(c, o, l, h, v, t=1, s="ok") -> str:
    return json.dumps({"c": [c], "h": [h], "l": [l], "o": [o], "s": s, "t": [t], "v": [v]})


def frame(*trades, kind="trade") -> str:
    return json.dumps({"data": [{"s": s, "p": p, "t": t, "v": v} for s, p, t, v in trades], "type": kind})


def make_tables(spark, **tables) -> str:
    """Write the given tables (lists of tuples) as Parquet in a new folder."""
    folder = tempfile.mkdtemp(prefix="marketloom-tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
