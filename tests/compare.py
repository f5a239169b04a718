"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "marketloom" / "plans" / "sql"

TABLES = [
    "symbols",
    "raw_daily_prices",
    "processed_daily_prices",
    "candle_responses",
    "sentiment_responses",
    "social_sentiments",
    "trade_frames",
]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


REL_TOL = 1e-9


def _norm(v, digits: int = 6):
    """A sortable form of a value; floats are rounded to ``digits`` digits."""
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.{digits}g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x, digits) for x in v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if v is None:
        return ("null",)
    return ("str", str(v))


def normalize(rows) -> list[tuple]:
    """Rows sorted by their rounded form, each kept with its exact form."""
    keyed = [(tuple(_norm(x) for x in r), tuple(_norm(x, 17) for x in r)) for r in rows]
    keyed.sort(key=lambda kv: kv[0])
    return [exact for _, exact in keyed]


def _close(x, y) -> bool:
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        if x and x[0] == "num" and y[0] == "num":
            return math.isclose(x[1], y[1], rel_tol=REL_TOL, abs_tol=1e-12)
        return all(_close(a, b) for a, b in zip(x, y))
    return False


def compare(df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """Compare a Spark DataFrame with a DuckDB statement over the same tables."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duck_rows(sql, tables_dir)
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        return False, f"columns differ: spark {spark_cols} duckdb {cols}"
    a, b = normalize(spark_rows), normalize(duck)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return False, f"first difference:\n spark  {x}\n duckdb {y}"
    return True, f"{len(a)} rows match"
