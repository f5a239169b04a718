"""Tables that a stream extends batch by batch, laid out by hour.

Rows lie in ``<table>/hour=<hour>/part=<batch>``.  A batch replaces only its own
folders, so one that is retried after a failure leaves the same rows, and a reader
opens only the hours it asks for, however long the stream has run.

Once an hour has many folders, ``merge_parts`` combines their rows into one folder
below ``<table>-merged``, which readers take in their place.  It never changes or
removes what it merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.times import floor_div
from marketloom.operators.sinks import replace_partitions
from marketloom.session import matching_paths


def hour_of(seconds: Column) -> Column:
    """The hour, counted from 1970, that holds an instant in epoch seconds."""
    return floor_div(seconds, 3600)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one batch; the column ``hour`` says where each belongs."""
    replace_partitions(df.withColumn("part", F.lit(batch_id).cast("long")), path, ["hour", "part"])


def stored_hours(spark: SparkSession, path: str) -> list[int]:
    """The hours that have rows, in order."""
    return sorted(int(p.rsplit("=", 1)[1]) for p in matching_paths(spark, f"{path}/hour=*"))


def read_hours(spark: SparkSession, path: str, schema: str, hours: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
    """The rows of the given hours (all by default) that batches under ``before`` wrote.

    Only the folders of those hours are listed and opened.
    """
    folders = [f for parts in _parts(spark, path, hours, before).values() for f in parts.values()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def merge_parts(
    spark: SparkSession,
    path: str,
    schema: str,
    hours: Iterable[int],
    before: int,
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    most: int = 60,
) -> None:
    """Combine the folders of every given hour that has over ``most``, as batches under ``before`` left them."""
    for hour, parts in _parts(spark, path, hours, before).items():
        if len(parts) > most:
            rows = combine(spark.read.schema(schema).parquet(*parts.values()))
            rows.coalesce(1).write.mode("overwrite").parquet(f"{path}-merged/hour={hour}/part={max(parts)}")


def _parts(spark: SparkSession, path: str, hours: Iterable[int] | None, before: int | None) -> dict[int, dict[int, str]]:
    """The folders to read for each hour, by batch; a merged one stands for all up to its own."""
    names = "*" if hours is None else "{" + ",".join(str(h) for h in sorted(set(hours))) + "}"
    found: dict[int, dict[int, str]] = {}
    if names == "{}":
        return found
    merged = [p.removesuffix("/_SUCCESS") for p in matching_paths(spark, f"{path}-merged/hour={names}/part=*/_SUCCESS")]
    covered: dict[int, int] = {}
    for hour, part, folder in sorted(map(_place, merged)):
        if before is None or part < before:
            covered[hour], found[hour] = part, {part: folder}
    for hour, part, folder in map(_place, matching_paths(spark, f"{path}/hour={names}/part=*")):
        if covered.get(hour, -1) < part and (before is None or part < before):
            found.setdefault(hour, {})[part] = folder
    return found


def _place(folder: str) -> tuple[int, int, str]:
    hour, part = (int(name.split("=")[1]) for name in folder.rsplit("/", 2)[1:])
    return hour, part, folder
