"""Tables that last between runs, one folder a day, changed by committing new folders.

A run writes the days that it changes to folders of its own.  They take the place of
the old ones once the run is committed: one file then lists them all, so a run that
fails leaves every table as it was, and days that no run has changed are never copied.
A table may start from a dataset stored elsewhere, which stands in for all days until
they are first changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.functions.times import SECONDS_PER_DAY, floor_div
from marketloom.session import is_directory, matching_paths

COMMITS = "run bigint, name string, day int, folder string"
# The day of rows whose time is null.
NO_DAY = -(1 << 30)


def day_of(seconds: str) -> Column:
    """The day, counted from 1970, of an instant in epoch seconds."""
    return F.coalesce(floor_div(F.col(seconds), SECONDS_PER_DAY).cast("int"), F.lit(NO_DAY))


class DayStore:
    """The tables below one folder, as the last committed run left them, and the changes of the next run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.run, self._changes = 1, []
        self._current: dict[str, dict[int | None, str | None]] = {}
        if is_directory(spark, f"{folder}/commits"):
            # One row for every day that a run changed: as many as there are days and tables, not rows.
            commits = spark.read.schema(COMMITS).parquet(f"{folder}/commits")
            latest = commits.groupBy("name", "day").agg(F.max("run").alias("run"), F.max_by("folder", "run").alias("folder"))
            for row in latest.collect():
                self._current.setdefault(row["name"], {})[row["day"]] = row["folder"]
                self.run = max(self.run, row["run"] + 1)

    def has(self, name: str) -> bool:
        return name in self._current

    def start_from(self, name: str, path: str) -> None:
        """Let the dataset at ``path`` stand for all days of a table that the store does not have yet."""
        self._stage(name, None, path)

    def days(self, name: str) -> list[int]:
        """The days that have a folder with rows, in order."""
        return sorted(d for d, folder in self._current.get(name, {}).items() if d is not None and folder)

    def read(self, name: str, schema: StructType, time_col: str, days: Iterable[int] | None = None) -> DataFrame:
        """The rows of a table on the given days, all by default; no other folder is opened."""
        entries = self._current.get(name, {})
        own = [d for d in entries if d is not None]
        wanted = own if days is None else [d for d in set(days) if d in entries]
        folders = [entries[d] for d in wanted if entries[d]]
        found = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        if None not in entries:
            return found
        start = self.spark.read.schema(schema).parquet(entries[None])
        start = start.where(~day_of(time_col).isin(own)) if own else start
        if days is not None:
            days = set(days)
            # Plain bounds on the column reach the scan.
            bounds = F.col(time_col).between(min(days) * SECONDS_PER_DAY, (max(days) + 1) * SECONDS_PER_DAY - 1)
            start = start.where(day_of(time_col).isin(list(days)) & (bounds if NO_DAY not in days else F.lit(True)))
        return found.unionByName(start)

    def replace_days(self, name: str, rows: DataFrame, time_col: str, days: Iterable[int] | None = None) -> None:
        """Write ``rows`` as the new content of ``days``, by default of those that they lie on."""
        folder = f"{self.folder}/{name}/run-{uuid.uuid4().hex[:12]}"
        rows.withColumn("day", day_of(time_col)).repartition("day").write.partitionBy("day").parquet(folder)
        written = {int(p.rsplit("=", 1)[1]): p for p in matching_paths(self.spark, f"{folder}/day=*")}
        for day in written if days is None else set(days):
            self._stage(name, day, written.get(day))

    def _stage(self, name: str, day: int | None, folder: str | None) -> None:
        self._current.setdefault(name, {})[day] = folder
        self._changes.append((self.run, name, day, folder))

    def commit(self) -> None:
        """Make all changes since the last commit take effect at once."""
        if self._changes:
            changes = self.spark.createDataFrame(self._changes, COMMITS)
            changes.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        self.run, self._changes = self.run + 1, []
