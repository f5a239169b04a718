"""Writing tables: every job writes a new location and reads it back.

A static overwrite of a path that the same job reads destroys the table, and
Parquet has no in-place delete, so maintenance results always go to a fresh
folder.  Writes run on the executors; nothing is collected.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, count: bool = False
) -> int | None:
    """Write ``df`` as Parquet to ``path`` (replacing it).

    With ``count``, the row count is read back from the written files, whose
    footers carry it, so ``df`` is not recomputed; it is logged and returned.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if not count:
        return None
    rows = df.sparkSession.read.schema(df.schema).parquet(path).count()
    log.info("wrote %d rows to %s", rows, path)
    return rows


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so that several readers compute it once."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (a rerun replaces its own rows)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
