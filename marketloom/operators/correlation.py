"""Pairwise Pearson correlation of daily returns over shared sessions.

Joining the return table with itself on the session would emit every pair of
companies for every session.  Instead the work is a blocked matrix product:
company indexes are cut into blocks, each return is copied to the block
pairs its company takes part in, and each (block pair, session chunk) group
is folded by one task into per-pair sums (count, sums, sums of squares and
cross products over the sessions both companies share) with matrix products.
One aggregation then adds the partial sums.  A group holds one block pair's
returns over a share of the sessions, so neither the universe size nor the
history length puts everything into one task.

Returns are shifted by each company's first return before summing: the
correlation does not change, and a series that never moves yields an exactly
zero spread.
"""

from __future__ import annotations

import sys
import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship the task-side folding code with the job, so executors need only numpy
# and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_SUMS = "a int, b int, n long, sa double, sb double, saa double, sbb double, sab double"

# Spreads this small relative to the sum of squares count as zero variance.
ZERO_SPREAD = 1e-12

# Companies per block, and session chunks per block pair: each task folds
# one (block pair, session chunk) group, so a task's accumulators hold at
# most BLOCK x BLOCK pairs whatever the universe size.
BLOCK = 256
SESSION_CHUNKS = 16


def _fold_group(pdf: pd.DataFrame, block: int) -> pd.DataFrame:
    """Per-pair sums over the sessions of one (block pair, session chunk) group."""
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    sessions, rows = np.unique(pdf["timestamp"].to_numpy(), return_inverse=True)
    cols, col_pos = np.unique(pdf["idx"].to_numpy(), return_inverse=True)
    x = np.zeros((len(sessions), len(cols)))
    m = np.zeros((len(sessions), len(cols)))
    x[rows, col_pos] = pdf["x"].to_numpy(dtype=np.float64)
    m[rows, col_pos] = 1.0
    n = m.T @ m
    sx = x.T @ m
    sxx = (x * x).T @ m
    sxy = x.T @ x
    block_of = cols // block
    a, b = np.nonzero(n)
    keep = (cols[a] < cols[b]) & (block_of[a] == bi) & (block_of[b] == bj)
    a, b = a[keep], b[keep]
    return pd.DataFrame(
        {
            "a": cols[a].astype(np.int32),
            "b": cols[b].astype(np.int32),
            "n": n[a, b].astype(np.int64),
            "sa": sx[a, b],
            "sb": sx[b, a],
            "saa": sxx[a, b],
            "sbb": sxx[b, a],
            "sab": sxy[a, b],
        }
    )


def pairwise_correlation(rets: DataFrame, min_sessions: int = 60, block: int = BLOCK) -> DataFrame:
    """``rets(company, timestamp, ret)`` to ``(company_a, company_b, sessions, corr)``.

    Pairs are ordered ``company_a < company_b`` by code point and kept when
    they share at least ``min_sessions`` sessions; ``corr`` is NULL when
    either series has zero variance over the shared sessions.  Company
    indexes are cut into blocks of ``block``; every return is copied to the
    block pairs its company belongs to and the sums are folded per block pair
    and session chunk, then added per pair.
    """
    spark = rets.sparkSession
    companies = rets.select("company").distinct()
    # The company index is one row per tracked company: bounded by the universe.
    index = companies.withColumn(
        "idx", (F.row_number().over(Window.orderBy("company")) - 1).cast("int")
    )
    width = index.count()
    if width < 2:
        return spark.createDataFrame(
            [], "company_a string, company_b string, sessions int, corr double"
        )
    blocks = (width + block - 1) // block
    first = rets.groupBy("company").agg(F.min_by("ret", "timestamp").alias("shift"))
    entries = rets.join(first, "company").join(index, "company").select(
        "timestamp",
        "idx",
        (F.col("ret") - F.col("shift")).alias("x"),
        (F.col("idx") / F.lit(block)).cast("int").alias("blk"),
    )
    pairs = F.array(
        *[
            F.struct(F.least(F.col("blk"), F.lit(k)).alias("bi"), F.greatest(F.col("blk"), F.lit(k)).alias("bj"))
            for k in range(blocks)
        ]
    )
    spread = entries.select(
        "timestamp", "idx", "x", F.explode(pairs).alias("p")
    ).select(
        "timestamp",
        "idx",
        "x",
        F.col("p.bi").alias("bi"),
        F.col("p.bj").alias("bj"),
        F.pmod(F.hash("timestamp"), F.lit(SESSION_CHUNKS)).alias("chunk"),
    )
    partial = spread.groupBy("bi", "bj", "chunk").applyInPandas(
        lambda pdf: _fold_group(pdf, block), PAIR_SUMS
    )
    sums = partial.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]]
    )
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    var_a = n * F.col("saa") - sa * sa
    var_b = n * F.col("sbb") - sb * sb
    cov = n * F.col("sab") - sa * sb
    flat_a = var_a <= F.lit(ZERO_SPREAD) * n * F.col("saa")
    flat_b = var_b <= F.lit(ZERO_SPREAD) * n * F.col("sbb")
    corr = F.when(~flat_a & ~flat_b, cov / F.sqrt(var_a * var_b))
    names_a = index.select(F.col("idx").alias("a"), F.col("company").alias("company_a"))
    names_b = index.select(F.col("idx").alias("b"), F.col("company").alias("company_b"))
    return (
        sums.where(n >= min_sessions)
        .join(names_a, "a")
        .join(names_b, "b")
        .select("company_a", "company_b", F.col("n").cast("int").alias("sessions"), corr.alias("corr"))
    )
