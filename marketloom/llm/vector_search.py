"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments, each known by its mean and deviation.  For
segments of ``n`` components, the squared distance of two vectors is at least
the sum of ``n * ((m1 - m2)^2 + (s1 - s2)^2)``, so their inner product is at most
the sum of ``n * (m1 * m2 + s1 * s2)``.  Candidates are ruled out with a few
long segments first, then with short ones; the survivors are computed exactly.
Each query meets one block of candidates first, and what it finds there bounds all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketloom.llm.storage import stored

#: Rows of a block of candidates, and of a block of queries.
CANDIDATE_BLOCK, QUERY_BLOCK = 1024, 4096
MATCHES = "query_id long, vec_id long, score long"
#: Sums of products up to here are exact as doubles.
EXACT = 2.0**53
#: Segments of a vector, from coarse to fine.
RESOLUTIONS = (4, 16, 32)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that their products sum to the bound."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scaled = [np.sqrt(p.shape[1]) * s for p in parts for s in (p.mean(axis=1), p.std(axis=1))]
    return np.column_stack(scaled)


def not_ruled_out(
    rows: np.ndarray, of_query: list[np.ndarray], of_vectors: list[np.ndarray], reached: float
) -> np.ndarray:
    """The ``rows`` whose bounds reach a score at every resolution; later ones only judge what earlier ones left."""
    for query, vectors in zip(of_query, of_vectors):
        rows = rows[vectors[rows] @ query >= reached]
    return rows


def best_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    resolutions: tuple[int, ...] = RESOLUTIONS,
    reached: np.ndarray | None = None,
) -> list[tuple[int, int, int]]:
    """``(query_id, id, score)`` of the ``k`` best vectors for each query, its own id left out.

    Vectors hold whole numbers.  Equal scores go to the smaller id.  Where ``reached`` holds a
    score that ``k`` vectors elsewhere have reached for a query (or no number), lower ones may be left out.
    """
    largest = max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0))
    if largest**2 * vectors.shape[1] >= EXACT:
        queries, vectors = _whole(queries), _whole(vectors)
        resolutions = ()
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    of_queries, of_vectors = ([segment_statistics(side, s) for s in resolutions] for side in (queries, vectors))
    found = []
    for q, query in enumerate(queries):
        others = ids != query_ids[q]
        rows = np.flatnonzero(others)
        if resolutions and len(rows) > k:
            likely = rows[np.argpartition(-(of_vectors[0][rows] @ of_queries[0][q]), k - 1)[:k]]
            # k vectors reach this score, so whatever is bounded below it is out.
            least = (vectors[likely] @ query).min()
            if reached is not None:
                least = np.fmax(least, reached[q])
            rows = not_ruled_out(rows, [side[q] for side in of_queries], of_vectors, least - 0.5)
        scores = vectors[rows] @ query
        best = np.argsort(-scores, kind="stable")[:k]
        found += [(int(query_ids[q]), int(ids[rows[b]]), _long(scores[b])) for b in best]
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, id_col: str, vector_col: str) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)``: the ``k`` rows that score highest for each query.

    ``vector_col`` is an array of whole numbers, held as doubles; ``is_query``
    marks the rows that are searched for.  Every row but the query's own id is
    a candidate.  Vectors are compared with those of their own length.  Rows
    without an id or a vector take no part, and neither do vectors with a null
    or non-finite component.  A repeated row is a candidate as often as it comes.
    Scores outside the range of a long are held at its ends.

    Blocks of queries meet blocks of candidates, so each task holds one block
    of either and sends back at most ``k`` rows per query.  The first block's
    ``k``-th score goes along with a query to the others.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & whole & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("width"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-max(n_rows, 1) // CANDIDATE_BLOCK), -(-max(n_queries, 1) // QUERY_BLOCK)

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")
        # Columns of their own, so that the two sides can be told apart when they meet.
        own_columns = [F.col(c).alias(c) for c in ("id", "vector", "width")]
        return side.select(*own_columns, block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    asked = dealt(rows.where("asks"), "q", query_blocks, "c", blocks)
    given = dealt(rows, "c", blocks, "q", query_blocks)

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            found = best_matches(
                queries["id"].to_numpy(),
                np.stack(queries["vector"]),
                candidates["id"].to_numpy(),
                np.stack(candidates["vector"]),
                k,
                reached=queries["reached"].to_numpy(dtype=float),
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    cell = ["width", "q", "c"]

    def matched(asked: DataFrame, given: DataFrame) -> DataFrame:
        return asked.groupBy(*cell).cogroup(given.groupBy(*cell)).applyInPandas(search, MATCHES)

    nothing = F.lit(None).cast("long").alias("reached")
    matches = stored(matched(asked.where("c = 0").select("*", nothing), given.where("c = 0")), "first-matches")
    if blocks > 1:
        reached = F.when(F.count("*") >= k, F.min("score")).alias("reached")
        known = matches.groupBy(F.col("query_id").alias("id")).agg(reached)
        matches = matches.unionByName(matched(asked.where("c > 0").join(known, "id", "left"), given.where("c > 0")))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in row] for row in vectors], dtype=object)


def _long(score) -> int:
    return max(-(2**63), min(2**63 - 1, int(score)))
