"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketloom.llm import queries, vector_search


def by_hand(vectors, asks, k):
    out = {}
    for q, query in vectors:
        if asks(q):
            scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != q and len(v) == len(query)]
            out[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return {q: found for q, found in out.items() if found}


def collected(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return out


def test_stored_embeddings(spark, corpus):
    rows = spark.read.parquet(f"{corpus}/embeddings.parquet").collect()
    stepped = [(r["vec_id"], [int(256 * x // 1) for x in r["embedding"]]) for r in rows]
    assert collected(queries.nearest_embeddings(spark, corpus)) == by_hand(stepped, lambda i: i % 50 == 0, 5)


def test_ties_copies_and_unusable_vectors(spark):
    same = [(i, [3.0, -1.0, 2.0]) for i in range(9, 0, -1)]
    other = [(20, [1.0]), (21, [2.0]), (22, [1e12, 1.0, -4e11]), (23, [5e11, 2.0, 7.0])]
    odd = [(30, None), (31, [1.0, None, 2.0]), (32, [float("nan")] * 3), (33, [float("inf")] * 3), (34, []), (None, [1.0] * 3)]
    rows = spark.createDataFrame(same + other + odd, "vec_id long, v array<double>")
    found = collected(vector_search.nearest_vectors(rows, F.lit(True), 4, "vec_id", "v"))
    clipped = by_hand([(i, [int(x) for x in v]) for i, v in same + other], lambda i: True, 4)
    held = {q: [(n, i, max(-(2**63), min(2**63 - 1, s))) for n, i, s in hits] for q, hits in clipped.items()}
    assert found == held
    assert found[1][0][1] == 22 and found[20] == [(1, 21, 2)]
    assert vector_search.nearest_vectors(rows.where("false"), F.lit(True), 4, "vec_id", "v").count() == 0


def test_short_segments_rule_out_stored_vectors(corpus):
    """Of the stored vectors, a third at least is never compared in full."""
    found = pq.read_table(f"{corpus}/embeddings.parquet").column("embedding").drop_null().to_pylist()
    vectors = np.floor(256 * np.array(found, dtype=float))
    of_vectors = [vector_search.segment_statistics(vectors, s) for s in vector_search.RESOLUTIONS]
    left = 0
    for q in range(0, len(vectors), 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        fifth = np.sort(scores)[-5]
        rows = vector_search.not_ruled_out(np.arange(len(vectors)), [s[q] for s in of_vectors], of_vectors, fifth - 0.5)
        assert set(np.flatnonzero(scores >= fifth)) <= set(rows)
        left += len(rows)
    assert left < 2 / 3 * len(vectors) * len(range(0, len(vectors), 50))


def test_a_score_reached_elsewhere_spares_lower_ones():
    """Made-up vectors: what the first block of a query reached leaves only better ones of the next."""
    vectors = np.arange(1.0, 101.0)[:, None] * np.ones(4)
    ids, query = np.arange(100), np.ones((1, 4))
    free = vector_search.best_matches(np.array([-1]), query, ids, vectors, 5)
    assert [score for _, _, score in free] == [400, 396, 392, 388, 384]
    bound = vector_search.best_matches(np.array([-1]), query, ids, vectors, 5, reached=np.array([392.0]))
    assert bound == free[:3]


def test_blocks_share_what_a_query_reached(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 20)
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in draw.integers(-9, 9, 6)]) for i in range(200)]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = collected(vector_search.nearest_vectors(df, F.col("vec_id") % 20 == 0, 5, "vec_id", "v"))
    assert found == by_hand([(i, [int(x) for x in v]) for i, v in rows], lambda i: i % 20 == 0, 5)
