"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from marketloom.llm import near_duplicates as nd
from marketloom.llm import queries
from marketloom.llm.components import connected_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, distance):
    """Component of each key by comparing all pairs of ``{key: bits}``."""
    root = {k: k for k in values}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(values, 2):
        if (values[a] ^ values[b]).bit_count() <= distance:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: find(k) for k in values}


def test_stored_documents(spark, corpus, corpus_texts):
    got = {r["doc_id"]: r for r in queries.near_duplicate_documents(spark, corpus).collect()}
    prints = {k: plain_fingerprint(t) for k, t in corpus_texts.items()}
    assert {k: r["fingerprint"] for k, r in got.items()} == {k: f"{v:016x}" for k, v in prints.items()}
    assert {k: r["component_id"] for k, r in got.items()} == smallest_reachable(prints, 2)


def test_odd_rows(odd_docs):
    rows = nd.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {r["id"]: r["component_id"] for r in rows}
    assert groups[3] == 1
    assert groups[4] == groups[5] == groups[6] == 4
    kept = [r["doc_id"] for r in nd.drop_near_duplicates(odd_docs).collect()]
    assert {1, 4, None} <= set(kept) and not {3, 5, 6} & set(kept)
    assert kept.count(11) == 2


def test_empty_table(odd_docs):
    assert nd.near_duplicate_groups(odd_docs.where("false")).count() == 0
    assert nd.drop_near_duplicates(odd_docs.where("false")).columns == odd_docs.columns


@pytest.mark.parametrize("bucket_rows", [0, 8, 10_000])
@pytest.mark.parametrize("distance,parts", [(2, 3), (2, 2), (3, 3)])
def test_links_connect_all_neighbours(spark, bucket_rows, distance, parts):
    """Clusters of close fingerprints, chains among them, give the groups of all pairs."""
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(6)]
    bits = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(20)}
    signed = sorted(nd._signed(b) for b in bits)
    prints = spark.createDataFrame([(b,) for b in signed], "bits long")
    links = nd.near_duplicate_links(prints, distance, parts, bucket_rows)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = smallest_reachable({b: b & (2**64 - 1) for b in signed}, distance)
    assert {b: roots.get(b, b) for b in signed} == expected


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id + 1 as b")
    roots = connected_components(links.union(links).union(links.selectExpr("a", "a"))).collect()
    assert {r["root"] for r in roots} == {1} and len(roots) == 299


def test_thresholds_are_the_cheapest():
    costs = [[0, 5, 9, 20], [0, 100, 200, 300], [0, 4, 30, 60]]
    assert nd.allocate_thresholds(costs, 2) == [1, -1, 0]


def test_correlated_bits_share_a_part():
    import numpy as np

    correlation = np.eye(6)
    for a, b in ((0, 3), (1, 4), (2, 5)):
        correlation[a, b] = correlation[b, a] = 0.9
    assert sorted(nd.split_bits(correlation, 3)) == [[0, 3], [1, 4], [2, 5]]
