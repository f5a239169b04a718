"""The manifest against a plain Merkle tree, and rows that changed since it was made."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marketloom.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_levels(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_siblings(levels: list[list[str]], place: int) -> list[str]:
    out = []
    for level in levels[:-1]:
        first = place // 16 * 16
        out += [d for i, d in enumerate(level[first : first + 16], first) if i != place]
        place //= 16
    return out


def plain_manifest(rows) -> tuple[str, dict]:
    """The root, and for each id its leaf, its group's digest and the digest of its proof."""

    def leaf(r):
        return sha("".join("-" if r[f] is None else f"{len(str(r[f]).encode())}:{r[f]}" for f in FIELDS))

    groups = {}
    for r in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id)):
        groups.setdefault(r.source, []).append(r)
    trees = [plain_levels([leaf(r) for r in members]) for members in groups.values()]
    top = plain_levels([t[-1][0] for t in trees])
    return top[-1][0], {
        r.doc_id: (leaf(r), tree[-1][0], sha("".join(plain_siblings(tree, i) + plain_siblings(top, g))))
        for g, (tree, members) in enumerate(zip(trees, groups.values()))
        for i, r in enumerate(members)
    }


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: one group of most rows, one of a single row, one without a name, and many small ones."""
    source = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") == 0, "lone").when(F.col("id") % 5 == 0, None)
    source = source.otherwise(F.concat(F.lit("é"), F.col("id") % 19))
    text = F.when(F.col("id") % 7 > 0, F.concat(F.lit("Text ü "), "id"))
    return spark.range(900).select(F.col("id").alias("doc_id"), source.alias("source"), text.alias("text")).repartition(7)


def test_manifest_equals_a_plain_tree(docs):
    root, expected = plain_manifest(docs.collect())
    made = manifest.build_manifest(docs, fields=FIELDS)
    assert made.root == root
    got = manifest.check_rows(made, docs, fields=FIELDS).withColumn("proof", manifest.proof_digest(F.col("path")))
    rows = got.collect()
    assert {r.id: (r.leaf, r.subroot, r.proof) for r in rows} == expected
    assert all(r.verified and r.folded_root == root for r in rows)
    few = manifest.proofs(made, made.rows.leaves.where("id in (0, 1, 15)"))
    steps = {r.id: len(r.path) for r in few.collect()}
    assert steps == {0: 2, 1: 5, 15: 4}


def test_changed_and_missing_rows_fail(docs):
    made = manifest.build_manifest(docs, fields=FIELDS)
    changed = F.when(F.col("doc_id") == 8, "other").otherwise(F.col("text"))
    received = docs.withColumn("text", changed).where("doc_id <> 9")
    failed = manifest.check_rows(made, received, fields=FIELDS).where("not verified").collect()
    assert sorted((r.id, r.folded_root is None) for r in failed) == [(8, False), (9, True)]


def test_odd_rows(spark, odd_docs):
    """Null and repeated ids, nulls in every field, and a table without rows."""
    made = manifest.build_manifest(odd_docs, fields=["doc_id", "text", "source", "id"])
    checked = manifest.check_rows(made, odd_docs, fields=["doc_id", "text", "source", "id"])
    assert [r.verified for r in checked.collect()] == [True] * odd_docs.count()
    empty = odd_docs.where("false")
    none = manifest.build_manifest(empty, fields=FIELDS)
    assert none.root is None
    assert manifest.check_rows(none, empty, fields=FIELDS).count() == 0
