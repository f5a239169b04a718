"""A Merkle tree over a dataset: one digest stands for all rows, and any row can be checked against it.

Rows are the leaves.  Within a group (such as a source) they are put in order of
their id, and every sixteen neighbours are hashed into a node, level by level, until
one is left; the groups' last nodes form a tree of their own in the same way.
Nodes are stored as records from their digest to those of their children.  A row's
proof is found from the root down: the digits of its rank choose the child at
each level, and the other children are what the proof needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.storage import stored

WIDTH_BITS = 4
WIDTH = 1 << WIDTH_BITS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
ROW_BITS = 33  # monotonically_increasing_id keeps the partition above this many bits


@dataclass(frozen=True)
class Tree:
    """``leaves``: group, id, rank and digest; ``records``: digest and its children, by level;
    ``tops``: group, its last digest and how many levels stand below that."""

    leaves: DataFrame
    records: DataFrame
    tops: DataFrame


@dataclass(frozen=True)
class Manifest:
    """The tree of the rows, that of their groups, and the digest of the whole dataset."""

    rows: Tree
    groups: Tree
    root: str | None


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 over the fields of a row, each with its length in bytes, so that no two rows read alike.

    Null is told apart from every value.
    """

    def framed(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def build_manifest(
    docs: DataFrame, id_col: str = "doc_id", group_col: str = "source", fields: list[str] | None = None
) -> Manifest:
    """Hash all rows of ``docs`` into one digest.

    ``fields`` are what a digest covers.  Nulls are values: rows without a group form
    one, and come first.  Rows that share an id stand in order of their digests.
    An empty table has no root.
    """
    digests = docs.select(
        docs[group_col].alias("group"), docs[id_col].alias("id"), row_digest(*(docs[f] for f in fields or FIELDS)).alias("digest")
    )
    rows = _tree(digests, "rows")
    groups = _tree(rows.tops.select(F.lit(0).alias("group"), F.col("group").alias("id"), "digest"), "groups")
    top = groups.tops.first()
    return Manifest(rows, groups, top and top["digest"])


def _tree(items: DataFrame, name: str) -> Tree:
    """The tree over ``items`` (group, id, digest)."""
    leaves = stored(_ranked(items, name), f"{name}-leaves")
    sizes = leaves.groupBy("group").agg(F.count("*").alias("size"))
    largest = sizes.agg(F.max("size")).first()[0] or 0
    level, nodes = 0, leaves.select("group", "rank", "digest", "size")
    tops = [_tops(nodes, 0)]
    records = []
    while largest > 1:
        level += 1
        largest = -(-largest // WIDTH)
        run = F.shiftright("rank", WIDTH_BITS)
        children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        parents = nodes.where("size > 1").groupBy("group", run.alias("rank"), F.ceil(F.col("size") / WIDTH).alias("size"))
        parents = stored(parents.agg(children.alias("children")).withColumn("digest", _joined(F.col("children"))), f"{name}-nodes")
        records.append(parents.select(F.lit(level).alias("level"), "digest", "children"))
        nodes = parents.select("group", "rank", "digest", "size")
        tops.append(_tops(nodes, level))
    empty = leaves.select(F.lit(0).alias("level"), "digest", F.array("digest").alias("children")).where("false")
    return Tree(leaves.drop("size"), _union([empty, *records]), stored(_union(tops), f"{name}-tops"))


def _tops(nodes: DataFrame, level: int) -> DataFrame:
    return nodes.where("size = 1").select("group", "digest", F.lit(level).alias("height"))


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.unionByName(other)
    return first


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _ranked(items: DataFrame, name: str) -> DataFrame:
    """``items`` with their rank within the group, from 0, and the group's size.

    Rows are sorted across partitions; a row's rank is its place in its partition plus the
    rows of its group in earlier ones.  No group is gathered, however large.
    """
    order = ["group", "id", "digest"]
    place = F.monotonically_increasing_id()
    placed = stored(items.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place), f"{name}-sorted")
    placed = placed.withColumn("part", F.shiftright("place", ROW_BITS))
    runs = placed.groupBy("group", "part").agg(F.min("place").alias("first"), F.count("*").alias("length"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("length").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(
        F.col("group").alias("__group"), F.col("part").alias("__part"), (before - F.col("first")).alias("shift"),
        F.sum("length").over(group).alias("size"),
    )
    same = F.col("group").eqNullSafe(F.col("__group")) & (F.col("part") == F.col("__part"))
    return placed.join(runs, same).select("group", "id", "digest", (F.col("place") + F.col("shift")).alias("rank"), "size")


def proofs(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The path from each requested row to the root, in the column ``path``.

    ``requests`` are rows of ``manifest.rows.leaves``, all of them by default; their
    columns are kept, and ``subroot`` is added.  A path runs from the row upwards; each
    step has the siblings ``before`` and ``after`` it, as joined digests.
    """
    rows, groups = manifest.rows, manifest.groups
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    paths = _descend(groups.records, groups.tops.withColumn("path", no_steps), groups.leaves)
    tops = rows.tops.join(
        paths.select(F.col("id").alias("__id"), "path"), F.col("group").eqNullSafe(F.col("__id"))
    )
    tops = stored(tops.drop("__id").withColumn("subroot", F.col("digest")), "group-paths")
    return _descend(rows.records, tops, rows.leaves if requests is None else requests)


def _descend(records: DataFrame, tops: DataFrame, requests: DataFrame) -> DataFrame:
    """Walk from the groups' tops to the requested leaves, one level at a time.

    Requests whose ranks begin with the same digits share that part of the walk, so
    only the last level has a row for each.
    """
    highest = tops.agg(F.max("height")).first()[0] or 0
    carried = [c for c in tops.columns if c not in ("group", "digest", "height")]
    nodes = None
    for level in range(highest, -1, -1):
        # A top stands for itself: a run of one, which adds no step to the path.
        runs = tops.where(F.col("height") == level).select(
            F.col("group").alias("__group"), F.lit(0).cast("long").alias("__run"), F.array("digest").alias("__children"),
            F.lit(True).alias("__top"), *carried,
        )
        if nodes is not None:
            known = records.where(F.col("level") == level + 1).dropDuplicates(["digest"])
            opened = nodes.join(known, nodes["__digest"] == known["digest"]).select(
                F.col("group").alias("__group"), F.col("rank").alias("__run"), F.col("children").alias("__children"),
                F.lit(False).alias("__top"), *carried,
            )
            runs = runs.unionByName(opened)
        rank = F.shiftright("rank", WIDTH_BITS * level)
        wanted = requests.select("group", rank.alias("rank")).distinct() if level else requests
        chosen = F.col("group").eqNullSafe(F.col("__group")) & (F.shiftright("rank", WIDTH_BITS) == F.col("__run"))
        digit = F.col("rank").bitwiseAND(WIDTH - 1).cast("int")
        step = F.struct(
            F.array_join(F.slice("__children", F.lit(1), digit), "").alias("before"),
            F.array_join(F.slice("__children", digit + 2, F.lit(WIDTH)), "").alias("after"),
        )
        nodes = wanted.join(runs, chosen).withColumns(
            {
                "__digest": F.get("__children", digit),
                "path": F.when(F.col("__top"), F.col("path")).otherwise(F.concat(F.array(step), F.col("path"))),
            }
        )
    return nodes.drop("__group", "__run", "__children", "__top", "__digest")


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest and path lead to."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def check_rows(
    manifest: Manifest, received: DataFrame, id_col: str = "doc_id", group_col: str = "source", fields: list[str] | None = None
) -> DataFrame:
    """Check a received copy of the dataset row by row against its manifest.

    Returns, for every row of the manifest, its group, id, ``leaf``, ``subroot``, ``root`` and
    ``path``, the ``folded_root`` that the received row leads to, and whether both roots
    agree.  A row that was not received leads nowhere and is not verified.  Ids ought to be
    unique: of received rows that share one, the one with the least digest counts.
    """
    columns = received[group_col].alias("__group"), received[id_col].alias("__id")
    claims = received.select(*columns, row_digest(*(received[f] for f in fields or FIELDS)).alias("claim"))
    claims = claims.groupBy("__group", "__id").agg(F.min("claim").alias("claim"))
    same = F.col("id").eqNullSafe(F.col("__id")) & F.col("group").eqNullSafe(F.col("__group"))
    asked = manifest.rows.leaves.join(claims, same, "left").drop("__id", "__group")
    checked = proofs(manifest, stored(asked, "claims"))
    root, reached = F.lit(manifest.root), folded(F.col("claim"), F.col("path"))
    return checked.select(
        "group", "id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "path",
        reached.alias("folded_root"), F.coalesce(reached == root, F.lit(False)).alias("verified"),
    )
