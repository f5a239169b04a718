"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in few of them.  Links are searched with the generalised pigeonhole
principle: the bits are split into parts, each part ``i`` gets a threshold
``t_i``, and if the thresholds sum to ``distance - parts + 1``, two fingerprints
within ``distance`` differ in at most ``t_i`` bits of at least one part (a
threshold of -1 leaves the part out).  Correlated bits share a part, because
they select little when they are spread, and the thresholds are those with the
fewest expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.components import connected_components
from marketloom.llm.storage import stored

BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as an unsigned 64-bit integer.

    A-Z are lower-cased, words are separated by ASCII white space, and every
    run of ``shingle_words`` words counts, repeats included.  Fewer words make
    one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[i : i + HASHES_AT_ONCE].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``(id, bits)`` for every row of ``docs``; ``bits`` holds the fingerprint as a signed long."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "bits": values.view(np.int64)})

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return rows.mapInPandas(compute, "id long, bits long")


def bit_agreement(prints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bit is set, and the correlation of each two bits, over all rows.

    Every task sends the driver-side sum one 65 x 64 table, whatever its rows.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS))
        for batch in batches:
            bits = _as_bits(batch["bits"].to_numpy(np.int64)).astype(np.float32)
            total[0, 0] += len(bits)
            total[1:] += bits.T @ bits
        yield pd.DataFrame({"at": np.arange(total.size), "n": total.ravel()})

    sums = prints.select("bits").mapInPandas(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n"))
    table = np.zeros((BITS + 1) * BITS)
    for row in sums.toLocalIterator():
        table[row["at"]] = row["n"]
    table = table.reshape(BITS + 1, BITS)
    rows = max(table[0, 0], 1.0)
    both = table[1:] / rows
    share = np.diag(both).copy()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    return share, (both - np.outer(share, share)) / np.outer(spread, spread)


def split_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of equal size (to one bit), correlated bits together."""
    strength = np.abs(correlation) - np.eye(len(correlation))
    free = set(range(len(correlation)))
    groups = []
    for i in range(parts):
        size = len(free) // (parts - i)
        group = [max(sorted(free), key=lambda b: strength[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: strength[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: Sequence[Sequence[float]], distance: int) -> list[int]:
    """The threshold of each part with the least total cost.

    ``costs[i][t + 1]`` is what threshold ``t`` costs in part ``i``, from -1 (the
    part is not searched) to ``distance``.  The thresholds sum to
    ``distance - parts + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, distance + 1):
                option = (cost + part[t + 1], [*chosen, t])
                if total + t not in following or option < following[total + t]:
                    following[total + t] = option
        best = following
    return best[distance - len(costs) + 1][1]


def near_duplicate_links(
    prints: DataFrame, distance: int = 2, parts: int = 3, bucket_rows: int = 64
) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` within ``distance`` of each other.

    Fingerprints that agree in a part, up to its threshold, meet in a bucket.
    Buckets of up to ``bucket_rows`` compare their pairs.  The fingerprints of
    larger buckets meet at common neighbours instead, so their links grow with
    the rows and not with the pairs; chains of links replace some direct ones.
    """
    share, correlation = bit_agreement(prints)
    groups = split_bits(correlation, parts)
    masks = [_signed(sum(1 << b for b in g)) for g in groups]
    rows = prints.count()
    agree = share**2 + (1 - share) ** 2
    costs = []
    for group, mask in zip(groups, masks):
        sizes = prints.groupBy(F.col("bits").bitwiseAND(F.lit(mask))).count()
        equal = sizes.agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).first()[0] or 0.0
        odds = (1 - agree[group]) / agree[group]
        cost, near, flips = [0.0], 1.0, 1
        for t in range(distance + 1):
            if t:
                near += sum(np.prod(odds[list(c)]) for c in combinations(range(len(group)), t))
                flips += len(list(combinations(group, t)))
            cost.append(equal * near + rows * flips)
        costs.append(cost)
    thresholds = allocate_thresholds(costs, distance)

    probes = [
        F.struct(F.lit(i).alias("part"), F.lit(flip).alias("flip"), F.lit(mask).alias("mask"))
        for i, (group, mask, t) in enumerate(zip(groups, masks, thresholds))
        for flip in _flips(group, t)
    ]
    probed = prints.select("bits", F.explode(F.array(*probes)).alias("p")).select(
        "bits",
        F.col("p.part").alias("part"),
        F.col("bits").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("key"),
        (F.col("p.flip") == 0).alias("own"),
    )
    sizes = probed.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(probed.join(sizes, ["part", "key"]), "fingerprint-buckets")

    few = members.where(F.col("n") <= bucket_rows)
    left = few.where("own").select("part", "key", F.col("bits").alias("a"))
    right = few.select("part", "key", F.col("bits").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    compared = left.join(right, ["part", "key"]).where((F.col("a") != F.col("b")) & (apart <= distance))
    crowded = members.where(F.col("n") > bucket_rows).select("bits").distinct()
    return compared.select("a", "b").unionByName(_links_by_neighbours(crowded, distance)).distinct()


def _links_by_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints that have a neighbour in common.

    Two fingerprints within ``distance`` (an even number, else one more is
    searched and checked) have a common neighbour half that far from both.  A
    neighbour is shared by at most as many fingerprints as it has neighbours
    itself, so the groups are bounded whatever the data.
    """
    radius = (distance + 1) // 2
    near = [F.lit(flip) for flip in _flips(range(BITS), radius)]
    met = (
        prints.select("bits", F.explode(F.array(*near)).alias("flip"))
        .groupBy(F.col("bits").bitwiseXOR(F.col("flip")).alias("at"))
        .agg(F.collect_list("bits").alias("all"))
        .where(F.size("all") > 1)
    )
    if distance % 2 == 0:
        pairs = met.select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
    else:
        pairs = met.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    distance: int = 2,
    parts: int = 3,
) -> DataFrame:
    """Return ``(id, bits, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``distance`` bits apart, the row's own included.  Equal
    fingerprints are searched once, however many documents share them.  Null,
    empty and blank texts have fingerprint 0 and link like any other.  Rows with
    a null id take part, but a component of such rows only has a null id.
    Repeated rows are returned as often as they come.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("id").alias("first_id")), "fingerprints-distinct")
    roots = connected_components(near_duplicate_links(distinct.select("bits"), distance, parts))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    rooted = stored(rooted, "fingerprints-rooted")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("bits", "component_id"), "fingerprints-named")
    return prints.join(named, "bits").select("id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one document of each group, the one with the smallest id; rows without an id stay.

    Rows that repeat an id are copies of one document and stay together.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    gone = groups.where("id <> component_id").select(F.col("id").alias("__gone")).distinct()
    return docs.join(gone, docs[id_col].cast("long") == gone["__gone"], "left_anti")


def _as_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: Sequence[int], radius: int) -> list[int]:
    """Every way to change at most ``radius`` of ``bits``, as signed masks; none for radius -1."""
    return [_signed(sum(1 << b for b in c)) for r in range(radius + 1) for c in combinations(bits, r)]
