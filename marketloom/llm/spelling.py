"""Spelling variants: words one letter apart, and the common form of each rare one.

The letters of a word, each with its number, are the ones of a long binary vector.
One inserted, deleted or replaced letter changes at most two of them.  The
alphabet is split in four parts, so two such words agree in at least two whole parts:
every choice of two parts gives a signature, and near words share one.  They also
share their first or their last half, which the signature covers too.  Words with an
equal signature are joined and verified; no other pair is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
PARTS = 4
# Letters that may differ between the multisets of two near words.
MOST_CHANGED = 2


def document_words(docs: DataFrame, text_col: str = "text", *, min_length: int = 1, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row ``word`` for every run of letters in the whole texts, A-Z lower-cased.

    Runs under ``min_length`` letters are left out.  A null text has none.  ``carry`` names
    columns of ``docs`` to keep.
    """
    # A possessive count takes whole runs only and never tries them again.
    runs = F.regexp_extract_all(docs[text_col], F.lit(f"[{LETTERS}]{{{min_length},}}+"), F.lit(0))
    found = docs.select(*(docs[c] for c in carry), F.explode(runs).alias("word"))
    lowered = F.translate("word", ascii_uppercase, ascii_lowercase)
    return found.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lowered).otherwise(F.col("word")))


def spelling_variants(words: DataFrame, *, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Group the distinct values of ``words.word`` by spelling.

    Only words of ``min_length`` code points that occur ``min_count`` times count.  Two are
    near if one inserted, deleted or replaced code point makes them equal.  A word's
    ``form`` is its commonest near word, if that is at least ``times`` as common (ties: the
    first in code-point order), else null; ``root`` is where its forms lead to.  Returns
    ``word, form, root, n, n_near, form_n``, one row a word.  Nulls are no words.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= min_count), "words")
    near = near_words(counts)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    forms = counts.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "word", "left")
    commoner = -F.col("best.less") >= times * F.col("n")
    forms = forms.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(commoner, F.col("best.word")).alias("form"), F.when(commoner, -F.col("best.less")).alias("form_n"),
    )
    forms = stored(forms, "forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of near words in ``counts`` (word, n), both ways: ``word, near, near_n``."""
    parts = letter_parts(counts)
    # Of two near words one is as long as both are said to be, and the other as long or one longer.
    shorter = _signed(counts, parts, (0,)).select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    longer = _signed(counts, parts, (0, 1)).select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    pairs = shorter.join(longer, "key").where(once & (F.levenshtein("a", "b", 1) == 1))
    pairs = pairs.select("a", "a_n", "b", "b_n").distinct()
    ways = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(ways))


def letter_parts(counts: DataFrame) -> dict[str, int]:
    """Split the alphabet of the words into parts that hold about the same number of letters each."""
    letters = counts.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    loads, parts = [0] * PARTS, {}
    for letter, n in sorted(letters, key=lambda r: (-r[1], r[0])):
        parts[letter] = loads.index(min(loads))
        loads[parts[letter]] += n
    return parts


def _signed(counts: DataFrame, parts: dict[str, int], shorter_by: tuple[int, ...]) -> DataFrame:
    """``word, n, key``: one row for every signature of every word, taken as part of a pair
    whose shorter word has that many letters less."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = signatures(batch.column("word").to_pylist(), parts, shorter_by)
            ends = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), lists], ["word", "n", "keys"])

    signed = counts.select("word", "n").mapInArrow(sign, "word string, n long, keys array<long>")
    return signed.select("word", "n", F.explode("keys").alias("key"))


def signatures(words: list[str], parts: dict[str, int], shorter_by: tuple[int, ...]) -> np.ndarray:
    """One row of signatures a word.

    A part's letters are hashed to a sum, so their order does not matter; a signature mixes
    the sums of the parts it covers with a half of the word and the shorter word's length.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(lengths) - lengths
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    alphabet, letter = np.unique(points, return_inverse=True)
    part = np.array([parts[chr(c)] for c in alphabet], np.int64)[letter]
    value = _mixed(points.astype(np.uint64))
    sums = [np.add.reduceat(np.where(part == p, value, np.uint64(0)), starts) for p in range(PARTS)]
    keys = []
    for less in shorter_by:
        halves = [(w[: (len(w) - less) // 2], w[len(w) - (len(w) - less) // 2 :]) for w in words]
        for side in (0, 1):
            text = pd.util.hash_array(np.array([h[side] for h in halves], object), categorize=False)
            place = _mixed(text + (lengths - less).astype(np.uint64) * np.uint64(2) + np.uint64(side))
            for number, covered in enumerate(combinations(range(PARTS), PARTS - MOST_CHANGED)):
                total = sum((sums[p] for p in covered), np.uint64(number))
                keys.append(_mixed(total) ^ place)
    return np.stack(keys, 1).view(np.int64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to another one."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``steps`` (word, root) to their last words; each round doubles how far one goes.

    Forms grow commoner at every step, so there are no circles.
    """
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if steps.where("next is not null").isEmpty():
            return steps.drop("next")
        steps = steps.drop("next")
