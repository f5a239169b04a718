"""The language of a text, from letter n-grams and error-correcting output codes.

Every language has a codeword of plus and minus ones.  One binary classifier a
place predicts that place of the codeword from hashed n-grams of one to three
letters, and the language with the nearest codeword wins.  A place at which a
classifier is often wrong about a language weighs less in the distance to that
language, so a few wrong places do not decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 4096
LONGEST_GRAM = 3
UNKNOWN = "und"
# Texts are counted in blocks of about this many letters, however long one is.
BLOCK = 1 << 19
TEXTS_AT_ONCE = 500
# No letter has a code point beyond this one.
LAST_POINT = 0x3FFFF
CLEAR_SCORE = 0.6


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, and the classifier and weight of each place."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    key_col: str = "doc_id",
    *,
    sample_texts: int = 2000,
    sample_chars: int = 2000,
) -> LanguageModel:
    """Fit the model to a bounded sample of the labelled rows of ``docs``.

    Each language gives the same share of ``sample_texts`` texts, chosen by the hash
    of their key, and each text ``sample_chars`` characters from a place that the hash
    chooses.  Rows without a language or a letter teach nothing; rows that repeat
    may be drawn twice.  No labelled row, or one language only, is a valid model.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).alias("text"),
        F.xxhash64(F.lit(7), F.col(key_col)).alias("draw"),
    ).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    share = max(1, sample_texts // len(sizes))
    # Most rows are ruled out by a threshold on the hash before any are sorted.
    drawn = F.pmod("draw", F.lit(1 << 30)) / float(1 << 30)
    enough = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 4.0 * share / n + 20.0 / n))))
    spare = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    pieces = labelled.where(drawn <= enough[F.col("lang")]).select(
        "lang", "draw", F.substring("text", F.pmod("draw", spare).cast("int") + 1, F.lit(sample_chars)).alias("text")
    )
    order = Window.partitionBy("lang").orderBy("draw", "text")
    sample = pieces.withColumn("place", F.row_number().over(order)).where(F.col("place") <= share)
    return _fit(sample.select("lang", "text").toPandas())


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """``docs`` with the columns ``__lang``, ``__score`` and ``__ambiguous``.

    The score, from 0 to 1, says how near the chosen codeword is compared with all;
    a text is ambiguous if the second is nearly as near.  A text that is null or
    has no letter gets ``und`` with a score of 0, and so does every text if the
    model knows no language.  Whole texts are read; equal texts get equal results.
    ``carry`` names the columns of ``docs`` to return, all of them by default.
    """
    carry = docs.columns if carry is None else carry
    schema = StructType([docs.schema[c] for c in carry]).add("__lang", "string").add("__score", "double")

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[i : i + TEXTS_AT_ONCE]
                found = some["__lettered"].to_numpy(bool) & bool(model.languages)
                langs, scores = np.full(len(some), UNKNOWN, object), np.zeros(len(some))
                if found.any():
                    nearest, scores[found] = decode(model, gram_shares(some["__text"][found]))
                    langs[found] = np.array(model.languages, object)[nearest]
                yield some[carry].assign(__lang=langs, __score=scores)

    asked = docs.select(*carry, docs[text_col].alias("__text"), has_letter(docs[text_col]).alias("__lettered"))
    return asked.mapInPandas(predict, schema).withColumn("__ambiguous", F.col("__score") < CLEAR_SCORE)


def decode(model: LanguageModel, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest codeword for each row of n-gram shares, and its score."""
    margins = shares @ model.weights
    # The logistic loss of every place, were it plus or minus one in the codeword.
    as_plus, as_minus = np.logaddexp(0, -margins), np.logaddexp(0, margins)
    loss = as_plus @ (model.trust * (model.codes > 0)).T + as_minus @ (model.trust * (model.codes < 0)).T
    # Rounded, as the last digits depend on the other rows of a product of matrices.
    return loss.argmin(1), np.round(1 / np.exp(loss.min(1, keepdims=True) - loss).sum(1), 6)


def codewords(n: int) -> np.ndarray:
    """A codeword a language: all ways to split the languages in two while those are few, else random ones."""
    if n <= 5:
        places = [[1 if place >> i & 1 else -1 for i in range(n)] for place in range(1, 2 ** (n - 1))]
        return np.array(places, float).reshape(-1, n).T
    rng = np.random.default_rng(5)
    length = int(np.ceil(10 * np.log2(n)))
    drawn = [rng.choice([-1.0, 1.0], (n, length)) for _ in range(50)]
    # The best draw keeps its two nearest codewords furthest apart.
    return min(drawn, key=lambda codes: (codes @ codes.T - 2 * length * np.eye(n)).max())


def gram_shares(texts: Iterable[str]) -> np.ndarray:
    """One row a text: the square root of each n-gram bucket's share of all n-grams in the whole text."""
    texts = list(texts)
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    rows, block, size = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text), BLOCK):
            # A later piece begins with the end of the one before it, so that no n-gram is lost.
            piece = text[max(0, start - LONGEST_GRAM + 1) : start + BLOCK].lower()
            rows.append(row)
            block.append(piece if start else f" {piece}")
            size += len(block[-1])
            if size >= BLOCK:
                _count_grams(counts, rows, block)
                rows, block, size = [], [], 0
    if block:
        _count_grams(counts, rows, block)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _count_grams(counts: np.ndarray, rows: list[int], pieces: list[str]) -> None:
    """Add the n-grams of ``pieces`` to the given rows of ``counts``; what stands before a word is one blank."""
    points = np.frombuffer("".join(pieces).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    is_letter = _letter_table()[np.minimum(points, LAST_POINT)]
    kept = is_letter | np.append(is_letter[1:], False)
    letters, owner = np.where(is_letter, points, 0).astype(np.uint32)[kept], owner[kept]
    gram = np.zeros(len(letters), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        last = letters[n - 1 :]
        gram = gram[: len(last)] * np.uint32(0x01000193) + last + np.uint32(n)
        whole = owner[: len(last)] == owner[n - 1 :]
        bucket = (gram * np.uint32(0x9E3779B1) >> np.uint32(33 - BUCKETS.bit_length())).astype(np.int64)
        found = np.bincount((owner[: len(last)] * BUCKETS + bucket)[whole], minlength=len(pieces) * BUCKETS)
        # No text has two pieces in one block.
        counts[rows] += found.reshape(-1, BUCKETS)


_LETTERS: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Which code points are letters; made once a process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(LAST_POINT + 1)), bool))
    return _LETTERS[0]


def _fit(sample: pd.DataFrame, steps: int = 120) -> LanguageModel:
    """Logistic regression for all places of the codewords at once.

    Besides each sampled piece, a short part of it teaches what little text looks like.
    """
    languages = sorted(sample["lang"].unique())
    codes = codewords(len(languages))
    short = [t[: 20 + 7 * (i % 12)] for i, t in enumerate(sample["text"])]
    shares = np.concatenate([gram_shares(sample["text"]), gram_shares(short)])
    langs = np.tile(np.searchsorted(languages, sample["lang"].to_numpy(str)), 2)
    wanted = codes[langs].astype(np.float32)
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    ahead = weights.copy()
    for step in range(steps):
        wrong = wanted / (1 + np.exp(np.clip(wanted * (shares @ ahead), -50, 50)))
        moved = ahead + 4.0 * (shares.T @ wrong / len(shares) - 1e-5 * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    right = (shares @ weights) * wanted > 0
    trust = np.stack([right[langs == i].mean(0) + 1e-3 for i in range(len(languages))])
    return LanguageModel(languages, codes, weights, trust / np.maximum(trust.sum(1, keepdims=True), 1e-9) * codes.shape[1])
