"""Toxicity of documents by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one that adds
toxic passages.  A word that is typical of toxic text compresses better with
the second.  Each word is compressed in a window of its own, between two copies
of a frame that both dictionaries hold, so that lengths are comparable to the
byte.  The largest savings of a document are calibrated to a probability.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most, by class.
TOXIC_SAMPLE, ORDINARY_SAMPLE = 1500, 3000
ORDINARY_BYTES, TOXIC_BYTES = 32_768, 8_192
#: Bytes at the start of a word that related words share.
STEM = 4
#: Bytes that stand before and after a word and never occur in UTF-8 text.
FRAME = bytes(range(0xF8, 0x100)) * 2 + bytes(range(0xFF, 0xF7, -1)) * 2
#: Words whose savings are remembered at a time; they are forgotten together.
REMEMBERED_WORDS = 400_000
TOP = 4


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def toxic_words(toxic: Sequence[set[bytes]], ordinary: Sequence[set[bytes]]) -> list[bytes]:
    """Words of toxic documents whose first bytes are commoner there than chance allows, the rarest first.

    Chance is judged over all beginnings at once: the evidence for one must
    exceed the logarithm of their number.
    """
    stems = [Counter(stem for doc in docs for stem in {w[:STEM] for w in doc}) for docs in (toxic, ordinary)]
    share = len(toxic) / max(1, len(toxic) + len(ordinary))
    enough = math.log(max(2, len(stems[0] | stems[1]))) + 1
    telling = set()
    for stem, n in stems[0].items():
        others = stems[1][stem]
        rate = n / (n + others)
        evidence = n * math.log(rate / share) + (others * math.log((1 - rate) / (1 - share)) if others else 0.0)
        if rate > 2 * share / (1 + share) and evidence > enough:
            telling.add(stem)
    found = Counter(word for doc in toxic for word in doc)
    return [word for word, _ in reversed(found.most_common()) if word[:STEM] in telling]


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibration of what they save."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(TOP + 3))
    _known: dict[bytes, int] = field(default_factory=dict)
    _packers: tuple | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_packers": None}

    def saving(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one in the word's window."""
        if self._packers is None:
            options = zstandard.ZstdCompressionParameters.from_level(
                12, write_content_size=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS
            )
            packers = []
            for content in (self.ordinary, self.ordinary + self.toxic):
                known = zstandard.ZstdCompressionDict(content + FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=options)
                packers.append(zstandard.ZstdCompressor(dict_data=known, compression_params=options))
            self._packers = tuple(packers)
        window = FRAME + b" " + word + b" " + FRAME
        ordinary, toxic = self._packers
        return len(ordinary.compress(window)) - len(toxic.compress(window))

    def features(self, text: str | None) -> np.ndarray:
        """The largest savings among the words of a text, their mean, its length and one."""
        words = words_of(text)
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.saving(word)
        savings = sorted(map(known.__getitem__, words), reverse=True)
        top = (savings + [0] * TOP)[:TOP]
        mean = sum(s for s in savings if s > 1) / max(1, len(savings))
        return np.array([*top, mean, math.log1p(len(words)), 1.0])

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        return float(_logistic(self.features(text) @ self.weights))


def train_dictionaries(toxic: Sequence[str | None], ordinary: Sequence[str | None]) -> ToxicityModel:
    """The two dictionaries of labelled texts, without a calibration."""
    toxic_docs, ordinary_docs = ([set(words_of(t)) for t in texts] for texts in (toxic, ordinary))
    samples = [s for t in ordinary for s in _samples(t)]
    random.Random(0).shuffle(samples)
    try:
        common = zstandard.train_dictionary(ORDINARY_BYTES, samples[:20_000]).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it all
        common = b" ".join(samples)[:ORDINARY_BYTES]
    passages = b" ".join(toxic_words(toxic_docs, ordinary_docs))
    return ToxicityModel(common, b" " + passages[-TOXIC_BYTES:] + b" ")


def fit(toxic: Sequence[str | None], ordinary: Sequence[str | None], toxic_share: float) -> ToxicityModel:
    """Train on labelled texts of both kinds; ``toxic_share`` is how common toxic ones are.

    The calibration sees each half of the texts through dictionaries of the
    other half, as it will see unknown texts.  Without texts of both kinds the
    model gives every text ``toxic_share``.
    """
    toxic_share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    prior = math.log(toxic_share / (1 - toxic_share))
    if len(toxic) < 2 or len(ordinary) < 2:
        model = ToxicityModel(b"", b"")
        model.weights[-1] = prior
        return model
    rows, labels = [], []
    for half in (0, 1):
        other = train_dictionaries(toxic[1 - half :: 2], ordinary[1 - half :: 2])
        for label, texts in ((1, toxic[half::2]), (0, ordinary[half::2])):
            rows += [other.features(t) for t in texts]
            labels += [label] * len(texts)
    model = train_dictionaries(toxic, ordinary)
    model.weights = _fit_logistic(np.array(rows), np.array(labels))
    model.weights[-1] += prior - math.log(len(toxic) / len(ordinary))
    return model


def _samples(text: str | None, size: int = 120) -> Iterator[bytes]:
    content = (text or "").lower().encode("utf-8", "surrogatepass")
    return (content[i : i + size] for i in range(0, len(content), size))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last column is not penalised."""
    weights = np.zeros(rows.shape[1])
    penalty = np.diag([ridge] * (rows.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        chance = _logistic(rows @ weights)
        slope = rows.T @ (labels - chance) - penalty @ weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        weights += np.linalg.solve(curve, slope)
    return weights


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Fit a model on the labelled rows of ``docs``.

    At most :data:`TOXIC_SAMPLE` toxic and :data:`ORDINARY_SAMPLE` ordinary documents are used, those
    with the smallest hashes of their ids; their shares are counted over all labels.
    """
    marked = labels.where(labels[label_col].isin(0, 1)).select(
        labels[id_col].alias("id"), labels[label_col].alias("toxic"), F.xxhash64(labels[id_col]).alias("draw")
    )
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    drawn = [
        marked.where(F.col("toxic") == kind).orderBy("draw", "id").limit(most)
        for kind, most in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE))
    ]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # bounded by the two sample sizes
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(chosen, "id")
    rows = sorted(texts.select("draw", "id", "toxic", "text").collect())
    by_kind: dict[int, list[str | None]] = {0: [], 1: []}
    for row in rows:
        by_kind[row["toxic"]].append(row["text"])
    return fit(by_kind[1], by_kind[0], counts.get(1, 0) / max(1, sum(counts.values())))


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic; null and empty texts get one too."""

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{score_col: [model.score(t) for t in batch[text_col]]})

    kept = docs.select([docs[c] for c in docs.columns if c != score_col])
    return kept.mapInPandas(score, kept.withColumn(score_col, F.lit(0.0)).schema)


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns."""
    scored = score_texts(docs, model, text_col, "__toxicity")
    return scored.where(F.col("__toxicity") < threshold).select(*docs.columns)
