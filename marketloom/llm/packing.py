"""Documents packed into training sequences, by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of its pieces' squared lengths, what attention within documents costs).  Pieces
go in from the longest to the shortest, each to the open sequence whose
remaining capacities it fills best.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.storage import stored
from marketloom.llm.word_encoder import word_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"
DOCS_AT_ONCE = 200
#: Sequences that one task may number.
TASK_NUMBERS = 1 << 40


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each capacity counts when a sequence is chosen.

    Without ``documents`` or ``attention``, those limits are what ``tokens``
    allows anyway.  ``fit`` is "norm" (the smallest weighted norm of what would
    remain) or "dot" (the largest weighted product of piece and remainder).
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.2, 0.2)
    fit: str = "norm"

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=float)


def cut(n_tokens: int, longest: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: whole ones, after a shorter first one where it takes one."""
    first = n_tokens % longest
    starts = range(first, n_tokens, longest)
    return [(0, first)] * bool(first) + [(s, longest) for s in starts]


def encode_pieces(
    docs: DataFrame, tokenizer_file: str, longest: int, id_col: str, text_col: str, end_id: int = 0
) -> DataFrame:
    """Every document's pieces with the CRC-32 of their ids; see :data:`PIECES`."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer_file), struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for i in range(0, len(batch), DOCS_AT_ONCE):
                some = batch.iloc[i : i + DOCS_AT_ONCE]
                for doc_id, ids in zip(some["id"], encoder.encode(some["text"])):
                    ids += end
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, longest)):
                        crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                        rows.append((doc_id, piece, start, length, crc))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).where("id is not null")
    return rows.mapInPandas(encode, PIECES)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; ``lengths`` must not increase.

    Every piece must fit an empty sequence.  Equal choices go to the sequence
    that was opened first.
    """
    full = capacity.vector()
    weights = np.array(capacity.weights)
    sizes = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2])
    if len(sizes) and (sizes > full).any():
        raise ValueError("a piece is larger than a sequence")
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    left, number = np.empty((256, 3)), np.empty(256, dtype=np.int64)
    n_open = opened = 0
    smallest = sizes[-1] if len(sizes) else full
    for i, size in enumerate(sizes):
        after = left[:n_open] - size
        fits = np.flatnonzero((after >= 0).all(axis=1))
        if len(fits):
            if capacity.fit == "dot":
                at = fits[np.argmax((left[fits] / full) @ (weights * size / full))]
            else:
                at = fits[np.argmin((after[fits] / full) ** 2 @ weights)]
        else:
            if n_open == len(left):
                left, number = np.concatenate([left, left]), np.concatenate([number, number])
            at, n_open = n_open, n_open + 1
            left[at], number[at], opened = full, opened, opened + 1
        sequence[i], offset[i] = number[at], full[0] - left[at, 0]
        left[at] -= size
        if (left[at] < smallest).any():  # nothing fits there any more
            left[at : n_open - 1], number[at : n_open - 1] = left[at + 1 : n_open].copy(), number[at + 1 : n_open].copy()
            n_open -= 1
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    capacity: Capacity = Capacity(),
    end_id: int = 0,
    pieces_a_task: int = 16_000,
) -> DataFrame:
    """Place every token of ``docs`` in a sequence: a row per piece, as in :data:`PLACED`.

    Documents are encoded whole and end with ``end_id``; a null text is empty.
    Only those longer than a sequence are cut.  Rows without an id are left
    out; rows that repeat an id are each packed.

    The pieces are dealt by hash to groups of about ``pieces_a_task``, each
    packed by itself, which costs about one unfilled sequence per group.
    """
    longest = int(min(capacity.tokens, capacity.vector()[2] ** 0.5))
    pieces = stored(encode_pieces(docs, tokenizer_file, longest, id_col, text_col, end_id), "pieces")
    groups = max(1, round(pieces.count() / pieces_a_task))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts).sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        numbered = TaskContext.get().partitionId() * TASK_NUMBERS + sequence
        yield rows.assign(sequence_id=numbered, offset=offset)

    return pieces.repartition(groups, "doc_id", "piece").mapInPandas(pack, PLACED)
