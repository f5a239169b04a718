"""Byte-level BPE encoding and decoding as relational queries.

The words of a partition are rows of tokens by position.  A recursive query
joins neighbouring tokens with the table of merges and contracts, in every word
at once, the leftmost pair of the lowest rank, until no word has a pair left.
Decoding joins ids with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pandas as pd
import regex

#: Words whose ids are remembered at a time; they are forgotten together.
REMEMBERED_WORDS = 1_000_000
#: Longer words would take a query step for each of their tokens; see merge_long_word.
LONGEST_QUERIED = 63
WORDS_A_QUERY = 50_000
TOKENS_A_QUERY = 1_000_000
MEETING_SPACES = regex.compile(r"\p{White_Space}\p{White_Space}")

CONTRACT = """
WITH RECURSIVE tokens(word, pos, id, next_pos, next_id, step) AS (
    SELECT word, pos, id, next_pos, next_id, 0 FROM letters
  UNION ALL (
    WITH pairs AS (
        -- Rank, position and end of a pair in one number, so that the least is the leftmost of the lowest rank.
        SELECT t.word, min((m.merged::BIGINT * 64 + t.pos) * 64 + t.next_pos) AS best
        FROM tokens t JOIN merges m ON m.head = t.id AND m.tail = t.next_id
        GROUP BY t.word
    ),
    contracted AS (
        SELECT word, best // 4096 AS merged, best // 64 % 64 AS spot, best % 64 AS gone,
               t.next_pos AS next_pos, t.next_id AS next_id
        FROM pairs JOIN tokens t USING (word)
        WHERE t.pos = best % 64
    )
    SELECT t.word, t.pos,
           CASE WHEN t.pos = c.spot THEN c.merged ELSE t.id END,
           CASE WHEN t.pos = c.spot THEN c.next_pos ELSE t.next_pos END,
           CASE WHEN t.pos = c.spot THEN c.next_id WHEN t.next_pos = c.spot THEN c.merged ELSE t.next_id END,
           t.step + 1
    FROM tokens t JOIN contracted c USING (word)
    WHERE t.pos <> c.gone
  )
)
SELECT word, list(id ORDER BY pos) AS ids
FROM tokens JOIN (SELECT word, max(step) AS step FROM tokens GROUP BY word) USING (word, step)
GROUP BY word
"""

DECODE = """
SELECT doc, string_agg(letters, '' ORDER BY pos) AS text
FROM ids JOIN vocabulary USING (id)
GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a ``.tiktoken`` file; a token's rank is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word, pair by pair from a heap: for words of any length."""
    ends = list(range(1, len(word) + 1))  # where the token that starts here ends, 0: none does
    starts = list(range(-1, len(word) - 1))  # where the token before it starts
    heap = []

    def offer(at: int) -> None:
        if at >= 0 and ends[at] < len(word):
            rank = ranks.get(word[at : ends[ends[at]]])
            if rank is not None:
                heapq.heappush(heap, (rank, at, ends[ends[at]]))

    for at in range(len(word) - 1):
        offer(at)
    while heap:
        _, at, end = heapq.heappop(heap)
        middle = ends[at]
        if not middle or middle == len(word) or ends[middle] != end:
            continue  # one of the two has been merged since
        ends[at], ends[middle] = end, 0
        if end < len(word):
            starts[end] = at
        offer(at)
        offer(starts[at])
    return [ranks[word[at:end]] for at, end in enumerate(ends) if end]


class BytePairCodec:
    """Encodes and decodes texts by the ranks of a vocabulary.

    ``pattern`` splits a text into the words that are encoded separately.  It
    must not join a letter, digit or sign with white space after it.
    """

    def __init__(self, ranks_file: str, pattern: str):
        self._ranks = read_ranks(ranks_file)
        self.size = max(self._ranks.values()) + 1
        self._pattern = regex.compile(pattern)
        self._known: dict[str, bytes] = {}
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        tokens = pd.DataFrame({"id": self._ranks.values(), "letters": [t.decode("latin-1") for t in self._ranks]})
        pairs = [
            (self._ranks[token[:i]], self._ranks[token[i:]], rank)
            for token, rank in self._ranks.items()
            for i in range(1, len(token))
            if token[:i] in self._ranks and token[i:] in self._ranks
        ]
        merges = pd.DataFrame(pairs, columns=["head", "tail", "merged"])
        self._db.execute("CREATE TABLE vocabulary AS SELECT id::INTEGER AS id, letters FROM tokens")
        self._db.execute("CREATE TABLE merges AS SELECT * FROM merges")

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        texts = [self._units(t or "") for t in texts]
        new = set().union(*texts).difference(self._known)
        split = {unit: self._pattern.findall(unit) for unit in new}
        self._known.update(self._encode_words(set().union(*split.values()).difference(self._known)))
        known = self._known.__getitem__
        self._known.update([(unit, b"".join(map(known, words))) for unit, words in split.items()])
        known = self._known.__getitem__
        return [np.frombuffer(b"".join(map(known, units)), dtype="<u4") for units in texts]

    def decode(self, documents: Sequence[np.ndarray]) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        out = [b""] * len(documents)
        for some in _runs([len(d) for d in documents], TOKENS_A_QUERY):
            sizes = [len(documents[i]) for i in some]
            every = np.concatenate([documents[i] for i in some]).astype(np.int32)
            ids = pd.DataFrame({"doc": np.repeat(some, sizes), "pos": np.arange(len(every)), "id": every})
            result = self._db.execute(DECODE).fetchnumpy()
            del ids
            for doc, text in zip(result["doc"], result["text"]):
                out[doc] = text.encode("latin-1")
        return out

    def _units(self, text: str) -> list[str]:
        """Parts of a text that are split into words separately: where no white space meets, each word with its space."""
        if MEETING_SPACES.search(text):
            return self._pattern.findall(text)
        units = []
        for i, line in enumerate(text.split("\n")):
            first, *others = line.split(" ")
            units += ["\n"] * bool(i) + [first] + [" " + word for word in others]
        return units

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of distinct words, as little-endian 32-bit integers."""
        found, queried = {}, []
        for word in words:
            letters = word.encode("utf-8", "surrogatepass")
            if letters in self._ranks:
                found[word] = [self._ranks[letters]]
            elif len(letters) > LONGEST_QUERIED:
                found[word] = merge_long_word(letters, self._ranks)
            else:
                queried.append((word, letters))
        single = np.array([self._ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        for i in range(0, len(queried), WORDS_A_QUERY):
            some = queried[i : i + WORDS_A_QUERY]
            sizes = np.array([len(letters) for _, letters in some])
            every = np.frombuffer(b"".join(letters for _, letters in some), dtype=np.uint8)
            ends = np.cumsum(sizes)
            pos = np.arange(len(every)) - np.repeat(ends - sizes, sizes)
            ids = single[every]
            following = np.append(ids[1:], -1)
            following[ends - 1] = -1
            letters = pd.DataFrame(
                {
                    "word": np.repeat(np.arange(len(some), dtype=np.int32), sizes),
                    "pos": pos.astype(np.int32),
                    "id": ids,
                    "next_pos": (pos + 1).astype(np.int32),
                    "next_id": following,
                }
            )
            result = self._db.execute(CONTRACT).fetchnumpy()
            del letters
            found.update((some[w][0], ids) for w, ids in zip(result["word"], result["ids"]))
        return {word: np.asarray(ids, dtype="<u4").tobytes() for word, ids in found.items()}


@functools.lru_cache(maxsize=2)
def byte_pair_codec(ranks_file: str, pattern: str) -> BytePairCodec:
    """The codec of this Python worker, kept with its words from task to task."""
    return BytePairCodec(ranks_file, pattern)


def _runs(sizes: Iterable[int], most: int) -> list[list[int]]:
    """Consecutive numbers of entries whose sizes sum to ``most`` or which are single; empty ones left out."""
    runs, total = [], most + 1
    for i, size in enumerate(sizes):
        if not size:
            continue
        if total + size > most:
            runs.append([])
            total = 0
        runs[-1].append(i)
        total += size
    return runs
