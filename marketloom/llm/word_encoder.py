"""Token ids of many texts, with each distinct word encoded once."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids are remembered at a time; they are forgotten together.
REMEMBERED_WORDS = 1_000_000
#: New words that are encoded as one text; the tokenizer takes longer for each word of a long text.
WORDS_AT_ONCE = 50
#: A word as it follows a space, or as it follows a line end that it begins with.
WORD = re.compile(r"\n?\S+")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer whose tokens do not cross words.

    Such a tokenizer starts a token at every single space and before and after
    every single line end, so a text's ids are those of its words in order.
    Texts in which white space meets white space are encoded whole.
    Ids are bytes: little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        space, line_end = self._encode([" ", "\n"])
        #: Ids by word: a word after a line end starts with it, any other follows a space.
        self._known: dict[str, bytes] = {}
        self._line_end_size = line_end.nbytes
        marks = tuple(self._tokenizer.id_to_token(int(i[0]))[0] for i in (space, line_end))
        self._opens_word = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        for token, i in self._tokenizer.get_vocab().items():
            self._opens_word[i] = token.startswith(marks)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens; null counts as empty."""
        # The line end put before a text makes its first word like that of any line.
        lines = [("\n" + (t or "")).replace("\n", " \n")[1:] for t in texts]
        split = pc.split_pattern(pa.array(lines, pa.large_string()), " ")
        words = split.values.dictionary_encode()
        # Through NumPy, since to_pylist makes a scalar of each string first.
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        found = list(map(self._known.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None and WORD.fullmatch(distinct[i])]
        for i, ids in zip(new, self._encode_words([distinct[i] for i in new]), strict=True):
            found[i] = self._known[distinct[i]] = ids
        # The texts look words up by number among the distinct ones, not by content among all known.
        # What is no single word has no ids: white space that may form one token with its neighbours.
        ids_of, numbers, bounds, out = found.__getitem__, words.indices.to_numpy(), split.offsets.to_numpy().tolist(), []
        for text, start, end in zip(texts, bounds, bounds[1:]):
            try:
                out.append(b"".join(map(ids_of, numbers[start:end].tolist()))[self._line_end_size :])
            except TypeError:
                out.append(self._encode([text or ""])[0].tobytes())
        return out

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, encoded several in one text and told apart by the tokens that open one."""
        if not words:
            return []
        spaced = [w if w[0] == "\n" else " " + w for w in words]
        joined = ["".join(spaced[i : i + WORDS_AT_ONCE]) for i in range(0, len(spaced), WORDS_AT_ONCE)]
        ids = np.concatenate(self._encode(joined))
        starts = (np.flatnonzero(self._opens_word[ids]) * ids.itemsize).tolist()
        content = ids.tobytes()
        return [content[a:b] for a, b in zip(starts, [*starts[1:], len(content)])]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in encoded]


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, kept with its words from task to task."""
    return WordEncoder(tokenizer_file)
