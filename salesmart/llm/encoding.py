"""Token ids of whole texts under a byte-level BPE vocabulary.

Such a vocabulary never joins a character to white space that follows it, so a
text may be cut wherever white space begins and its parts encoded on their own.
Words recur, so each worker keeps the ids of the words it has met and encodes
only new ones.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import chain

import numpy as np

#: Unicode's White_Space characters
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

#: The tokenizer gets at most so many texts in one call.
AT_ONCE = 20


class ByteLevelEncoder:
    """Ids as a ``tokenizers`` file gives them for whole texts, without added special tokens."""

    def __init__(self, path: str, max_words: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._line_break = self._ids(["\n"])[0]
        self._known: dict[str, bytes] = {}
        self._max_words = max_words

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One array of ids (unsigned 32-bit, little-endian) per text."""
        found = []
        for at in range(0, len(texts), 500):
            parts = [_PARTS.findall(t) for t in texts[at : at + 500]]
            used = set(chain.from_iterable(parts))
            new = used.difference(self._known)
            if len(self._known) + len(new) > self._max_words:
                self._known = {w: self._known[w] for w in used.difference(new)}  # common words are among them
            self._learn(new)
            ids = self._known.__getitem__
            found += [np.frombuffer(b"".join(map(ids, p)), "<u4") for p in parts]
        return found

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, few texts at a time: what the tokenizer returns takes many times their size."""
        parts = (texts[at : at + AT_ONCE] for at in range(0, len(texts), AT_ONCE))
        return [np.array(x.ids, "<u4") for part in parts for x in self._tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Encode words that follow one space many at a time, a line break between them: it stays a token of its own."""
        plain = [w for w in new if w[0] == " " and not w[1:2].isspace() and len(w) > 1]
        groups = [plain[i : i + 200] for i in range(0, len(plain), 200)]
        for words, ids in zip(groups, self._ids(["\n".join(g) for g in groups])):
            stops = [*(4 * np.flatnonzero(ids == self._line_break)).tolist(), 4 * len(ids)]
            raw = ids.tobytes()
            self._known.update(zip(words, (raw[a:b] for a, b in zip([0, *(s + 4 for s in stops)], stops))))
        others = list(new.difference(plain))
        self._known.update(zip(others, (x.tobytes() for x in self._ids(others))))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> ByteLevelEncoder:
    """The encoder of this worker process, kept from task to task."""
    return ByteLevelEncoder(path)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
