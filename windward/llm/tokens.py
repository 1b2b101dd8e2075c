"""Fast exact tokenization on executors.

Both kinds of byte-pair tokenizers supported here never let a token cross from a
word into the white space after it.  A text is therefore cut into words (each
with the space before it) and runs of white space, every distinct piece goes
through the tokenizers library once per worker, and a text's ids are the joined
ids of its pieces.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
#: Characters with the Unicode property White_Space.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word before a full stop, comma or white space goes without it, which makes distinct pieces fewer.
_PIECES = re.compile(
    f" ?[{_LETTERS}]+(?=[.,{_WHITE}]|\\Z)| ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
_WORD = re.compile(f" [{_LETTERS}]+")
_MOST_PIECES = 800_000
_JOINED = 256


class TextEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        joined = np.fromiter(chain.from_iterable(found), ID_TYPE).tobytes()
        ends = np.cumsum([0, *map(len, found)]).tolist()
        return [joined[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]

    def _learn_words(self, words: list[str]) -> None:
        """Encode words with a space before them many at a time, which is faster than each alone."""
        groups = [words[at : at + _JOINED] for at in range(0, len(words), _JOINED)]
        for group, found in zip(groups, self.tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False)):
            ids, word = np.array(found.ids, ID_TYPE).tobytes(), np.array(found.word_ids)
            cuts = [0, *(4 * (np.flatnonzero(np.diff(word)) + 1)).tolist(), len(ids)]
            if len(cuts) == len(group) + 1:  # else some words were not cut apart, and go one by one
                self.known.update(zip(group, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [[] if any(s in t for s in self.special) else _PIECES.findall(t) for t in texts]
        if len(self.known) > _MOST_PIECES:
            self.known.clear()
        new = set(chain.from_iterable(cut)).difference(self.known)
        words = [p for p in new if _WORD.fullmatch(p)]
        for at in range(0, len(words), _JOINED * _JOINED):
            self._learn_words(words[at : at + _JOINED * _JOINED])
        others = list(new.difference(self.known))
        self.known.update(zip(others, self._ids(others)))
        ids = self.known
        return [
            b"".join([ids[p] for p in pieces]) if pieces or not text else self._ids([text])[0]
            for text, pieces in zip(texts, cut)
        ]


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, with its pieces kept from task to task."""
    return TextEncoder(path)
