"""Encode texts word by word, each distinct word once.

Byte-level split patterns always start a new pre-token at a space that a
non-space character follows.  So a text may be cut there, each part encoded on
its own, and the results joined, with the same ids as for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

ODD_SPACE = re.compile(r" (?!\S)")
WORD_START = re.compile(r" (?=\S)")
MAX_WORDS = 300_000  # the cache starts anew beyond this; long words are not kept
MAX_LENGTH = 200


class WordCache:
    """``encode`` gives the ids of a string as bytes.

    ``encode_words`` does so for a list of words that each start with a space,
    where that can be done faster together.
    """

    def __init__(self, encode: Callable[[str], bytes], encode_words: Callable[[list[str]], list[bytes]] | None = None):
        self.encode_one = encode
        self.encode_words = encode_words or (lambda words: [encode(w) for w in words])
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as bytes."""
        rest = iter(texts)
        while group := list(islice(rest, 64)):
            yield from self._encode(group)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        known, parts = self.known, []
        for text in texts:
            words = WORD_START.split(text) if ODD_SPACE.search(text) else text.split(" ")
            parts.append((words[0], words[1:]))
        new = list(set().union(*(words for _, words in parts)).difference(known))
        once = {}
        for word, ids in zip(new, self.encode_words([" " + w for w in new]), strict=True):
            (known if len(word) <= MAX_LENGTH else once)[word] = ids
        for first, words in parts:
            first = self.encode_one(first)
            try:
                yield first + b"".join(map(known.__getitem__, words))
            except KeyError:
                yield first + b"".join([known[w] if w in known else once[w] for w in words])
