"""A value for every word of many texts, computed once for each distinct word that a worker meets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from arrears.llm.textkit import PLAIN, Words, find_words

#: Distinct words that a worker remembers before it starts anew.
REMEMBERED = 1_500_000


class WordMemo:
    """Maps words to integers by their 64-bit hashes; ``compute`` gets the words that are new."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], forget: Callable[[], None] = lambda: None):
        self.compute, self.forget = compute, forget
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
        """The words of the texts (what stands between white space), and the value of each."""
        words = find_words(data, offsets, PLAIN)
        if not len(words.hashes):
            return words, np.zeros(0, np.int64)
        if len(self.keys) > REMEMBERED:
            self.keys, self.values = self.keys[:0], self.values[:0]
            self.forget()
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, distinct)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == distinct[known]
        new = np.flatnonzero(~known)
        if len(new):
            buffer = data.tobytes()
            at = first[new]
            found = self.compute([buffer[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
            self.keys = np.insert(self.keys, place[new], distinct[new])
            self.values = np.insert(self.values, place[new], found)
            place = np.searchsorted(self.keys, distinct)
        return words, self.values[place][which]
