"""Token ids of recurring words, looked up for a whole block of text at once."""

from __future__ import annotations

import numpy as np

KEPT_WORDS = 1_000_000


class WordTable:
    """Maps 64-bit hashes of words to their token ids.

    Everything lies in a few flat arrays, about 35 bytes a word, so a Python
    worker can keep very many. Once it has ``KEPT_WORDS`` it starts anew.
    """

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        """Free the memory."""
        self.keys = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, "<u4")

    def unknown(self, keys: np.ndarray) -> np.ndarray:
        """Places in the ascending ``keys`` of those that the table lacks; a full table forgets all first."""
        if len(self.keys) > KEPT_WORDS:
            self.forget()
        if not len(self.keys):
            return np.arange(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] != keys)

    def add(self, keys: np.ndarray, encodings: list[bytes]) -> None:
        """Add ascending ``keys`` that the table lacks."""
        count = np.array([len(e) // 4 for e in encodings], np.int32)
        first = len(self.ids) + np.cumsum(count, dtype=np.int64) - count
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.count = (np.insert(old, at, new) for old, new in ((self.keys, keys), (self.first, first), (self.count, count)))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encodings), "<u4")])

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place in ``ids`` and number of ids of each of the known ``keys``."""
        at = np.searchsorted(self.keys, keys)
        return self.first[at], self.count[at]
