"""Encodings of recurring words, kept in a Python worker."""

from __future__ import annotations

from collections.abc import Callable

KEPT_WORDS = 150_000


class WordCache:
    """Maps words to their encodings; words not met for a while are forgotten, so memory stays bounded."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free the memory, at the end of a task."""
        self.recent, self.older = {}, {}

    def _learn(self, words: set[str]) -> None:
        """Make sure that all ``words`` are in ``recent``; new ones are encoded in one call."""
        if len(self.recent) > KEPT_WORDS:
            self.recent, self.older = {}, self.recent
        missing = words.difference(self.recent)
        back = {w for w in missing if w in self.older}
        self.recent.update((w, self.older[w]) for w in back)
        new = list(missing.difference(back))
        if new:
            self.recent.update(zip(new, self.encode(new)))

    def each(self, words: list[str]) -> list[bytes]:
        """The encoding of each word."""
        self._learn(set(words))
        return list(map(self.recent.__getitem__, words))

    def joined(self, texts: list[list[str]]) -> list[bytes]:
        """The encodings of each text's words in a row."""
        self._learn(set().union(*texts))
        return [b"".join(map(self.recent.__getitem__, words)) for words in texts]
