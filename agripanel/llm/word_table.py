"""What a worker remembers of words it has met, within a bounded number of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from sys import getsizeof
from typing import Any

# A table and its predecessor each take about this much; what an entry costs besides its word and value.
MOST_BYTES, ENTRY_BYTES = 24 << 20, 100


class WordTable:
    """The result of ``make`` for each word, made once while the word keeps coming up.

    A full table is put aside and a new one begun.  Words found in the one put aside move over, so
    those that recur stay known and rare ones are forgotten.
    """

    def __init__(self, make: Callable[[str], Any], most_bytes: int = MOST_BYTES):
        self.make, self.most_bytes = make, most_bytes
        self.bytes, self.known, self.older = 0, {}, {}

    def __reduce__(self):
        return WordTable, (self.make, self.most_bytes)

    def _find(self, word: str) -> Any:
        """The value of a word that is not in ``known``, from the table put aside or else made; it is kept."""
        value = self.older.pop(word, None) if self.older else None
        if value is None:
            value = self.make(word)
        self.known[word] = value
        self.bytes += ENTRY_BYTES + getsizeof(word) + getsizeof(value)
        return value

    def _make_room(self) -> None:
        if self.bytes > self.most_bytes:
            self.older, self.known, self.bytes = self.known, {}, 0

    def of(self, words: list[str]) -> Iterator[Any]:
        """The values of ``words``, in their order; all of them stay in ``known`` until the next call."""
        self._make_room()
        for word in set(words).difference(self.known):
            self._find(word)
        return map(self.known.__getitem__, words)

    def one(self, word: str) -> Any:
        """The value of a single word."""
        value = self.known.get(word)
        if value is None:
            self._make_room()
            value = self._find(word)
        return value
