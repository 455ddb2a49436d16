"""Fast lookup of what a task needs to know of each word, computed once per word."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class WordTable(dict):
    """Maps a word to its row in ``rows``; a new word's row is computed by ``describe``.

    Texts repeat most of their words, so a dictionary lookup replaces hashing or parsing
    them again. The table starts afresh once it holds ``limit`` words, which bounds its memory.
    """

    def __init__(self, describe: Callable, dtype, limit: int = 500_000):
        super().__init__()
        self.describe, self.limit = describe, limit
        self.rows = np.empty(1024, dtype)

    def __missing__(self, word) -> int:
        at = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
        self.rows[at] = self.describe(word)
        self[word] = at
        return at

    def numbers(self, words: Sequence) -> np.ndarray:
        """The row number of each of ``words``."""
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def look_up(self, words: Sequence) -> np.ndarray:
        """The rows of ``words``, in order."""
        if len(self) > self.limit:
            self.clear()
        # The numbers are complete before the rows are read, as new words may replace ``rows``.
        at = self.numbers(words)
        return self.rows[at]
