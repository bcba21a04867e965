"""Per-word properties, worked out once per distinct word and looked up for whole texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

REMEMBERED_WORDS = 700_000


class WordTable(dict):
    """Maps words to rows of numeric columns, so a text becomes a few numpy look-ups.

    ``describe(word)`` gives the values of one word in the order of ``dtypes``.
    Once ``limit`` words are known the table starts afresh at the next text.
    """

    def __init__(self, describe: Callable[[str], tuple], dtypes: Sequence[str], limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.describe, self.limit = describe, limit
        self.columns = [np.zeros(1024, t) for t in dtypes]

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.columns[0]):
            self.columns = [np.concatenate([c, np.zeros_like(c)]) for c in self.columns]
        for column, value in zip(self.columns, self.describe(word)):
            column[row] = value
        self[word] = row
        return row

    def look_up(self, words: list[str]) -> list[np.ndarray]:
        if len(self) > self.limit:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return [column[rows] for column in self.columns]
