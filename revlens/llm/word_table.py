"""Token ids of words, remembered within a task's process.

A tokenizer that never merges across word boundaries encodes every word the
same way wherever it stands, so a text is encoded by looking its words up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np

from revlens.llm.arrays import Numbering, offsets

#: Words kept unless told otherwise; about 100 MB. A full table starts anew, which costs only time.
CAPACITY = 1 << 19
#: Texts encoded at once.
PORTION = 500


class WordTable:
    """Looks up the ids of words; ``encode`` computes those of new words, in order."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[list[int]]], capacity: int = CAPACITY) -> None:
        self.encode, self.capacity = encode, capacity
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbering()
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def ids(self, texts: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, given as words, and where each text's ids begin and end."""
        if len(self.numbers) > self.capacity:
            self.clear()
        numbered = [self.numbers.of(words) for words in texts]
        new = list(self.encode(list(islice(self.numbers, len(self.starts) - 1, None))))
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(new), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + offsets(map(len, new))[1:]])
        words = np.concatenate(numbered)
        begin = self.starts[words]
        bounds = offsets(self.starts[words + 1] - begin)
        place = np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], np.diff(bounds))
        return self.flat[place], bounds[offsets(map(len, numbered))]


def portions(items: list) -> Iterator[list]:
    """A list in parts of at most ``PORTION`` items."""
    for at in range(0, len(items), PORTION):
        yield items[at : at + PORTION]
