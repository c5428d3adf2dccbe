"""Token ids of texts that repeat their parts: each distinct part is encoded once per worker."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from itertools import chain

import numpy as np

# Distinct parts that a worker remembers before it starts over.
REMEMBERED = 200_000
# Parts of texts that are looked up together, and new parts that are encoded together.
TOGETHER = 100_000
SLICE = 10_000


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + length), one after the other."""
    end = np.cumsum(lengths)
    return np.repeat(starts - end + lengths, lengths) + np.arange(end[-1] if len(end) else 0)


class PartIds:
    """Encodes texts given as lists of parts; `encode` maps new parts to flat ids and lengths."""

    def __init__(self, encode: Callable[[list[Hashable]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.code: dict[Hashable, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, new: list[Hashable]) -> None:
        """Encode new parts, a slice at a time, as encoders need far more room than the ids they return."""
        for k in range(0, len(new), SLICE):
            part = new[k:k + SLICE]
            self.code.update(zip(part, range(len(self.code), len(self.code) + len(part))))
            ids, lengths = self.encode(part)
            self.starts = np.r_[self.starts, np.cumsum(lengths) - lengths + len(self.ids)]
            self.lengths = np.r_[self.lengths, lengths]
            self.ids = np.r_[self.ids, ids.astype(np.int32)]

    def _known(self, texts: Sequence[list[Hashable]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for a few texts, after learning their parts."""
        if len(self.code) > REMEMBERED:
            self.forget()
        self._learn(list(dict.fromkeys(p for p in chain.from_iterable(texts) if p not in self.code)))
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.fromiter(map(self.code.__getitem__, chain.from_iterable(texts)), np.int64, counts.sum())
        lengths = self.lengths[codes]
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)]]
        return self.ids[ranges(self.starts[codes], lengths)], np.diff(ends)

    def __call__(self, texts: Sequence[list[Hashable]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        out, first, waiting = [], 0, 0
        for k, text in enumerate(texts):
            waiting += len(text)
            if waiting >= TOGETHER or k == len(texts) - 1:
                out.append(self._known(texts[first:k + 1]))
                first, waiting = k + 1, 0
        if not out:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        return tuple(np.concatenate(column) for column in zip(*out))
