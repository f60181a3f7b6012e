"""Token ids of texts from a table of distinct segments.

A tokenizer that never joins across a segment boundary gives every occurrence of a segment the same
ids. Each task therefore tokenizes a distinct segment once, keeps its ids in a table and joins them
back to all occurrences by position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from .words import Words


class SegmentTable:
    """Ids per distinct segment, found by the segment's 64-bit hash.

    ``encode`` tokenizes a list of distinct segments. A table of more than ``most`` segments is
    emptied before it grows again, which bounds a task's memory and costs only repeated work.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], most: int = 2_000_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0

    def _add(self, keys: np.ndarray, found: list[Sequence[int]]) -> None:
        count = np.fromiter(map(len, found), np.int64, len(found))
        total = int(count.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + total] = np.fromiter((i for ids in found for i in ids), np.int32, total)
        at = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.keys = np.insert(self.keys, at, keys)
        self.used += total

    def _known(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, keys)
        inside = at < len(self.keys)
        return at, inside & (self.keys[np.where(inside, at, 0)] == keys if len(self.keys) else inside)

    def lookup(self, segments: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments one after the other, and where each text's ids begin (and end)."""
        keys, example, which = np.unique(segments.hashes(), return_index=True, return_inverse=True)
        _, known = self._known(keys)
        if len(self.keys) + np.count_nonzero(~known) > self.most:
            self._clear()
            known[:] = False
        if not known.all():
            self._add(keys[~known], self.encode([segments.text(i) for i in example[~known]]))
        at, _ = self._known(keys)
        at = at[which]
        count = self.count[at] if len(at) else np.zeros(0, np.int64)
        ends = np.cumsum(count)
        source = np.arange(ends[-1] if len(ends) else 0)
        if len(source):
            source += np.repeat(self.first[at] - ends + count, count)
        return self.ids[source], np.concatenate([[0], ends])[segments.bounds]
