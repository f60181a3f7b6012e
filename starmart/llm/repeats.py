"""Words that repeat periodically: runs such as a menu line pasted ten times in a row.

A run of period ``q`` is a stretch whose words equal those ``q`` places on, as long as that holds. If it
lasts for ``l + q`` words, the ``l`` words at its start recur ``q`` words later, preceded and followed by
other words than there. Such two equal stretches are a maximal pair, and each maximal pair whose distance
is small against its length is a run from end to end, so nothing has to be extended.

Maximal pairs are read off the tree of LCP intervals: the ranges of the suffix array whose suffixes begin
alike. All texts of a slice share one suffix array and one tree, worked on from the deepest intervals up,
a layer of depths at a time:

1. an interval lists where its words occur, in order of position, each with the class of its left word;
2. of two neighbours in the list the distance must fit the layer's depth and the classes must differ;
3. the least common prefix between the two is the length of the pair.

Neighbours suffice: a third occurrence between two so close ones would give both a smaller period.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices

#: Least length of a run in words, and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Bytes of text that a task works on at once.
SLICE = 2 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of ``symbols`` in the order of the suffixes that start there.

    The order by the first 1, 2, 4, ... symbols is refined until no two suffixes are equal; only groups that are still
    equal are sorted again. The last symbol must occur once.
    """
    order = np.argsort(symbols, kind="stable")
    at = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    rank = np.empty(len(symbols), np.int64)  # the place in ``order`` at which a suffix's group begins
    rank[order] = np.repeat(at, np.diff(at, append=len(order)))
    open_ = np.arange(len(order))  # places of ``order`` in groups of several
    step = 1
    while True:
        start = rank[order[open_]]
        grouped = np.zeros(len(open_) + 1, bool)
        grouped[1:-1] = start[1:] == start[:-1]
        open_ = open_[grouped[1:] | grouped[:-1]]
        if not len(open_):
            return order
        suffix = order[open_]
        start, following = rank[suffix], rank[suffix + step]
        by = np.lexsort((following, start)) if len(rank) > 1 << 31 else np.argsort(start << 32 | following, kind="stable")
        order[open_] = suffix = suffix[by]
        following = following[by]
        new = np.flatnonzero((np.diff(start, prepend=-1) != 0) | (np.diff(following, prepend=-1) != 0))
        rank[suffix] = np.repeat(open_[new], np.diff(new, append=len(open_)))
        step *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place of the suffix array how many symbols its suffix shares with the one before.

    A suffix shares at least one symbol less than the suffix one position earlier did. Only where the symbols before
    the two suffixes differ can it share more; there alone symbols are compared.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    left = np.concatenate([[-1], symbols[:-1]])
    here = np.flatnonzero((before >= 0) & (left != left[before]))
    there = before[here]
    shared = np.zeros(len(order), np.int64)
    width = 4
    while len(here):
        span = np.arange(width)
        a, b = here + shared[here], there + shared[here]
        fits = len(symbols) - 1
        same = symbols[np.minimum(a[:, None] + span, fits)] == symbols[np.minimum(b[:, None] + span, fits)]
        equal = np.where(same.all(axis=1), width, same.argmin(axis=1))
        shared[here] += equal
        more = equal == width
        here, there, width = here[more], there[more], width * 2
    place = np.arange(len(order))
    shared = np.maximum.accumulate(shared + place) - place  # one less per position, but where compared
    return shared[order]


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first:last]`` for each of many ranges that are not empty."""
    found = np.empty(len(first), values.dtype)
    size = last - first
    width = 1
    while len(first) and width <= size.max():
        fits = (size >= width) & (size < 2 * width)
        found[fits] = np.minimum(values[first[fits]], values[last[fits] - width])
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return found


def runs_of(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``symbols``, by start and then period.

    A run's length is ``LEAST_WORDS`` or more and at least ``LEAST_PERIODS`` times its smallest period. ``symbols`` are
    numbers from 0; one that occurs once ends each text, so no run crosses it.
    """
    order = suffix_array(symbols)
    shared = common_prefixes(symbols, order)
    left = np.concatenate([[-1], symbols[:-1]])
    depths = [min(max(LEAST_WORDS - q, (LEAST_PERIODS - 1) * q) for q in range(1, LEAST_WORDS + 1))]  # shortest pair
    while depths[-1] <= shared.max(initial=0):
        depths.append(depths[-1] * 3 // 2)
    found = [np.zeros((0, 3), np.int64)]
    for depth, deeper in zip(depths[-2::-1], depths[:0:-1]):
        inside = shared >= depth
        member = inside | np.append(inside[1:], False)
        place = np.flatnonzero(member)
        interval = np.cumsum(~inside[place])
        by = np.argsort(interval << 32 | order[place], kind="stable") if len(order) < 1 << 31 else np.lexsort((order[place], interval))
        place, interval = place[by], interval[by]
        position = order[place]
        distance = np.diff(position)
        pair = np.flatnonzero((interval[1:] == interval[:-1]) & (distance * (LEAST_PERIODS - 1) < deeper)
                              & (left[position[1:]] != left[position[:-1]]))
        low, high = np.minimum(place[pair], place[pair + 1]), np.maximum(place[pair], place[pair + 1])
        length = least_between(shared, low + 1, high + 1)
        distance = distance[pair]
        fits = (length < deeper) & (length >= distance * (LEAST_PERIODS - 1)) & (length + distance >= LEAST_WORDS)
        found.append(np.column_stack([position[pair], length + distance, distance])[fits])
    start, length, period = np.concatenate(found).T
    by = np.lexsort((period, length, start))  # a multiple of the period repeats the same stretch
    start, length, period = start[by], length[by], period[by]
    first = np.ones(len(start), bool)
    first[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[first], length[first], period[first]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _collapse(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[bytes]]:
    """Number of words, bounds of the runs, the runs, and the words left of each of ``texts``."""
    words = [(text or b"").split() for text in texts]
    size = np.array([len(w) for w in words], np.int64)
    bounds = np.concatenate([[0], np.cumsum(size + 1)])
    symbols: list[int] = []
    used = 0
    for w in words:  # own numbers per text, so that texts share no suffixes
        number = defaultdict(count(used).__next__)
        symbols.extend(map(number.__getitem__, w))
        used += len(number) + 1
        symbols.append(used - 1)
    start, length, period = runs_of(np.array(symbols, np.int64))
    cover = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    kept = np.cumsum(cover) == 0
    at = np.searchsorted(start, bounds)
    for i in np.flatnonzero(np.diff(at)):
        words[i] = [word for word, keep in zip(words[i], kept[bounds[i] : bounds[i + 1]]) if keep]
    within = start - np.repeat(bounds[:-1], np.diff(at))
    return size, at, [within, length, period], [b" ".join(w) for w in words]


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of words in every text, and the text with each run cut down to its first period.

    Returns ``key``, ``n_words``, ``runs`` (an array of ``start``, ``length`` and ``period`` in words, by start and then
    period) and ``collapsed``, the words left, joined by single spaces. Words are runs of characters other than the
    space and the ASCII control blanks. Null, empty and blank texts have no words; repeated rows and null keys stay as
    they are; other columns are ignored. A text is always looked at whole, so a task needs memory for its longest text.
    """
    kind = docs.schema[key].dataType.simpleString()
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                size, at, runs, left = _collapse(part.column("text").cast(pa.binary()).to_pylist())
                found = pa.StructArray.from_arrays([pa.array(column) for column in runs], fields=list(run))
                runs_per_text = pa.ListArray.from_arrays(pa.array(at, pa.int32()), found)
                columns = [part.column("key"), pa.array(size), runs_per_text, pa.array(left, pa.binary()).cast(pa.string())]
                yield pa.record_batch(columns, ["key", "n_words", "runs", "collapsed"])

    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return texts.mapInArrow(collapsed, schema).withColumnRenamed("key", key)
