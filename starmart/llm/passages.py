"""Removal of long passages that an earlier document already holds.

Windows of words are the edges of a De Bruijn graph: each leads from its first words to its last ones.
A passage that repeats is a path, and writing down every window of it would cost more than the texts.
The graph is compacted instead:

1. *Anchors.* Among the short runs of words inside a window the one with the lowest hash is its anchor.
   Equal windows have equal anchors at the same place, and consecutive windows mostly share theirs, so
   a text falls into paths of windows, about one for every twenty words.
2. *Compact.* Paths with the same words are one nonbranching path, whose earliest document is found by
   aggregation. All its later copies are repeats as a whole.
3. *Branch.* Where the same anchor stands in different paths, texts part ways inside the path. Only the
   first copy of such a path is opened into its single windows, which are aggregated in the same way.
4. *Verify.* Repeats return to their documents as source coordinates, and every window is known by two
   independent hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import possibly_among, read_table, stored
from .words import Words, mixed, run_hashes, slices, split_words

#: Words of a window, and of the runs that anchor it.
WINDOW, ANCHOR = 50, 10


def lowest_in_each(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the lowest (first, if several) of every ``width`` consecutive values."""
    place, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        ahead = place[step:]
        place = np.where(values[ahead] < values[place[:-step]], ahead, place[:-step])
        reach += step
    return place


def paths(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last window, and anchor of each path; windows are numbered by their first word."""
    if len(hashes) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),)
    runs = run_hashes(hashes, np.arange(len(hashes) - ANCHOR + 1), np.arange(ANCHOR, len(hashes) + 1))
    anchor = lowest_in_each(runs, WINDOW - ANCHOR + 1)
    owner = words.owner()
    window = np.flatnonzero(owner[: len(anchor)] == owner[WINDOW - 1 :])
    anchor, owner = anchor[window], owner[window]
    if not len(window):
        return window, window, window, runs[:0]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    return owner[new], window[new], window[np.append(new[1:], len(window)) - 1], runs[anchor[new]]


def _path_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "text")):
        words = split_words(part.column("text"))
        hashes = words.hashes()
        text, first, last, anchor = paths(words, hashes)
        owner, base = pa.array(text), words.bounds[text]
        path = run_hashes(hashes, first, last + WINDOW)
        columns = [part.column("key").take(owner), part.column("digest").take(owner), pa.array(first - base, pa.int32()),
                   pa.array(last - base + 1, pa.int32()), pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64))]
        yield pa.record_batch(columns, ["key", "digest", "first", "last", "anchor", "path"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the paths that are listed with each text as ``firsts`` and ``lasts``."""
    for part in (part for batch in batches for part in slices(batch, "text")):
        words = split_words(part.column("text"))
        hashes = words.hashes()
        text, first, last = _listed(part)
        count = last - first
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        text = np.repeat(text, count)
        start = at + words.bounds[text]
        both = [run_hashes(h, start, start + WINDOW).view(np.int64) for h in (hashes, mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
        owner = pa.array(text)
        columns = [part.column("key").take(owner), part.column("digest").take(owner), pa.array(at, pa.int32()), *map(pa.array, both)]
        yield pa.record_batch(columns, ["key", "digest", "first", "h1", "h2"])


def _listed(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last window of every span in ``firsts`` and ``lasts``; a null list has none."""
    firsts, lasts = part.column("firsts"), part.column("lasts")
    count = np.array([len(x) if x.is_valid else 0 for x in firsts], np.int64)
    return np.repeat(np.arange(len(count)), count), *(x.flatten().to_numpy().astype(np.int64) for x in (firsts, lasts))


def _spans(rows: DataFrame) -> DataFrame:
    """The spans of each text as two lists."""
    spans = rows.groupBy("key", "digest").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))
    return spans.select("key", "digest", F.col("spans.first").alias("firsts"), F.col("spans.last").alias("lasts"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Windows ``first`` up to ``last`` (exclusive) of each text that a text with a smaller key also holds.

    ``texts`` has ``key``, ``digest`` (of the text, which tells texts under a repeated key apart) and
    ``text``.
    """
    kind = texts.schema["key"].dataType.simpleString()
    found = texts.mapInArrow(_path_rows, f"key {kind}, digest long, first int, last int, anchor long, path long")
    # most anchors stand in one text alone, and all that follows leaves them out
    shared = found.groupBy("anchor").agg((F.max("key") > F.min("key")).alias("shared"), (F.max("path") > F.min("path")).alias("branches"))
    candidates = stored(found.join(shared.where("shared").drop("shared"), "anchor"))
    # paths with one anchor differ or are the same words, so both numbers together identify the words
    earliest = candidates.groupBy("anchor", "path").agg(F.min("key").alias("source"))
    judged = stored(candidates.join(earliest, ["anchor", "path"]).where("key > source OR branches").select(
        "key", "digest", "first", "last", (F.col("key") > F.col("source")).alias("whole")))

    branching = judged.where("NOT whole")
    opened = possibly_among(texts, "key", branching, "__opened").where("__opened").join(_spans(branching), ["key", "digest"])
    windows = stored(opened.mapInArrow(_window_rows, f"key {kind}, digest long, first int, h1 long, h2 long"))
    sources = windows.groupBy("h1", "h2").agg(F.min("key").alias("source"), F.max("key").alias("latest")).where("source < latest")
    single = windows.join(sources, ["h1", "h2"]).where("key > source").select("key", "digest", "first", (F.col("first") + 1).alias("last"))
    return judged.where("whole").drop("whole").unionByName(single)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "text")):
        words = split_words(part.column("text"))
        text, first, last = _listed(part)
        base = words.bounds[text]
        covered = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(covered, first + base, 1)
        np.add.at(covered, last + base + WINDOW - 1, -1)
        stays = np.cumsum(covered)[:-1] == 0
        kept, n_kept = [], np.concatenate([[0], np.cumsum(stays)])[words.bounds]
        for first, last in zip(words.bounds[:-1], words.bounds[1:]):
            rows = np.flatnonzero(stays[first:last]) + first
            kept.append(b" ".join([words.data[a:b].tobytes() for a, b in zip(words.start[rows], words.end[rows])]))
        n_words = np.diff(words.bounds)
        columns = [part.column("key"), pa.array(n_words), pa.array(n_words - np.diff(n_kept)), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.record_batch(columns, ["key", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` for every row of ``docs``.

    ``kept`` holds the words, joined by single spaces, that no window covers which also starts in a row
    with a smaller key. Texts shorter than a window lose nothing, null ones count as empty, and rows
    without a key neither lose words nor make others lose them. Rows under the same key do not affect
    each other. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("digest"), body.alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    repeats = stored(_spans(repeated_windows(texts.where("key IS NOT NULL"))))
    marked = possibly_among(texts, "key", repeats, "__repeats")
    # only texts that may have repeats are shuffled to meet them
    met = marked.where("__repeats").join(repeats, ["key", "digest"], "left")
    listed = met.unionByName(marked.where("NOT __repeats"), allowMissingColumns=True).select("key", "text", "firsts", "lasts")
    cut = listed.mapInArrow(_cut, f"key {kind}, n_words long, n_removed long, kept string")
    return cut.withColumnRenamed("key", key)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the others."""
    cut = without_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
