"""Packing of documents into training sequences of several context sizes.

Every document is tokenized and its ids, closed by an end id, go into windows:

1. whole windows of the largest size are cut from long documents; what is left of a document is
   routed to the smallest context size that holds it;
2. windows are packed from the largest size down. A gap is filled with the largest piece that fits,
   from the same or a shorter size; when none fits, one piece is cut to close the gap exactly;
3. finished windows of one size are dealt to step groups of equal token counts, so that the groups'
   attention cost (the sum of squared piece lengths) is even too.

Tasks pack their own documents while they stream through them, so nothing is shuffled and a lost
task is simply repeated. At the end of a task the last ids fill windows of halving sizes, so no
window is padded.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from .segments import SegmentTable
from .tables import read_table
from .words import slices, split_words

#: Context sizes, largest first; each is half of the one before.
WINDOWS = (2048, 1024, 512, 256)
#: Id that closes each document.
END_ID = 1
#: Windows of the largest size that a training step holds, and steps that are balanced together.
STEP_WINDOWS, STEPS_AT_ONCE = 16, 8

_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


@cache
def _table(path: str) -> SegmentTable:
    """Ids of words by the tokenizer in ``path``, which must drop white space between words.

    Its rules keep a run of letters together and split a full stop or comma off. Such words, nearly
    all of a text, go straight to the vocabulary's merges; any other word takes the tokenizer's own
    way from the start.
    """
    tokenizer = Tokenizer.from_file(path)
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}
    merge = lambda word: [token.id for token in tokenizer.model.tokenize(word)]
    marks = {mark: merge(mark) if mark else [] for mark in ("", ".", ",")}

    def encode(words: list[str]) -> list[Sequence[int]]:
        plain = [_PLAIN_WORD.fullmatch(word) for word in words]
        rest = iter(tokenizer.encode_batch([w for w, m in zip(words, plain) if not m], add_special_tokens=False))
        return [merge(m[1].lower().translate(letters)) + marks[m[2]] if m else next(rest).ids for m in plain]

    return SegmentTable(encode)


@dataclass(order=True)
class Piece:
    """Consecutive ids of one document."""

    length: int
    key: object = field(compare=False)
    start: int = field(compare=False)
    ids: np.ndarray = field(compare=False)
    total: int = field(compare=False)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids and the others."""
        head = Piece(length, self.key, self.start, self.ids[:length], self.total)
        return head, Piece(self.length - length, self.key, self.start + length, self.ids[length:], self.total)


class Packer:
    """Packs pieces into full windows; holds at most the pieces that could not fill one yet."""

    def __init__(self, windows: Sequence[int] = WINDOWS):
        self.windows = windows
        self.waiting: list[Piece] = []  # by length
        self.tokens = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a document; yields the whole windows that it fills by itself."""
        while piece.length > self.windows[0]:
            full, piece = piece.cut(self.windows[0])
            yield [full]
        insort(self.waiting, piece)
        self.tokens += piece.length

    def _take(self, at: int) -> Piece:
        piece = self.waiting.pop(at)
        self.tokens -= piece.length
        return piece

    def _fill(self, size: int, first: Piece) -> list[Piece]:
        """A full window of ``size`` that begins with ``first``."""
        window, gap = [first], size - first.length
        while gap:
            at = bisect_right(self.waiting, gap, key=lambda p: p.length)
            if at:
                piece = self._take(at - 1)
            else:
                piece, rest = self._take(0).cut(gap)
                insort(self.waiting, rest)
                self.tokens += rest.length
            window.append(piece)
            gap -= piece.length
        return window

    def pack(self) -> Iterator[list[Piece]]:
        """Full windows of every size, largest first, while the waiting ids can fill them."""
        for size, shorter in zip(self.windows, [*self.windows[1:], 0]):
            while self.waiting and shorter < self.waiting[-1].length <= size <= self.tokens:
                yield self._fill(size, self._take(len(self.waiting) - 1))

    def finish(self) -> Iterator[list[Piece]]:
        """All ids that still wait, in full windows of halving sizes."""
        yield from self.pack()
        size = self.windows[0]
        while self.tokens:
            while size > self.tokens:
                size //= 2
            piece = self._take(len(self.waiting) - 1)
            if piece.length > size:
                piece, rest = piece.cut(size)
                insort(self.waiting, rest)
                self.tokens += rest.length
            yield self._fill(size, piece)


def balanced_steps(windows: list[list[Piece]], steps: int) -> list[int]:
    """A step for each window: the costliest first, dealt back and forth over the steps."""
    cost = [-sum(piece.length**2 for piece in window) for window in windows]
    step = [0] * len(windows)
    for rank, i in enumerate(sorted(range(len(windows)), key=cost.__getitem__)):
        turn, place = divmod(rank, steps)
        step[i] = place if turn % 2 == 0 else steps - 1 - place
    return step


def _rows(windows: list[list[Piece]], steps: int, ids: Iterator[int], step_ids: Iterator[int], kind: pa.DataType) -> pa.RecordBatch:
    columns = defaultdict(list)
    groups = [next(step_ids) for _ in range(steps)]
    for window, step in zip(windows, balanced_steps(windows, steps)):
        sequence, offset, size = next(ids), 0, sum(piece.length for piece in window)
        for piece in window:
            values = (piece.key, piece.start, piece.length, piece.ids.astype("<u4").tobytes(), piece.total, sequence, offset, size, groups[step])
            for name, value in zip(_COLUMNS, values):
                columns[name].append(value)
            offset += piece.length
    return pa.record_batch([pa.array(columns[n], kind if n == "key" else t) for n, t in _COLUMNS.items()], list(_COLUMNS))


_COLUMNS = {
    "key": None, "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "window": pa.int64(), "step_id": pa.int64(),
}


def pack_texts(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """One row per packed piece of every row of ``docs``.

    Columns: ``key``; ``start`` and ``length`` of the piece in its document's ids; ``ids``, the piece
    itself as little-endian unsigned 32-bit numbers; ``doc_tokens``; ``sequence_id`` and ``offset``,
    its place; ``window``, the sequence's size; ``step_id``, the step group. A null or empty text is
    a document of the end id alone; repeated rows are packed once each; other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, packer = _table(SparkFiles.get(name)), Packer(windows)
        partition = TaskContext.get().partitionId() << 33
        ids, step_ids = count(partition), count(partition)
        ready: dict[int, list[list[Piece]]] = defaultdict(list)
        kind = None

        def dealt(window: list[Piece]) -> Iterator[pa.RecordBatch]:
            size = sum(piece.length for piece in window)
            ready[size].append(window)
            if len(ready[size]) == STEPS_AT_ONCE * STEP_WINDOWS * windows[0] // size:
                yield _rows(ready.pop(size), STEPS_AT_ONCE, ids, step_ids, kind)

        for part in (part for batch in batches for part in slices(batch, "text")):
            kind = part.column("key").type
            tokens, bounds = table.lookup(split_words(part.column("text")))
            for doc, first, last in zip(part.column("key").to_pylist(), bounds[:-1], bounds[1:]):
                closed = np.append(tokens[first:last], END_ID)
                for window in packer.add(Piece(len(closed), doc, 0, closed, len(closed))):
                    yield from dealt(window)
            for window in packer.pack():
                yield from dealt(window)
        for window in packer.finish():
            yield from dealt(window)
        for size, rest in ready.items():
            yield _rows(rest, -(-len(rest) * size // (STEP_WINDOWS * windows[0])), ids, step_ids, kind)

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window long, step_id long"
    return source.mapInArrow(pack, schema).withColumnRenamed("key", key)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in the packed sequences, with a checksum in place of the
    ids."""
    pieces = pack_texts(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )
