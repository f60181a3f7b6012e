"""SentencePiece encoding and decoding of whole texts.

When no piece of a byte-pair model holds a whitespace marker after another character, no merge can
cross from one marked word into the next. Each distinct marked word is then segmented once and its
ids are joined back by position (:mod:`.segments`). A model without that property, and a text that
itself holds the marker character, are encoded whole; the ids are the library's in every case.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .segments import SegmentTable
from .tables import read_table
from .words import Words, slices, text_bytes

MARKER = "▁"


@cache
def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@cache
def words_are_independent(path: str) -> bool:
    """True when ids of a text are those of its marked words: a byte-pair model that leaves characters
    and blanks as they are, puts one marker in front, and has no piece that crosses into a marker."""
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(_model(path).serialized_model_proto())
    plain = not spec.normalizer_spec.precompiled_charsmap and not spec.normalizer_spec.remove_extra_whitespaces
    prefix = spec.normalizer_spec.add_dummy_prefix and not spec.trainer_spec.treat_whitespace_as_suffix
    byte_pair = spec.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
    return plain and prefix and byte_pair and not any(
        p.type == p.USER_DEFINED or MARKER in p.piece.lstrip(MARKER) for p in spec.pieces
    )


def marked_words(texts: pa.Array, whole: bool = False) -> Words:
    """Each text cut after the first space of every run of spaces that follows another character.

    The encoder puts a marker in front of what it is given, which stands for the space at the cut. An
    empty segment is thus a lone marker. Texts that hold a marker character (all, if ``whole``) stay
    in one segment.
    """
    data, at = text_bytes(texts)
    space = np.zeros(len(data) + 1, bool)
    space[1:] = data == 0x20
    first_space = space[1:] & ~space[:-1]
    first_space[at[:-1][np.diff(at) > 0]] = False
    cuts = np.flatnonzero(first_space)
    held = np.ones(len(texts), bool) if whole else pc.match_substring(texts.fill_null(""), MARKER).to_numpy(False)
    if held.any():
        cuts = cuts[~held[np.searchsorted(at, cuts, "right") - 1]]
    filled = np.diff(at) > 0
    start = np.sort(np.concatenate([at[:-1][filled], cuts + 1]))
    end = np.sort(np.concatenate([at[1:][filled], cuts]))
    # a text may end where the next begins; the cut that makes a last, empty segment belongs to the earlier
    return Words(data, start, end, np.concatenate([[0], np.cumsum(filled + np.bincount(
        np.searchsorted(at, cuts, "right") - 1, minlength=len(texts)))]))


@cache
def _table(path: str) -> SegmentTable:
    model = _model(path)
    lone = [model.piece_to_id(MARKER)]

    def encode(segments: list[str]) -> list[list[int]]:
        return [ids if text else lone for text, ids in zip(segments, model.encode(segments, num_threads=1))]

    return SegmentTable(encode)


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids array<int>`` (without begin or end ids) and ``decoded`` (the text that these ids
    decode to) for every row of ``docs``.

    A null text counts as empty and has no ids; repeated rows are each encoded; other columns are
    ignored. ``model_file`` is sent to the executors with the job.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        table, whole = _table(path), not words_are_independent(path)
        for part in (part for batch in batches for part in slices(batch, "text")):
            ids, bounds = table.lookup(marked_words(part.column("text"), whole))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            decoded = _model(path).decode(lists.to_pylist(), num_threads=1)
            yield pa.record_batch([part.column("key"), lists, pa.array(decoded, pa.string())], ["key", "ids", "decoded"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    encoded = source.mapInArrow(encode, f"key {kind}, ids array<int>, decoded string")
    return encoded.withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
