"""Language of texts by multinomial naive Bayes over hashed character n-grams.

Texts count as lower case, and every character that is not a letter as a blank, so that n-grams also tell how words
begin and end. Each n-gram is hashed to one of ``BUCKETS`` numbers. Learning counts them per language over all texts whose
language is known; the logarithms of their smoothed shares form a matrix that is broadcast. A text scores, per
language, the sum of its n-grams' rows and the logarithm of the language's share of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

#: Lengths of the n-grams, numbers they are hashed to, and the count added to each.
LENGTHS, BUCKETS, SMOOTHING = (2, 3), 1 << 16, 0.5
#: Most languages told apart: those with the most texts. Their matrix takes 256 KB each.
LANGUAGES = 200
#: Characters that a task works on at once. The ends of longer pieces of a text count as ends of words.
SLICE = 1 << 20
#: The answer for texts without letters.
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def _pieces(column: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """The texts of ``column`` in lots of about ``SLICE`` characters, with the row number of each."""
    rows, held, size = [], [], 0
    for row, text in enumerate(column):
        text = text.as_py() or ""
        for at in range(0, len(text) or 1, SLICE):
            rows.append(row)
            held.append(text[at : at + SLICE])
            size += len(held[-1])
            if size >= SLICE:
                yield rows, held
                rows, held, size = [], [], 0
    if held:
        yield rows, held


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all ``texts``, a row for each length, and where each text's columns begin (and end).

    Two blanks before every text keep n-grams inside it. Bucket 0 stands for blanks alone, and other n-grams avoid it.
    """
    lower = [text.lower() for text in texts]
    bounds = np.concatenate([[0], np.cumsum([len(text) + 2 for text in lower], dtype=np.int64)])
    points = np.frombuffer("".join(["  " + text for text in lower] + ["  "]).encode("utf-32-le", "surrogatepass"), np.uint32)
    code = np.where(_letters()[points], points, 0).astype(np.uint64)
    found = np.empty((len(LENGTHS), bounds[-1]), np.int64)
    for row, length in zip(found, LENGTHS):
        mixed = np.zeros(bounds[-1], np.uint64)
        for i in range(length):
            mixed = mixed * np.uint64(0x100000001B3) + code[i : i + bounds[-1]]
        scattered = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        row[:] = np.where(mixed == 0, 0, 1 + scattered % np.uint64(BUCKETS - 1))
    return found, bounds


@dataclass
class LanguageModel:
    """Languages, the logarithms of their shares of texts, and per language the logarithm of each bucket's share."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's likeliest language and its probability."""
        total = np.tile(self.priors, (len(column), 1))
        for rows, texts in _pieces(column):
            grams, bounds = hashed_ngrams(texts)
            for language, weights in enumerate(self.weights):
                np.add.at(total[:, language], rows, np.add.reduceat(weights[grams], bounds[:-1], axis=1).sum(axis=0))
        return total.argmax(axis=1), 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang", most: int = LANGUAGES) -> LanguageModel:
    """The model of all ``docs`` that have a text and a language.

    Of more than ``most`` languages those with the most texts are learned (ties: the first by name). Tasks return their
    counts of n-grams, never texts; the driver receives one number per language and bucket.
    """
    known = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language")).dropna()
    frequent = known.groupBy("language").count().orderBy(F.desc("count"), "language").limit(most).collect()
    texts = {row["language"]: row["count"] for row in sorted(frequent)}
    number = {name: i for i, name in enumerate(texts)}
    if not texts:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(number) * BUCKETS, np.int64)
        for batch in batches:
            of = np.array([number.get(name, -1) for name in batch.column("language").to_pylist()])
            for rows, held in _pieces(batch.column("text")):
                grams, bounds = hashed_ngrams(held)
                cell = np.repeat(of[rows], np.diff(bounds)) * BUCKETS + grams
                np.add.at(total, cell[(cell >= 0) & (grams > 0)], 1)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["cell", "times"])

    summed = known.mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(len(number) * BUCKETS)
    counts[summed["cell"].to_numpy()] = summed["times"].to_numpy()
    counts = counts.reshape(-1, BUCKETS) + SMOOTHING
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    weights[:, 0] = 0  # blanks alone tell nothing
    share = np.array(list(texts.values()), float)
    return LanguageModel(list(texts), np.log(share / share.sum()), weights)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the new columns ``lang_pred`` and ``lang_score``, the likeliest language and its probability.

    Texts that are null or hold no letter, and all texts if the model has no language, get ``und`` and 0. Every text is
    scored whole and by itself, so repeated rows agree.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def scored(column: pa.Array) -> pa.Array:
        best, score = shared.value.scores(column)
        return pa.StructArray.from_arrays([pa.array(shared.value.languages).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    found = docs.withColumn("__found", F.when(F.col(text).rlike(r"\p{L}"), scored.asNondeterministic()(text)))
    answer = {"lang_pred": F.coalesce("__found.lang", F.lit(UNKNOWN)), "lang_score": F.coalesce("__found.score", F.lit(0.0))}
    return found.withColumns(answer).drop("__found")


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of all documents whose languages are kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with the documents marked whose languages were not learned from."""
    docs = read_table(spark, folder, "documents")
    found = with_language(docs.select("doc_id", "text", held_out().alias("held_out")), learn_languages(docs.where(~held_out())))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
