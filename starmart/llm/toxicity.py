"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and digits that stand for
letters become the plain letter, marks become blanks. The lexicon holds word stems that take up a
larger share of toxic documents than of clean ones, each with the logarithm of that ratio as weight, and
exception phrases: two words around a stem that are usual in clean documents and cancel the stem's weight.
Shares tell more than presence: long clean documents now and then hold a stem that toxic ones repeat. One Aho-Corasick automaton finds all
of them in a pass over the text. The summed weight, as it is and relative to the text's length, is
turned into a probability by logistic regression.

Learning uses at most ``PER_CLASS`` labelled rows of each class, those whose ids hash lowest. Scores
depend on the text alone.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .regression import fit_logistic, probability
from .tables import read_table

#: Most labelled rows of each class that the lexicon is learned from.
PER_CLASS = 4_000
#: Letters of a stem, from the start of a word.
STEM_LETTERS = range(4, 8)
#: A document with this score or more is called toxic.
THRESHOLD = 0.7
#: Least part of the toxic sample that a stem occurs in, and its least weight.
LEAST_SHARE, LEAST_WEIGHT = 0.005, 2.5
#: Added to the mean shares of a stem, so that one never seen in clean texts gets a finite weight.
SMOOTHING = 1e-5

# Letters of other scripts that look like Latin ones, then digits and signs used for letters.
_LOOK_ALIKES = str.maketrans("аеорсухіјѕԁһκνοραετι013457@$", "aeopcyxijsdhkvopaetioieastas")
_BLANKS = {ord(c): " " for c in "\t\n\v\f\r.,;:!?\"'()[]{}<>|/\\*_#~=+&%-"}
_FOLD = _LOOK_ALIKES | _BLANKS | dict.fromkeys(map(ord, "​‌‍⁠­﻿"))


def folded(text: str | None) -> str:
    return f" {(text or '').lower().translate(_FOLD)} "


def _training_rows(docs: DataFrame, labels: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled texts of each class, as ``text`` and ``toxic``."""
    known = labels.select(F.col(key).alias("__key"), F.col(label).alias("toxic")).where("toxic IN (0, 1)")
    lowest = lambda value: known.where(F.col("toxic") == value).orderBy(F.xxhash64("__key"), "__key").limit(per_class)
    chosen = lowest(0).unionByName(lowest(1))
    # bounded by twice per_class rows of two numbers
    texts = docs.select(F.col(key).alias("__of"), "text")
    return texts.join(F.broadcast(chosen), F.col("__of") == F.col("__key")).select("text", "toxic")


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct stems of each text, with the share of its words that begin so."""
    for batch in batches:
        rows = []
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = folded(text).split()
            kin = kin_of(words)
            stems = Counter(w[:n] for w in words for n in STEM_LETTERS if len(w) >= n)
            rows += [(kin, toxic, stem, times / len(words)) for stem, times in stems.items()]
        yield pd.DataFrame(rows, columns=["kin", "toxic", "term", "share"])


def kin_of(words: list[str]) -> int:
    """The lowest hash of three words in a row. Near copies of a text mostly share it and so count once."""
    return min((zlib.crc32(" ".join(words[i : i + 3]).encode("utf-8", "replace")) for i in range(max(1, len(words) - 2))))


def _stem_weights(sample: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Stems with their weights. Where one stem begins another, the one with more evidence stays, that is
    weight times share of the toxic texts, so that a word is counted once."""
    once = sample.mapInPandas(_terms, "kin long, toxic int, term string, share double").groupBy("term", "toxic", "kin").agg(F.max("share").alias("share"))
    of = lambda label: F.when(F.col("toxic") == label, F.col("share"))
    mean = lambda label, texts: F.coalesce(F.sum(of(label)), F.lit(0.0)) / max(texts, 1)
    stems = once.groupBy("term").agg(F.count(of(1)).alias("texts"), mean(1, toxic).alias("in_toxic"), mean(0, clean).alias("in_clean"))
    weighted = stems.where(F.col("texts") >= max(2.0, LEAST_SHARE * toxic)).withColumn(
        "weight", F.log((F.col("in_toxic") + SMOOTHING) / (F.col("in_clean") + SMOOTHING)))
    # each stem is in a fixed part of a bounded sample, so their number is bounded by the length of its texts
    found = weighted.where(F.col("weight") >= LEAST_WEIGHT).collect()
    kept, begun = {}, set()
    for row in sorted(found, key=lambda r: (-r["weight"] * r["in_toxic"], r["term"])):
        starts = {row["term"][:n] for n in STEM_LETTERS if n <= len(row["term"])}
        if row["term"] not in begun and not starts & kept.keys():
            kept[row["term"]] = row["weight"]
            begun |= starts
    return kept


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Stems with their weights and exception phrases with negative ones, from ``text`` and ``toxic``."""
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean = totals.get(0, 0)
    lexicon = _stem_weights(sample, totals.get(1, 0), clean)

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = folded(text).split()
                kin = kin_of(words)
                hit = [any(w[:n] in lexicon for n in STEM_LETTERS) for w in words]
                rows += {(kin, toxic, f"{a} {b}") for a, b, h, i in zip(words, words[1:], hit, hit[1:]) if h or i}
            yield pd.DataFrame(rows, columns=["kin", "toxic", "term"])

    texts = lambda label: F.count_distinct(F.when(F.col("toxic") == label, F.col("kin")))
    usual = sample.mapInPandas(phrases, "kin long, toxic int, term string").groupBy("term").agg(texts(1).alias("in_toxic"), texts(0).alias("in_clean"))
    excused = usual.where((F.col("in_clean") >= max(3.0, LEAST_SHARE * clean)) & (F.col("in_clean") > 4 * F.col("in_toxic")))
    for row in excused.collect():
        lexicon[row["term"]] = -sum(lexicon.get(w[:n], 0) for w in row["term"].split() for n in STEM_LETTERS)
    return lexicon


@lru_cache(maxsize=1)
def _automaton(lexicon: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    """Stems match from the start of a word, phrases as whole words."""
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon:
        automaton.add_word(f" {term} " if " " in term else f" {term}", weight)
    automaton.make_automaton()
    return automaton


def _features(texts: pd.Series, lexicon: tuple[tuple[str, float], ...]) -> np.ndarray:
    """For each text the logarithms of its summed weight and of that weight per hundred words."""
    found = np.zeros((len(texts), 2))
    if lexicon:
        automaton = _automaton(lexicon)
        for i, text in enumerate(map(folded, texts)):
            total = max(0.0, sum(weight for _, weight in automaton.iter(text)))
            if total:
                found[i] = math.log1p(total), math.log1p(100 * total / len(text.split()))
    return found


def learn_scorer(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", per_class: int = PER_CLASS):
    """A function from a text column to its toxicity, 0 to 1.

    ``labels`` rows other than 0 and 1 are left out, as are labels without a document. Without any
    usable label every text scores 0.5. Null and empty texts score as texts without a hit.
    """
    sample = _training_rows(docs, labels, key, label, per_class)
    lexicon = tuple(sorted(learn_lexicon(sample).items()))
    measure = F.pandas_udf(lambda texts: pd.Series(list(_features(texts, lexicon))), "array<double>")
    # two numbers for each of the bounded number of rows
    known = sample.select(measure("text").alias("x"), "toxic").toPandas()
    x = np.array(known["x"].tolist()).reshape(-1, 2)
    beta = fit_logistic(x, known["toxic"].to_numpy(float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(probability(_features(texts, lexicon), beta))

    return score


def held_out(key: str = "doc_id") -> Column:
    """True for the third of all documents whose labels are kept for measuring accuracy."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def _scorer(spark: SparkSession, docs: DataFrame, folder: str):
    return learn_scorer(docs, read_table(spark, folder, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the documents marked whose labels were not learned from."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), _scorer(spark, docs, folder)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those called toxic, all columns as they were."""
    score = _scorer(spark, docs, folder)
    return docs.withColumn("__toxicity", score("text")).where(F.col("__toxicity") < THRESHOLD).drop("__toxicity")
