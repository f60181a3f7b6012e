"""Personal data in texts: mail addresses, network addresses, payment cards and phone numbers.

Patterns propose candidates, and each candidate is judged by three labelers: the *format* (digit
counts, checksum, number range), a *gazetteer* (usual top-level domains, card issuers and calling
codes) and the *context*, words shortly before it that speak for or against. None of them needs a
label: expectation-maximisation over how often they agree estimates how reliable each one is, and
with that the probability of every combination of votes. These probabilities train the final
classifier, which also sees the candidate's length and what it touches.

A candidate of valid format always counts; the classifier adds candidates that fail the format,
such as a card number with a slip, when everything else speaks for them. All texts are read with SQL
functions; what reaches the driver is one count per combination of votes and features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .regression import fit_logistic, probability
from .spans import labelled, masked, with_matches, written
from .tables import read_table

# Possessive quantifiers and the look-behinds find the same matches as plain patterns would, in time
# proportional to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Usual top-level domains, issuer prefixes of payment cards, and calling codes.
GAZETTEER = {
    "email": r"\.(com|org|net|edu|gov|info|io|eu|uk|us|de|fr|es|it|nl|at|ch|example)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
#: Words before a candidate that speak for it, and words that speak against any.
CUES = {
    "email": r"(?i)(mail|contact|write to|kontakt|correo)",
    "ip": r"(?i)\b(ip|host|server|address|login)",
    "card": r"(?i)(card|visa|master|payment|karte|carte|tarjeta)",
    "phone": r"(?i)(phone|call|tel|fax|mobile|telefon|appel)",
}
AGAINST = r"(?i)(version|release|isbn|order|invoice|article|part|chapter|section|page|nr\.?|no\.?)\W*$"
#: Least probability of a candidate that fails its format.
CERTAIN = 0.9
_VOTES = ("format", "listed", "cued")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match["text"], "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the checksum of payment cards holds."""
    doubled = lambda d: 2 * d - F.when(d > 4, 9).otherwise(0)
    digit = lambda i: F.ascii(F.substring(digits, -i, 1)) - 48
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + F.when(i % 2 == 0, doubled(digit(i))).otherwise(digit(i)))
    return total % 10 == 0


def _format(kind: str, match: Column) -> Column:
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: match["text"].rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": lambda: F.length(_digits(match)).between(13, 19) & _luhn(_digits(match)),
        "phone": lambda: F.length(_digits(match)).between(9, 15),
    }[kind]()


def _judged(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with an array per kind of its candidates: place, votes (1, 0 or -1 for none) and size."""
    matched = with_matches(docs, text, PATTERNS)
    for kind in PATTERNS:
        # short runs of digits are everywhere and never a card
        likely = F.filter(kind, lambda m: F.length(m["text"]) >= 13) if kind == "card" else F.col(kind)
        context = lambda m: F.when(m["before"].rlike(CUES[kind]), 1).when(m["before"].rlike(AGAINST), 0).otherwise(-1)
        matched = matched.withColumn(kind, F.transform(likely, lambda m: F.struct(
            m["start"], m["end"],
            _format(kind, m).cast("int").alias("format"),
            m["text"].rlike(GAZETTEER[kind]).cast("int").alias("listed"),
            context(m).alias("cued"),
            F.least(F.length(_digits(m)), F.lit(20)).alias("size"),
            m["before"].rlike(r"[A-Za-z0-9.]$").cast("int").alias("touching"),
        )))
    return matched


def reliabilities(votes: np.ndarray, count: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability of each vote combination being personal, by expectation-maximisation.

    Labelers (columns of ``votes``: 1, 0, or -1 for none) are taken as independent given the truth, and
    each as right more often than not at the start.
    """
    cast = votes >= 0
    p = np.where(cast, np.where(votes == 1, 0.8, 0.2), 0.5).mean(axis=1)
    for _ in range(steps):
        prior = (p @ count + 1) / (count.sum() + 2)
        rate = lambda share: ((share * count) @ (votes == 1) + 1) / ((share * count) @ cast + 2)
        yes, no = rate(p), rate(1 - p)
        chance = lambda r: np.where(votes == 1, r, np.where(votes == 0, 1 - r, 1)).prod(axis=1)
        for_it, against = prior * chance(yes), (1 - prior) * chance(no)
        p = for_it / (for_it + against)
    return p


def _features(rows: Sequence[Row]) -> np.ndarray:
    votes = np.array([[r[v] for v in _VOTES] for r in rows])
    size = np.array([r["size"] for r in rows])
    return np.column_stack([votes == 1, votes == 0, np.eye(21)[size], [r["touching"] for r in rows]]).astype(float)


def learn_accepted(judged: DataFrame) -> list[str]:
    """Combinations of kind, votes and features that the final classifier calls personal."""
    each = judged.select(F.explode(F.concat(*[
        F.transform(kind, lambda m: F.struct(F.lit(kind).alias("kind"), *[m[f].alias(f) for f in (*_VOTES, "size", "touching")])) for kind in PATTERNS
    ])).alias("m")).select("m.*")
    # at most 4 kinds x 2 x 2 x 3 votes x 21 sizes x 2
    combined = each.groupBy(*each.columns).count().collect()
    accepted = []
    for kind in PATTERNS:
        rows = sorted(r for r in combined if r["kind"] == kind)
        if rows:
            count = np.array([r["count"] for r in rows], float)
            truth = reliabilities(np.array([[r[v] for v in _VOTES] for r in rows]), count)
            sure = probability(_features(rows), fit_logistic(_features(rows), truth, count)) >= CERTAIN
            accepted += [":".join(map(str, r[:-1])) for r, s in zip(rows, sure) if s]
    return accepted


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``email``, ``ip``, ``card`` and ``phone``: arrays of spans (``start``, ``end``, and
    ``format``, 1 for a valid format and 0 for one that the classifier added).

    A null text has no spans; all rows and columns stay, but columns with these names are replaced.
    """
    docs = docs.drop(*PATTERNS).withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    judged = _judged(docs, "__text")
    accepted = F.split(F.lit(",".join(learn_accepted(judged))), ",")
    for kind in PATTERNS:
        known = lambda m: F.array_contains(accepted, F.concat_ws(":", F.lit(kind), *[m[f] for f in (*_VOTES, "size", "touching")]))
        judged = judged.withColumn(kind, F.filter(kind, lambda m: (m["format"] == 1) | known(m)))
    return judged.drop("__text")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the valid spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    valid = {kind: F.filter(kind, lambda m: m["format"] == 1) for kind in PATTERNS}
    return found.select(
        "doc_id",
        *[F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in valid.items()],
        F.sha2(written(labelled(valid, "kind")), 256).alias("base_sha256"),
        written(labelled({kind: F.col(kind) for kind in PATTERNS}, "kind")).alias("spans"),
    )


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets."""
    found = find_personal_data(docs, text).withColumn("__spans", labelled({kind: F.col(kind) for kind in PATTERNS}, "start"))
    replaced = F.when(F.size("__spans") > 0, masked(text, "__spans")).otherwise(F.col(text))
    return found.withColumn(text, replaced).select(*docs.columns)
