"""Secrets in texts: known forms, and strings too random to be a word or an identifier.

Three patterns find assigned credentials, access keys and long hexadecimal keys. Other long tokens
are judged by two Markov models of characters, one of random strings and one of ordinary
identifiers: the log-likelihood ratio of a token's transitions tells which of them wrote it. Both
models come from labelled samples; by default the texts supply them, the known secrets as random
strings and long tokens of letters alone as identifiers.

Only SQL functions run. The models are two tables of transitions between ASCII characters, so their
size does not depend on the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import labelled, with_matches, written
from .tables import read_table

_ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known forms, and the test that a match must pass.
KNOWN = {
    "assign": (_ASSIGNED, lambda m: F.length(F.regexp_extract(m["text"], _ASSIGNED, 2)) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: F.length(m["text"]) >= 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}+", lambda m: F.lit(True)),
}
#: Tokens that the models judge.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
#: Least log-likelihood ratio of a secret: odds of a thousand to one against a random string.
MARGIN = math.log(1000)
_CODES = 128


def samples_from(docs: DataFrame, text: str) -> DataFrame:
    """Labelled strings of all texts: ``token`` and ``random``, true for the values of known secrets and
    false for long tokens of letters."""
    known = [
        F.regexp_extract_all(text, F.lit(pattern), 2 if kind == "assign" else 0) for kind, (pattern, _) in KNOWN.items()
    ]
    letters = F.filter(F.regexp_extract_all(text, F.lit(TOKEN), 0), lambda t: t.rlike("^[A-Za-z_-]+$"))
    as_rows = lambda tokens, random: F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(random).alias("random")))
    return docs.select(F.inline(F.concat(as_rows(F.filter(F.concat(*known), lambda t: F.length(t) >= 8), True), as_rows(letters, False))))


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each transition ``a -> b``, at ``128 * a + b``, from ``token`` and
    ``random``. Unseen transitions count once in both models; without samples every ratio is 0."""
    pairs = samples.select("random", F.explode(F.expr(
        f"transform(sequence(1, greatest(1, length(token) - 1)), i -> {_CODES} * ascii(substring(token, i, 1)) + ascii(substring(token, i + 1, 1)))"
    )).alias("pair"))
    counts = pairs.where(f"pair BETWEEN 0 AND {_CODES * _CODES - 1}").groupBy("random", "pair").count().collect()
    seen = {(r["random"], r["pair"]): r["count"] for r in counts}
    from_code = {(label, a): sum(seen.get((label, _CODES * a + b), 0) for b in range(_CODES)) for label in (True, False) for a in range(_CODES)}
    chance = lambda label, pair: (seen.get((label, pair), 0) + 1) / (from_code[label, pair // _CODES] + _CODES)
    return [math.log(chance(True, pair) / chance(False, pair)) for pair in range(_CODES * _CODES)]


def _ratio(token: Column, ratios: str) -> Column:
    """Sum of the token's transition ratios; ``ratios`` names the array column."""
    step = lambda a, i: a + F.get(ratios, _CODES * F.ascii(F.substring(token, i, 1)) + F.ascii(F.substring(token, i + 1, 1)))
    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), step)


def find_secrets(docs: DataFrame, text: str = "text", samples: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``assign``, ``access``, ``hex`` and ``random``: arrays of each kind's spans, as
    structs of ``start``, ``end``, ``text`` and ``before``.

    ``random`` holds tokens with a letter that the models call random and that touch no span of a
    known form.
    ``samples`` (``token``, ``random``) replaces the samples taken from the texts. A null text has no
    spans; all rows and columns stay, but columns with the names of the kinds are replaced.
    """
    docs = docs.drop(*KNOWN, "random").withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    ratios = learn_ratios(samples_from(docs, "__text") if samples is None else samples)
    # folded to one constant array when the query is planned
    constant = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    scored = docs.withColumn("__random", F.filter(
        F.regexp_extract_all("__text", F.lit(TOKEN), 0), lambda t: t.rlike("[A-Za-z]") & (_ratio(t, constant) > MARGIN)))
    matched = with_matches(scored, "__text", {kind: pattern for kind, (pattern, _) in KNOWN.items()})
    for kind, (_, holds) in KNOWN.items():
        matched = matched.withColumn(kind, F.filter(kind, holds))
    # only texts with a random token are searched for the places of their tokens
    matched = with_matches(matched.withColumn("__judged", F.when(F.size("__random") > 0, F.col("__text")).otherwise("")), "__judged", {"random": TOKEN})
    apart = lambda m: ~F.exists(F.concat(*KNOWN), lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
    return matched.withColumn(
        "random", F.filter("random", lambda m: F.array_contains("__random", m["text"]) & apart(m))
    ).drop("__text", "__random", "__judged")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all places."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    known = {kind: F.col(kind) for kind in KNOWN}
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KNOWN],
        F.sha2(written(labelled(known, "start")), 256).alias("base_sha256"),
        written(labelled(known | {"random": F.col("random")}, "start")).alias("spans"),
    )
