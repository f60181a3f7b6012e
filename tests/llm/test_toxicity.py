"""Toxicity scores on texts made up for the tests; all insults are invented words."""

import random

from starmart.llm import toxicity

SYLLABLES = ["ba", "ko", "lu", "mi", "ne", "po", "ra", "su", "ti", "ve"]


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def text(rng, toxic):
    """Toxic texts repeat endings of one stem; clean ones hold it now and then because they are longer."""
    found = words(rng, 150 if toxic else 600)
    for _ in range(6 if toxic else rng.randint(0, 2)):
        found[rng.randrange(len(found))] = "zugrab" + rng.choice(SYLLABLES) + rng.choice(SYLLABLES)
    return " ".join(found)


def tables(spark, n):
    rng = random.Random(5)
    rows = [(i, text(rng, i % 3 == 0), int(i % 3 == 0)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return docs, docs.where("doc_id < 240").select("doc_id", "toxic")


def test_stem_that_clean_texts_hold_at_a_lower_rate(spark):
    docs, labels = tables(spark, 360)
    score = toxicity.learn_scorer(docs, labels)
    called = docs.where("doc_id >= 240").select("toxic", (score("text") >= toxicity.THRESHOLD).cast("int").alias("called")).collect()
    assert sum(r["toxic"] != r["called"] for r in called) <= 2


def test_of_nested_stems_one_counts(spark):
    docs, labels = tables(spark, 240)
    stems = [t for t in toxicity.learn_lexicon(docs.select("text", "toxic")) if " " not in t]
    assert stems and not any(a != b and a.startswith(b) for a in stems for b in stems)


def test_no_documents_no_labels_and_repeated_rows(spark):
    docs, labels = tables(spark, 240)
    nothing = toxicity.learn_scorer(docs, labels.limit(0))
    assert {r[0] for r in docs.limit(5).select(nothing("text")).collect()} == {0.5}
    score = toxicity.learn_scorer(docs, labels)
    assert docs.limit(0).select(score("text")).collect() == []
    odd = spark.createDataFrame([(None,), ("",), (" \n ",), ("zugrabba",), ("zugrabba",)], "text string")
    scores = [r[0] for r in odd.select(score("text")).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 and scores[3] == scores[4] > scores[0]
