"""Language identification on invented languages, each with its own syllables."""

import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from starmart.llm import language

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "schö ung ter ber ein", "cc": "ña llo ción que es", "dd": "ка ло ми ту ре"}
SCHEMA = "doc_id long, text string, lang string, lang_pred string, score double"


def written(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    return [(i, written(rng, lang, rng.choice([1, 3, 30])), lang, "x", 0.0) for i, lang in enumerate(rng.choices(list(SYLLABLES), [9, 3, 1, 1], k=800))]


def ngrams(text):
    """Every letter, blank for all else, in groups of each length; groups of blanks alone are left out."""
    plain = "  " + "".join(c if c.isalpha() else " " for c in text.lower()) + "  "
    return [plain[i : i + n] for n in language.LENGTHS for i in range(len(plain) - 2) if plain[i : i + n].strip()]


def test_scores_equal_those_of_counted_ngrams(spark, docs):
    model = language.learn_languages(spark.createDataFrame(docs, SCHEMA).repartition(5))
    assert model.languages == sorted(SYLLABLES)
    bucket = {}
    for _, text, *_ in docs:  # the numbers that n-grams are hashed to, in the order of the text
        grams, _ = language.hashed_ngrams([text])
        bucket.update(zip(ngrams(text), grams[grams > 0].tolist()))
    counts = {lang: Counter(bucket[g] for _, text, of, *_ in docs if of == lang for g in ngrams(text)) for lang in SYLLABLES}
    number = Counter(of for _, _, of, *_ in docs)
    for _, text, *_ in docs[:50]:
        plain = []
        for lang in model.languages:
            total = counts[lang].total() + language.SMOOTHING * language.BUCKETS
            plain.append(math.log(number[lang] / len(docs)) + sum(math.log((counts[lang][bucket[g]] + language.SMOOTHING) / total) for g in ngrams(text)))
        best, score = model.scores(pa.array([text]))
        assert best[0] == plain.index(max(plain))
        assert math.isclose(score[0], 1 / sum(math.exp(p - max(plain)) for p in plain), rel_tol=1e-6)


def test_unseen_texts_and_odd_ones(spark, docs):
    rng = random.Random(12)
    model = language.learn_languages(spark.createDataFrame(docs + [(None, None, "aa", None, None), (7, "ka lo", None, None, None)], SCHEMA))
    new = [(i, written(rng, lang, 4), lang, "x", 0.0) for i, lang in enumerate(list(SYLLABLES) * 50)]
    long = [(1000, written(rng, "bb", 400_000), "bb", None, None)]
    without = [(2000, None, "aa", None, None), (2001, "", "aa", None, None), (2002, "12 --\n 3", "aa", None, None)]
    found = language.with_language(spark.createDataFrame(new + new[:3] + long + without, SCHEMA), model).collect()
    assert len(found) == 207
    for row in found:
        if row["doc_id"] >= 2000:
            assert (row["lang_pred"], row["lang_score"]) == ("und", 0.0)
        else:
            assert row["lang_pred"] == row["lang"] and 0.5 < row["lang_score"] <= 1


def test_only_the_most_frequent_languages_are_learned(spark, docs):
    model = language.learn_languages(spark.createDataFrame(docs, SCHEMA), most=2)
    assert model.languages == ["aa", "bb"]


def test_without_known_languages_or_texts(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    model = language.learn_languages(none)
    row = language.with_language(spark.createDataFrame(docs[:1], SCHEMA), model).first()
    assert (row["lang_pred"], row["lang_score"]) == ("und", 0.0)
    assert language.with_language(none, language.learn_languages(spark.createDataFrame(docs, SCHEMA))).collect() == []


def test_documents_are_scored_with_the_others_labels(spark, docs, tmp_path):
    wrong = [(i, t, lang if zlib.crc32(str(i).encode()) % 4 != 2 else "zz", "x", 0.0) for i, t, lang, *_ in docs]
    spark.createDataFrame(wrong, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = language.document_languages(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert list(found.columns) == ["held_out", "lang_pred", "score"] and len(found) == len(docs)
    assert all(found["held_out"][i] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, *_ in docs)
    assert sum(found["lang_pred"][i] == lang for i, _, lang, *_ in docs) > 0.98 * len(docs)
