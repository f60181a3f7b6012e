"""Words that a weaker hash takes for one, and marks that save a join most of its rows."""

import hashlib

import pyarrow as pa
from pyspark.sql import functions as F

from starmart.llm import passages, vectors
from starmart.llm.tables import possibly_among
from starmart.llm.words import split_words


def alternating(length):
    """The word of letters a and b in which every doubling appends its own opposite, and that opposite."""
    word = "a"
    while len(word) < length:
        word += word.translate({97: 98, 98: 97})
    return word, word.translate({97: 98, 98: 97})


def test_opposite_words_have_different_hashes():
    words = [w for k in range(1, 15) for w in alternating(2**k)]
    assert len(set(split_words(pa.array([" ".join(words)])).hashes().tolist())) == len(words)


def test_a_passage_with_an_opposite_word_is_no_repeat(spark):
    one, other = alternating(1024)
    around = [hashlib.md5(str(i).encode()).hexdigest() for i in range(49)]
    docs = spark.createDataFrame([(1, " ".join([*around, one])), (2, " ".join([*around, other])), (3, " ".join([*around, one, "x"]))], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in passages.without_repeats(docs).collect()} == {1: 0, 2: 0, 3: 50}


def test_marks_hold_every_wanted_key_and_few_others(spark):
    rows = spark.range(20000).withColumn("name", F.concat(F.lit("k"), "id"))
    wanted = rows.where("id % 100 = 0").select("name")
    found = possibly_among(rows, "name", wanted, "flag")
    assert found.columns == ["id", "name", "flag"] and found.count() == 20000
    assert found.where("id % 100 = 0 AND NOT flag").count() == 0 and found.where("id % 100 <> 0 AND flag").count() < 5
    assert possibly_among(rows, "name", wanted.limit(0), "flag").where("flag").count() == 0


def test_one_longer_vector_leaves_the_links_of_the_others(spark):
    rows = [(1, [1.0, 2.0, 3.0], 0), (2, [2.0, 4.0, 6.0], 0), (3, [1.0, 2.0, 3.0, 0.0], 0), (4, [1.0], 0), (5, [5.0], 0), (6, [1.0], None), (7, None, 0)]
    found = vectors.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6), (7, 0, 7)]
