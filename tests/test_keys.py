"""Edge cases on hand-written rows; every name, key, date and amount in them is made up for the test."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from starmart.operators.keys import assign_dense_key


def _check_dense(df, key="k"):
    keys = sorted(r[0] for r in df.select(key).collect())
    assert keys == list(range(1, len(keys) + 1))


def test_keys_follow_natural_order_and_are_dense(spark):
    data = [(i % 37, f"v{i % 5}") for i in range(500)] + [(None, "x"), (None, "x")]
    df = spark.createDataFrame(data, "id long, v string").repartition(7)
    keyed = assign_dense_key(df, "k", ["id"])
    _check_dense(keyed)
    expected = df.withColumn(
        "k", F.row_number().over(W.orderBy(F.col("id").asc_nulls_last(), F.col("v").asc_nulls_last()))
    )
    assert sorted(map(tuple, keyed.select("k", "id", "v").collect())) == sorted(
        map(tuple, expected.select(F.col("k").cast("long"), "id", "v").collect())
    )


def test_large_copy_groups_are_split_and_stay_dense(spark):
    hot = [(7, "same")] * 300
    df = spark.createDataFrame(hot + [(1, "a"), (9, "z")], "id long, v string")
    keyed = assign_dense_key(df, "k", ["id"], chunk_rows=16)
    _check_dense(keyed)
    got = {}
    for r in keyed.collect():
        got.setdefault(r.id, []).append(r.k)
    assert sorted(got[1]) == [1] and sorted(got[9]) == [302] and sorted(got[7]) == list(range(2, 302))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 20)), st.sampled_from(["a", "b", None])), max_size=40),
       st.integers(1, 5))
def test_keys_do_not_depend_on_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "id long, v string").repartition(parts)
    keyed = assign_dense_key(df, "k", ["id"])
    _check_dense(keyed)
    assert keyed.count() == len(data)
    order = sorted(keyed.collect(), key=lambda r: r.k)
    ids = [r.id for r in order]
    assert ids == sorted(ids, key=lambda x: (x is None, x if x is not None else 0))


def test_lookup_join_keeps_null_keys_and_fans_out(spark):
    from starmart.operators.joins import lookup_join

    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (None, "d")], "k long, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z")], "rk long, w string")
    for hint in ("merge", "broadcast"):
        got = sorted(map(tuple, lookup_join(left, right.hint(hint), "k", "rk").select("k", "v", "w").collect()), key=repr)
        assert got == sorted([(1, "a", "x"), (1, "a", "y"), (None, "b", None), (2, "c", None), (None, "d", None)], key=repr)


def test_next_within_key_matches_lead_for_any_partitioning(spark):
    from starmart.operators.ordered import next_within_key

    # one hot key holding most rows, a few small keys, NULL values and a NULL key
    data = [("hot", i, i if i % 7 else None) for i in range(400)] + [("a", 1, 10), ("a", 2, 20), ("b", 5, None), (None, 1, 1)]
    df = spark.createDataFrame(data, "k string, o int, v int").repartition(5)
    got = next_within_key(df, "k", [F.col("o").asc()], "v", "nxt")
    expected = df.withColumn("nxt", F.lead("v").over(W.partitionBy("k").orderBy("o")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
