"""Distributed operators against brute-force Python versions on random rows (made up for the test)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from starmart.operators.dedup import keep_latest
from starmart.operators.keys import assign_dense_key
from starmart.operators.ordered import next_within_key

DATES = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 5)))
ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 4)), DATES, st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
    max_size=30,
)


def _greatest(rows):
    # a NULL date wins; otherwise the latest date, then the greatest text, NULL below any value
    return max(rows, key=lambda r: (r[1] is None, (r[1] is not None, r[1] or dt.date.min), (r[2] is not None, r[2] or "")))


@settings(max_examples=10, deadline=None)
@given(ROWS, st.integers(1, 4))
def test_keep_latest_matches_brute_force(spark, data, parts):
    df = spark.createDataFrame(data, "id long, d date, v string").repartition(parts)
    got = sorted(map(tuple, keep_latest(df, ["id"], "d").collect()), key=repr)
    groups = {}
    for r in data:
        if r[0] is not None:
            groups.setdefault(r[0], []).append(r)
    expected = sorted((_greatest(rs) for rs in groups.values()), key=repr)
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(ROWS, st.integers(1, 4))
def test_next_within_key_matches_window_lead(spark, data, parts):
    indexed = [(k, i, v) for i, (k, _, v) in enumerate(data)]
    df = spark.createDataFrame(indexed, "k long, o long, v string").repartition(parts)
    got = next_within_key(df, "k", [F.col("o").asc()], "v", "nxt")
    expected = df.withColumn("nxt", F.lead("v").over(W.partitionBy("k").orderBy("o")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_operators_accept_empty_input(spark):
    empty = spark.createDataFrame([], "id long, v string")
    assert assign_dense_key(empty, "k", ["id"]).count() == 0
    assert next_within_key(empty, "id", [F.col("v").asc()], "v", "nxt").count() == 0
