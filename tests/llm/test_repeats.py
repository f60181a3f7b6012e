"""Periodic runs against a plain search that tries every period, on invented texts."""

import random

import pytest

from starmart.llm import repeats

SCHEMA = "doc_id long, text string, runs string, key string, collapsed string"


def plain_runs(words):
    """(start, length, period) of all runs, by start and period."""
    found = {}
    for period in range(len(words) // 4, 0, -1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found[start, i - start + period] = period
                start = None
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words):
    gone = {i for s, length, p in plain_runs(words) for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic(rng, size):
    words = []
    while len(words) < size:
        words += ([rng.choice("ab") for _ in range(rng.randint(1, 6))] * rng.randint(1, 9))[: rng.randint(1, 40)]
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [None, "", " \t\n ", "x", "a a a a a", "a a a a a a", "é é\té é é é é é é é", "a b " * 20000, " ".join(map(str, range(5000)))]
    return odd + [" ".join(periodic(rng, rng.choice([8, 40, 200]))) for _ in range(300)]


def test_runs_and_collapsed_texts_equal_a_plain_search(spark, texts):
    rows = [(i, t, "r", "k", "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:7] + [(None, texts[5], None, None, None)], SCHEMA)
    found = repeats.collapse_runs(docs).collect()
    assert sorted(r["doc_id"] for r in found if r["doc_id"] is not None) == sorted([*range(len(texts)), 5, 6])
    for row in found:
        text = texts[5 if row["doc_id"] is None else row["doc_id"]]
        words = [w.decode() for w in (text or "").encode().split()]
        if row["doc_id"] == 7:  # too long for the plain search
            assert [tuple(r) for r in row["runs"]] == [(0, 40000, 2)] and row["collapsed"] == "a b"
            continue
        assert row["n_words"] == len(words)
        assert [tuple(r) for r in row["runs"]] == (plain_runs(words) if len(words) < 5000 else [])
        assert row["collapsed"] == (plain_collapse(words) if len(words) < 5000 else " ".join(words))


def test_a_table_without_rows(spark):
    assert repeats.collapse_runs(spark.createDataFrame([], SCHEMA)).collect() == []
