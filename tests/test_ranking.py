"""Edge cases on hand-written rows; every name, key, date and amount in them is made up for the test."""

import datetime as dt

from starmart.plans import ranking
from starmart.plans.dashboard import dashboard_kpis, dashboard_sales_by_year, slice_sales

from .conftest import rows
from .star_rows import customers, fact, products

D = dt.date


def _revenues(spark, totals, orphan=None):
    p = products(spark, [(i + 1, f"N{i + 1}", "C", 1) for i in range(len(totals))])
    lines = [(f"SO{i}", i + 1, 1, D(2020, 1, 1), t, 1, t) for i, t in enumerate(totals)]
    if orphan is not None:
        lines.append(("SOX", None, 1, D(2020, 1, 1), orphan, 1, orphan))
    return fact(spark, lines), p


def test_numbered_keeps_five_and_ties_keep_all(spark):
    f, p = _revenues(spark, [9, 8, 7, 6, 5, 5])
    assert [r[2] for r in rows(ranking.top_products_numbered(f, p))] == [1, 2, 3, 4, 5]
    tied = rows(ranking.top_products_with_ties(f, p))
    assert sorted(r[2] for r in tied) == [1, 2, 3, 4, 5, 5]


def test_orphans_only_compete_in_the_all_sales_family(spark):
    f, p = _revenues(spark, [9, 8, 7], orphan=100)
    assert rows(ranking.top_products(f, p))[0] == (None, 100)
    assert None not in [r[0] for r in rows(ranking.top_products_matched(f, p))]


def test_null_total_ranks_highest(spark):
    p = products(spark, [(1, "A", "C", 1), (2, "B", "C", 1)])
    f = fact(spark, [("SO1", 1, 1, None, None, 1, None), ("SO2", 2, 1, None, 5, 1, 5)])
    assert rows(ranking.top_products(f, p)) == [("A", None), ("B", 5)]
    assert rows(ranking.bottom_products(f, p)) == [("B", 5), ("A", None)]
    assert rows(ranking.top_products_with_ties(f, p)) == [("A", None, 1), ("B", 5, 2)]


def test_ties_by_year_and_country(spark):
    p = products(spark, [(i, f"N{i}", "C", 1) for i in range(1, 5)])
    c = customers(spark, [(1, "A", "B", "DE", None)])
    f = fact(spark, [("S1", 1, 1, D(2020, 1, 1), 9, 1, 9), ("S2", 2, 1, D(2020, 1, 1), 8, 1, 8),
                     ("S3", 3, 1, D(2020, 1, 1), 8, 1, 8), ("S4", 4, 1, D(2020, 1, 1), 6, 1, 6)])
    got = sorted(rows(ranking.top_products_by_year_country(f, p, c, n=3)), key=lambda r: r[4])
    assert [r[4] for r in got] == [1, 2, 2]


def test_slice_filters_and_year_totals_add_up(spark):
    c = customers(spark, [(1, "A", "B", "Germany", None), (2, "C", "D", "France", None)])
    f = fact(spark, [
        ("S1", 1, 1, D(2022, 1, 1), 10, 1, 10), ("S2", 1, 1, D(2021, 12, 31), 20, 1, 20),
        ("S3", 1, 2, D(2022, 6, 1), 30, 1, 30), ("S4", 1, None, D(2022, 6, 1), 40, 1, 40),
        ("S5", 1, 1, None, 50, 1, 50),
    ])
    sliced = slice_sales(f, c, D(2022, 1, 1), D(2022, 12, 31), ["Germany", "Canada"])
    assert [r.order_number for r in sliced.collect()] == ["S1"]
    everything = slice_sales(f, c)
    assert everything.count() == 5
    kpi = dashboard_kpis(everything).first()
    by_year = rows(dashboard_sales_by_year(everything))
    assert sum(t for _, t in by_year) == kpi.total_sales == 150
    assert by_year[-1] == (None, 50)
