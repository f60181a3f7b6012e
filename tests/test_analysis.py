"""Edge cases on hand-written rows; every name, key, date and amount in them is made up for the test."""

import datetime as dt
from decimal import Decimal

from starmart.plans import analysis, explore, reports

from .conftest import AS_OF, rows
from .star_rows import customers, fact, products

D = dt.date


def test_running_mean_weighs_each_month_once(spark):
    f = fact(spark, [
        ("SO1", 1, 1, D(2020, 1, 5), 10, 1, 10),
        ("SO2", 1, 1, D(2020, 1, 6), 10, 1, 10),
        ("SO3", 1, 1, D(2020, 1, 7), 10, 1, 10),
        ("SO4", 1, 1, D(2020, 2, 1), 40, 1, 40),
        ("SO5", 1, 1, D(2020, 3, 1), 5, 1, None),
        ("SO6", 1, 1, None, 999, 1, 999),
    ])
    got = rows(analysis.cumulative_sales(f))
    assert got == [
        (D(2020, 1, 1), 30, 30, Decimal("10.00")),
        (D(2020, 2, 1), 40, 70, Decimal("25.00")),
        (D(2020, 3, 1), 5, 75, Decimal("25.00")),
    ]


def test_yearly_performance_compares_with_previous_year_with_sales(spark):
    p = products(spark, [(1, "Bike", "Bikes", 10)])
    f = fact(spark, [
        ("SO1", 1, 1, D(2011, 5, 1), 100, 1, 100),
        ("SO2", 1, 1, D(2013, 5, 1), 50, 1, 50),
        ("SO3", None, 1, D(2013, 5, 1), 7, 1, 7),
    ])
    got = rows(analysis.product_yearly_performance(f, p))
    assert got == [
        (2011, "Bike", 100, Decimal("75.00"), Decimal("25.00"), "Above Avg", None, None, "No Prior Year"),
        (2013, "Bike", 50, Decimal("75.00"), Decimal("-25.00"), "Below Avg", 100, -50, "Decrease"),
        (2013, None, 7, Decimal("7.00"), Decimal("0.00"), "Avg", None, None, "No Prior Year"),
    ]


def test_category_share_text(spark):
    p = products(spark, [(1, "A", "Bikes", 1), (2, "B", "Parts", 1), (3, "C", "Empty", 1)])
    f = fact(spark, [("SO1", 1, 1, None, 7, 1, 7), ("SO2", 2, 1, D(2020, 1, 1), 1, 1, 1), ("SO3", 3, 1, None, None, 1, None)])
    got = rows(analysis.category_share(f, p))
    assert got == [("Empty", None, 8, "%"), ("Bikes", 7, 8, "87.50%"), ("Parts", 1, 8, "12.50%")]


def test_cost_bands_boundaries(spark):
    p = products(spark, [(i, f"N{i}", "C", c) for i, c in enumerate([99, 100, 500, 501, 1000, 1001, -3, None])])
    got = dict(rows(analysis.product_cost_bands(p)))
    assert got == {"Below 100": 2, "100-500": 2, "500-1000": 2, "Above 1000": 2}


def test_customer_segments_thresholds(spark):
    f = fact(spark, [
        ("A1", 1, 1, D(2020, 1, 1), 5000, 1, 1), ("A2", 1, 1, D(2021, 1, 1), 1, 1, 1),      # 12 months, 5001: VIP
        ("B1", 1, 2, D(2020, 1, 1), 4999, 1, 1), ("B2", 1, 2, D(2021, 1, 1), 1, 1, 1),      # 12 months, 5000: Regular
        ("C1", 1, 3, D(2020, 1, 2), 9999, 1, 1), ("C2", 1, 3, D(2021, 1, 1), 0, 1, 1),      # 11 months: New
        ("D1", 1, 4, D(2020, 1, 1), None, 1, 1), ("D2", 1, 4, D(2021, 1, 1), None, 1, 1),   # NULL spending: New
        ("E1", 1, None, D(2020, 1, 1), 9999, 1, 1), ("E2", 1, None, D(2022, 1, 1), 9999, 1, 1),  # keyless: not counted
    ])
    assert dict(rows(analysis.customer_segments(f))) == {"VIP": 1, "Regular": 1, "New": 2}


def test_customer_report_averages_and_groups(spark):
    c = customers(spark, [(1, "Ann", "Lee", "DE", None), (2, None, "Solo", "DE", D(2006, 2, 1))])
    f = fact(spark, [
        ("SO1", 1, 1, D(2024, 1, 31), 51, 1, 51),
        ("SO2", 1, 1, D(2024, 2, 28), 50, 1, 50),
        ("SO3", 1, 2, D(2023, 1, 1), 10, 1, 10),
        ("SO9", 1, None, D(2024, 1, 1), 3, 1, 3),
    ])
    got = {r.customer_key: r for r in reports.report_customers(f, c, AS_OF).collect()}
    ann = got[1]
    assert (ann.customer_name, ann.age, ann.age_group, ann.lifespan, ann.avg_order_value, ann.avg_monthly_spend) == (
        "Ann Lee", None, "50 and above", 0, 50, 101.0,
    )
    assert (ann.recency, ann.total_orders, ann.total_products) == (11, 2, 1)
    assert (got[2].customer_name, got[2].age, got[2].age_group) == (" Solo", 18, "Under 20")
    assert got[None].customer_name == " " and got[None].total_sales == 3


def test_product_report_mean_of_line_prices(spark):
    p = products(spark, [(1, "Bike", "Bikes", 10)])
    f = fact(spark, [
        ("SO1", 1, 1, D(2024, 1, 1), 10, 1, 10),
        ("SO2", 1, 2, D(2024, 1, 1), 90, 3, 30),
        ("SO3", 1, 2, D(2024, 1, 1), 5, 0, None),
    ])
    r = reports.report_products(f, p, AS_OF).where("product_key = 1").first()
    assert r.avg_selling_price == Decimal("20.0")
    assert (r.total_orders, r.total_customers, r.product_segment, r.avg_order_revenue) == (3, 2, "Low-Performer", 35)


def test_kpi_snapshot_labels(spark):
    p = products(spark, [(1, "A", "Bikes", 1)])
    c = customers(spark, [(1, "A", "B", "DE", None)])
    f = fact(spark, [("SO1", 1, 1, None, 10, 2, 10), ("SO1", 1, None, None, 11, 1, 11), ("SO2", 1, 1, None, 10, 1, 10)])
    got = dict(rows(explore.kpi_snapshot(f, p, c)))
    assert got == {
        "Total Sales": Decimal("31.00"), "Total Quantity": Decimal("4.00"), "Average Price": Decimal("10.33"),
        "Total Nr. Orders": Decimal("2.00"), "Total Nr. Products": Decimal("1.00"), "Total Customers": Decimal("1.00"),
        "Total Customers with order": Decimal("1.00"),
    }


def test_concentration_index_and_leader(spark):
    p = products(spark, [(1, "A", "Bikes", 1), (2, "B", "Parts", 1), (3, "C", None, 1)])
    f = fact(spark, [
        ("S1", 1, 1, D(2020, 1, 1), 3, 1, 3), ("S2", 2, 1, D(2020, 1, 2), 1, 1, 1),
        ("S3", 1, 1, D(2020, 2, 1), 2, 1, 2), ("S4", 2, 1, D(2020, 2, 1), 2, 1, 2), ("S5", 3, 1, D(2020, 2, 1), None, 1, None),
    ])
    got = rows(analysis.category_concentration_trend(f, p))
    assert got == [
        (D(2020, 1, 1), 2, "Bikes", Decimal("75.00"), Decimal("0.6250")),
        (D(2020, 2, 1), 2, "Bikes", Decimal("50.00"), Decimal("0.5000")),
    ]


def test_means_of_thirds_that_add_up_to_a_tie_round_up(spark):
    # prices of the first three months average 1/3 each, those of the next five 0: the mean is 0.125
    lines = [(f"M{m}-{i}", 1, 1, dt.date(2021, m, 1), 1, 1, 1 if m <= 3 and i == 0 else 0) for m in range(1, 9) for i in range(3)]
    assert analysis.cumulative_sales(fact(spark, lines)).collect()[-1].running_avg_price == Decimal("0.13")
    # 1/3 + 2/6 + 3/9 + 0/5 over four lines is 0.25
    sold = [("A", 1, 1, dt.date(2021, 1, 1), s, q, 1) for s, q in ((1, 3), (2, 6), (3, 9), (0, 5))]
    back = [("B", 2, 1, dt.date(2021, 1, 1), -s, q, 1) for s, q in ((1, 3), (2, 6), (3, 9), (0, 5))]
    report = reports.report_products(fact(spark, sold + back), products(spark, [(1, "Bike", "Bikes", 1), (2, "Sock", "Clothing", 1)]), AS_OF)
    assert dict(rows(report, "product_key", "avg_selling_price")) == {1: Decimal("0.3"), 2: Decimal("-0.3")}
