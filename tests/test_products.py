"""Margins, baskets, retention, demand and reconciliation against plain loops over made-up sales."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from starmart.plans import analysis, demand, products
from starmart.schemas import  DIM_PRODUCTS, FACT_SALES, SILVER

DAY = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def lines():
    """Silver sales lines: one product has most of them, some orders and lines repeat, some values are missing."""
    rng = random.Random(21)
    rows = []
    for i in range(1500):
        product = rng.choices(["HOT", "a", "A", "b ", "é", "Z"], [20, 3, 2, 2, 1, 1])[0]
        day = None if rng.random() < 0.05 else DAY + dt.timedelta(rng.randrange(900))
        amount, units = (None if rng.random() < 0.1 else rng.choice([0, -5, 10, 70]) for _ in range(2))
        rows.append((f"SO{rng.randrange(600)}", product, rng.choice([1, 2, 3, None]), day, day, day, amount, units, 1, None))
    return rows + rows[:200]


def _sales(spark, lines):
    return spark.createDataFrame(lines, SILVER["crm_sales_details"]).repartition(6)


def _sum(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def test_margins_use_the_cost_of_the_day(spark, lines):
    rng = random.Random(22)
    versions = [(i, "C", rng.choice(["HOT", "a", "b ", "é", "other"]), "n", rng.choice([0, 3, 8]), "R",
                 None if rng.random() < 0.1 else DAY + dt.timedelta(rng.randrange(-50, 900, 30)), None, None) for i in range(120)]
    expected = defaultdict(lambda: ([], [], []))
    for _, product, _, day, _, _, amount, units, *_ in lines:
        if day is None:
            continue
        known = [(v[6], v[0], v[4]) for v in versions if v[2] == product and v[6] and v[6] <= day]
        total, costed, cost = expected[product, day.year]
        total.append(amount)
        if known and amount is not None and units is not None:
            costed.append(amount)
            cost.append(units * max(known)[2])
    found = products.product_margins(_sales(spark, lines), spark.createDataFrame(versions, SILVER["crm_prd_info"])).collect()
    assert len(found) == len(expected)
    for row in found:
        total, costed, cost = map(_sum, expected[row["product_number"], row["order_year"]])
        assert (row["total_sales"], row["costed_sales"], row["total_cost"]) == (total, costed, cost)
        assert row["gross_margin"] == (None if costed is None else costed - cost)
        assert row["margin_rate"] == (pytest.approx((costed - cost) / costed) if costed else None)


def test_a_best_seller_is_summed_per_day_before_it_meets_its_versions(spark, lines):
    plan = products.product_margins(_sales(spark, lines), spark.createDataFrame([], SILVER["crm_prd_info"]))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in text and text.index("Window") < text.rindex("Aggregate")


def test_revenue_drivers_add_up_to_the_change(spark):
    """One product stays, one is dropped, one is new, one sells a quantity of 0 at first, and some lines lack a product."""
    day = lambda year: dt.date(year, 6, 1)
    sold = [(1, 2020, 100, 10), (1, 2021, 90, 6), (1, 2021, 60, 6), (2, 2020, 40, 4), (3, 2021, 7, None), (4, 2020, 5, 0), (4, 2021, 8, 2),
            (None, 2020, 3, 1), (None, 2021, 9, 2), (1, 2019, 999, 1), (1, 2022, 999, 1), (5, 2021, None, None)]
    fact = spark.createDataFrame([(f"S{i}", p, 1, day(y), None, None, s, q, 1) for i, (p, y, s, q) in enumerate(sold)] * 2 + [("Sx", 1, 1, None, None, None, 5, 5, 5)], FACT_SALES)
    dims = spark.createDataFrame([(k, k, f"P{k}", "n", "C", category) + (None,) * 5 for k, category in
                                  [(1, "Bikes"), (2, "Bikes"), (3, "Bikes"), (4, "Parts"), (5, None)]], DIM_PRODUCTS)
    found = {r["category"]: tuple(r)[2:] for r in products.revenue_drivers(fact, dims, 2020, 2021).collect()}
    assert found == {"Bikes": (280, 314, 14, -80, 40.0, 60.0), "Parts": (10, 16, 0, 0, 0.0, 6.0), None: (6, 18, 0, 0, 6.0, 6.0)}
    assert {r[0] for r in products.revenue_drivers(fact, dims, 2019, 2022).select("order_year").collect()} == {2020, 2021, 2022}
    assert products.revenue_drivers(fact.limit(0), dims, 2020, 2021).collect() == []


def test_pairs_of_products_equal_a_count_over_all_orders(spark, lines):
    orders = defaultdict(set)
    for order, product, *_ in lines:
        orders[order].add(product)
    single = Counter(p for held in orders.values() for p in held)
    pairs = Counter(pair for held in orders.values() for pair in itertools.combinations(sorted(held), 2))
    found = products.products_bought_together(_sales(spark, lines)).collect()
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in found} == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert len(found) == len(pairs)
    for r in found:
        assert r["lift"] == pytest.approx(r[2] * len(orders) / (r[3] * r[4]))


def _fact(spark, lines):
    return spark.createDataFrame([(o, 1, c, d, d, d, s, q, p) for o, _, c, d, _, _, s, q, p, _ in lines], FACT_SALES)


def test_retention_laws(spark, lines):
    many = [(o, p, int(o[2:]) if c else None, *rest) for o, p, c, *rest in lines]
    fact = _fact(spark, many)
    found = analysis.customer_retention(fact).collect()
    first = {}
    for _, _, customer, day, *_ in many:
        if customer is not None and day:
            first[customer] = min(first.get(customer, day), day)
    cohorts = Counter(day.replace(day=1) for day in first.values())
    active, sales = defaultdict(set), defaultdict(list)
    for _, _, customer, day, _, _, amount, *_ in many:
        if customer is not None and day:
            start = first[customer].replace(day=1)
            key = start, 12 * (day.year - start.year) + day.month - start.month
            active[key].add(customer)
            sales[key].append(amount)
    assert {(r[0], r[1]): (r[2], r[3], r[5]) for r in found} == {k: (cohorts[k[0]], len(v), _sum(sales[k])) for k, v in active.items()}
    assert all(r["retention_rate"] == r["active_customers"] / r["cohort_customers"] for r in found)
    assert {r["retention_rate"] for r in found if r["months_since"] == 0} == {1.0}
    months = Counter()
    for r in found:
        month = 12 * r["cohort_month"].year + r["cohort_month"].month - 1 + r["months_since"]
        months[month // 12, month % 12 + 1] += r["active_customers"]
    assert months == {(r[0], r[1]): r["total_customers"] for r in analysis.monthly_trend(fact).collect() if r["total_customers"]}


def test_forecast_beats_last_year_and_ignores_later_lines(spark):
    rng = random.Random(23)
    start = dt.date(2022, 11, 1)
    rows, actual = [], Counter()
    for product in range(60):
        rate = rng.choice([1, 4, 20])
        for month in range(36):
            for _ in range(rng.randint(0, 2 * rate)):
                day = dt.date(2020 + month // 12, month % 12 + 1, rng.randint(1, 28))
                rows.append((f"SO{len(rows)}", f"P{product}", 1, day, day, day, 5, 1, 5, None))
                if day >= start:
                    actual[f"P{product}"] += 1
    rows += [("SOx", "old", 1, dt.date(2021, 10, 31), None, None, 5, 9, 5, None), ("SOy", "new", 1, dt.date(2022, 10, 31), None, None, 5, None, 5, None),
             ("SOz", "back", 1, dt.date(2022, 9, 30), None, None, -5, -7, 5, None)]
    found = sorted(map(tuple, demand.forecast_demand(_sales(spark, rows), start).collect()))
    assert {r[0] for r in found} == {*(f"P{i}" for i in range(60)), "new", "back"}
    known = {p: (previous, units) for p, previous, units in found}
    assert known["new"] == known["back"] == (0, 0.0)
    assert known["P7"][0] == sum(r[1] == "P7" and dt.date(2021, 11, 1) <= r[3] < dt.date(2022, 2, 1) for r in rows)
    error = lambda i: sum(abs(r[i] - actual[r[0]]) for r in found)
    assert error(2) < 0.85 * error(1)
    before = [r for r in rows if r[3] < start] + [("SOn", "P1", 1, None, None, None, 5, 100, 5, None)]
    assert sorted(map(tuple, demand.forecast_demand(_sales(spark, before), start).collect())) == found
