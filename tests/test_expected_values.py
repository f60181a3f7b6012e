"""Results worked out by hand over seven made-up sales lines.

Two products share the name Frame, one has no category. One line lacks its product and its date, another its customer, its
amount and its price.
"""

import datetime as dt
from decimal import Decimal as M

import pytest

from starmart.plans import analysis, checks, dashboard, explore, ranking

from . import star_rows
from .conftest import AS_OF

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    products = [(1, "Helm", "Parts", 10), (2, "Frame", "Bikes", 100), (3, "Frame", "Bikes", 51), (4, "Sock", None, None)]
    customers = [(1, "Ann", "A", "Germany", D(1980, 2, 1)), (2, "Bob", "B", "France", None), (3, "Cy", "C", None, D(2001, 12, 31)),
                 (4, "Di", "D", "Germany", D(1990, 1, 31))]
    lines = [("SO1", 1, 1, D(2021, 1, 31), 30, 3, 10), ("SO1", 2, 1, D(2021, 1, 31), 100, 1, 100), ("SO2", 3, 2, D(2021, 2, 1), 50, 1, 51),
             ("SO3", 1, 1, D(2022, 2, 28), 20, 2, 10), ("SO4", None, 2, None, 7, 1, 7), ("SO5", 2, None, D(2022, 2, 1), None, 1, None),
             ("SO6", 4, 4, D(2022, 2, 3), 20, 4, 5)]
    return star_rows.fact(spark, lines), star_rows.products(spark, products), star_rows.customers(spark, customers)


BY_CATEGORY = [("Bikes", 150), ("Parts", 50), (None, 27)]
BY_CUSTOMER = [(None, None, None, None), (1, "Ann", "A", 150), (2, "Bob", "B", 57), (4, "Di", "D", 20)]
JAN21, FEB21, FEB22 = D(2021, 1, 1), D(2021, 2, 1), D(2022, 2, 1)

# name: (query over fact, products and customers; its rows; whether they come in this order)
CASES = {
    "profile_columns": (lambda f, p, c: explore.profile_columns(c.select("customer_key", "country", "birthdate")),
                        [("customer_key", 1, "bigint", 0), ("country", 2, "string", 1), ("birthdate", 3, "date", 1)], True),
    "distinct_countries": (lambda f, p, c: explore.distinct_countries(c), [("Germany",), ("France",), (None,)], False),
    "product_hierarchy": (lambda f, p, c: explore.product_hierarchy(p), [("Bikes", "Sub", "Frame"), ("Parts", "Sub", "Helm"), (None, "Sub", "Sock")], True),
    "order_date_range": (lambda f, p, c: explore.order_date_range(f), [(D(2022, 2, 28), D(2021, 1, 31), 1)], True),
    "customer_age_range": (lambda f, p, c: explore.customer_age_range(c, AS_OF), [(D(1980, 2, 1), 44, D(2001, 12, 31), 23)], True),
    "total_sales": (lambda f, p, c: explore.total_sales(f), [(227,)], True),
    "total_items": (lambda f, p, c: explore.total_items(f), [(13,)], True),
    "avg_price": (lambda f, p, c: explore.avg_price(f), [(M("30.50"),)], True),
    "total_orders": (lambda f, p, c: explore.total_orders(f), [(6,)], True),
    "total_products": (lambda f, p, c: explore.total_products(p), [(4,)], True),
    "total_customers": (lambda f, p, c: explore.total_customers(c), [(4,)], True),
    "ordering_customers": (lambda f, p, c: explore.ordering_customers(f), [(3,)], True),
    "kpi_snapshot": (explore.kpi_snapshot, [
        ("Total Sales", M(227)), ("Total Quantity", M(13)), ("Average Price", M("30.5")), ("Total Nr. Orders", M(6)), ("Total Nr. Products", M(4)),
        ("Total Customers", M(4)), ("Total Customers with order", M(3))], True),
    "customers_by_country": (lambda f, p, c: explore.customers_by_country(c), [("Germany", 2), ("France", 1), (None, 1)], False),
    "customers_by_gender": (lambda f, p, c: explore.customers_by_gender(c), [("Male", 4)], True),
    "products_by_category": (lambda f, p, c: explore.products_by_category(p), [("Bikes", 2), ("Parts", 1), (None, 1)], False),
    "avg_cost_by_category": (lambda f, p, c: explore.avg_cost_by_category(p), [(None, None), ("Bikes", M("75.50")), ("Parts", M(10))], True),
    "revenue_by_category": (lambda f, p, c: explore.revenue_by_category(f, p), BY_CATEGORY, True),
    "revenue_by_customer": (lambda f, p, c: explore.revenue_by_customer(f, c), BY_CUSTOMER, True),
    "quantity_by_country": (lambda f, p, c: explore.quantity_by_country(f, c), [("Germany", 10), ("France", 2), (None, 1)], True),
    "bottom_products_matched": (lambda f, p, c: ranking.bottom_products_matched(f, p), [("Sock", 20), ("Helm", 50), ("Frame", 150)], True),
    "top_customers": (lambda f, p, c: ranking.top_customers(f, c), BY_CUSTOMER, True),
    "least_active_customers": (lambda f, p, c: ranking.least_active_customers(f, c), [(4, "Di", "D", 1), (None, None, None, 1), (1, "Ann", "A", 2)], True),
    "monthly_trend": (lambda f, p, c: analysis.monthly_trend(f), [(2021, 1, 130, 1, 4), (2021, 2, 50, 1, 1), (2022, 2, 40, 2, 7)], True),
    "category_share_by_year": (lambda f, p, c: analysis.category_share_by_year(f, p), [
        (2021, "Bikes", 150, 180, "83.33%"), (2021, "Parts", 30, 180, "16.67%"), (2022, "Bikes", None, 40, "%"), (2022, "Parts", 20, 40, "50.00%"),
        (2022, None, 20, 40, "50.00%")], False),
    "category_share_by_month": (lambda f, p, c: analysis.category_share_by_month(f, p), [
        (JAN21, "Bikes", 100, 130, "76.92%"), (JAN21, "Parts", 30, 130, "23.08%"), (FEB21, "Bikes", 50, 50, "100.00%"), (FEB22, "Bikes", None, 40, "%"),
        (FEB22, None, 20, 40, "50.00%"), (FEB22, "Parts", 20, 40, "50.00%")], False),
    "yearly_sales_coverage": (lambda f, p, c: analysis.yearly_sales_coverage(f), [
        (2021, 180, D(2021, 1, 31), D(2021, 12, 31), 335, False, M("0.54"), None), (2022, 40, D(2022, 1, 1), D(2022, 2, 28), 59, False, M("0.68"), None)], True),
    "sales_by_country_year": (lambda f, p, c: analysis.sales_by_country_year(f, c), [
        (2021, "Germany", 130, 1, 1, 4), (2021, "France", 50, 1, 1, 1), (2022, None, None, 1, 0, 1), (2022, "Germany", 40, 2, 2, 6)], True),
    "top_products_by_month_country": (ranking.top_products_by_month_country, [
        (JAN21, "Germany", "Frame", 100, 1), (JAN21, "Germany", "Helm", 30, 2), (FEB21, "France", "Frame", 50, 1), (FEB22, "Germany", "Helm", 20, 1),
        (FEB22, "Germany", "Sock", 20, 1)], False),
    "top_products_by_year_country": (ranking.top_products_by_year_country, [
        (2021, "France", "Frame", 50, 1), (2021, "Germany", "Frame", 100, 1), (2021, "Germany", "Helm", 30, 2), (2022, "Germany", "Helm", 20, 1),
        (2022, "Germany", "Sock", 20, 1)], False),
    "dashboard_sales_by_category": (lambda f, p, c: dashboard.dashboard_sales_by_category(f, p), BY_CATEGORY, True),
    "dashboard_top_products": (lambda f, p, c: dashboard.dashboard_top_products(f, p), [("Frame", 150), ("Helm", 50), ("Sock", 20), (None, 7)], True),
    "check_product_key": (lambda f, p, c: checks.check_product_key(p.unionByName(p.where("product_key < 3"))), [(1, 2), (2, 2)], False),
}


@pytest.mark.parametrize("name", CASES)
def test_result_is_as_worked_out(star, name):
    query, expected, ordered = CASES[name]
    found = [tuple(row) for row in query(*star).collect()]
    assert found == expected if ordered else sorted(found, key=repr) == sorted(expected, key=repr)
