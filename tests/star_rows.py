"""Small hand-written star schemas for edge-case tests. Names, keys, dates and amounts are made
up for the tests."""

import datetime as dt

from starmart.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES


def products(spark, rows):
    """rows: (product_key, product_name, category, cost)."""
    full = [
        (k, k, f"P{k}", name, "CA_T", cat, "Sub", "No", cost, "Road", dt.date(2020, 1, 1)) for k, name, cat, cost in rows
    ]
    return spark.createDataFrame(full, DIM_PRODUCTS)


def customers(spark, rows):
    """rows: (customer_key, first, last, country, birthdate)."""
    full = [(k, k, f"CU{k}", first, last, country, "Single", "Male", born, dt.date(2020, 1, 1)) for k, first, last, country, born in rows]
    return spark.createDataFrame(full, DIM_CUSTOMERS)


def fact(spark, rows):
    """rows: (order_number, product_key, customer_key, order_date, sales_amount, quantity, price)."""
    full = [(o, p, c, d, d, d, s, q, pr) for o, p, c, d, s, q, pr in rows]
    return spark.createDataFrame(full, FACT_SALES)
