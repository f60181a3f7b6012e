"""Customer and product reports over dated sales.

Each report aggregates the fact by one surrogate key first (all unmatched lines collapse into the
NULL-key group during the map-side partial aggregation), then joins the dimension row of that key.
Grouping by key and then attaching attributes gives the same rows as grouping by the attributes,
because every attribute depends on the key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import completed_months, completed_years
from ..functions.numbers import round_ratio, truncated_div
from ..functions.text import concat_nullsafe
from ..operators.joins import lookup_join
from .analysis import MEAN_SCALE, dated, exact_mean, value_segment, with_ties


def age_group(age: Column) -> Column:
    """'Under 20', '20-29', '30-39', '40-49', else (NULL too) '50 and above'."""
    return (
        F.when(age < 20, "Under 20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .otherwise("50 and above")
    )


def product_segment(total: Column) -> Column:
    """'High-Performer' above 50000, 'Mid-Range' from 10000, else (NULL too) 'Low-Performer'."""
    return F.when(total > 50000, "High-Performer").when(total >= 10000, "Mid-Range").otherwise("Low-Performer")


def _per_order_average(total: Column, orders: Column) -> Column:
    return F.when(orders == 0, F.lit(0).cast("bigint")).otherwise(truncated_div(total, orders))


def _per_month_average(total: Column, lifespan: Column) -> Column:
    return F.when(lifespan == 0, total.cast("double")).otherwise(total.cast("double") / lifespan)


def grouped_with_distinct_counts(lines: DataFrame, key: str, measures: Sequence[Column], distinct: dict[str, str]) -> DataFrame:
    """Per ``key``: ``measures`` (sums, minima and maxima) and the number of different values of some columns,
    ``distinct`` from the count's name to the column.

    Each column is reduced to its own narrow (key, value) pairs. Several ``countDistinct`` in one aggregate would
    instead carry every line once per count, with room for all measures, and outgrow a task's memory. A hot
    key still spreads over its values.

    The pairs are dealt out before they are made distinct. Most occur once, so a task that first collected those of
    its own lines would save little and spill.
    """
    parts = lines
    for name, column in distinct.items():
        pairs = lines.where(F.col(column).isNotNull()).select(key, column).repartition(key, column).distinct()
        parts = parts.unionByName(pairs.select(key, F.lit(1).alias(name)), allowMissingColumns=True)
    return parts.groupBy(key).agg(*measures, *[F.count(name).alias(name) for name in distinct])


def report_customers(fact: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer with dated sales (plus one NULL-key row for unmatched lines): value,
    activity, age group, segment, recency and averages."""
    measures = [
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
    ]
    counts = {"total_orders": "order_number", "total_products": "product_key"}
    stats = grouped_with_distinct_counts(dated(fact), "customer_key", measures, counts)
    lookup = customers.select(
        F.col("customer_key").alias("__dim_customer_key"), "customer_number", "first_name", "last_name", "birthdate"
    )
    joined = lookup_join(stats, lookup, "customer_key", "__dim_customer_key")
    age = completed_years("birthdate", F.lit(as_of))
    lifespan = completed_months("first_order_date", "last_order_date")
    out = joined.select(
        "customer_key",
        "customer_number",
        concat_nullsafe(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        age.alias("age"),
        "last_order_date",
        completed_months("last_order_date", F.lit(as_of)).alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        lifespan.alias("lifespan"),
    )
    return out.select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        age_group(F.col("age")).alias("age_group"),
        value_segment(F.col("lifespan"), F.col("total_sales")).alias("customer_segment"),
        "last_order_date",
        "recency",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "lifespan",
        _per_order_average(F.col("total_sales"), F.col("total_orders")).alias("avg_order_value"),
        _per_month_average(F.col("total_sales"), F.col("lifespan")).alias("avg_monthly_spend"),
    )


def mean_unit_price(fact: DataFrame, key: str = "product_key") -> DataFrame:
    """Per ``key``, the exact mean over lines of sales_amount / quantity (lines with NULLs or zero
    quantity skipped) as its whole sum at 18 places and its line count.

    Lines are first summed per (key, quantity): the mean of the line ratios equals the sum over
    quantities of (sales of that quantity) / quantity, divided by the line count, so the division
    runs once per distinct quantity of a key instead of once per line.
    """
    valid = fact.where(
        F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") != 0)
    )
    by_quantity = valid.groupBy(key, "quantity").agg(
        F.sum("sales_amount").alias("__sales"), F.count(F.lit(1)).alias("__lines")
    )
    ratio = exact_mean(F.col("__sales"), F.col("quantity"))
    return by_quantity.groupBy(key).agg(
        F.sum((ratio * F.lit(10**MEAN_SCALE)).cast("decimal(38,0)")).alias("__ratio_units"),
        F.count(F.lit(1)).alias("__ratio_parts"),
        F.sum("__lines").alias("__ratio_lines"),
    )


def report_products(fact: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per product with dated sales (plus one NULL-key row for unmatched lines): revenue,
    reach, performance tier, recency and averages."""
    lines = dated(fact)
    measures = [
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.max("order_date").alias("last_sale_date"),
        F.min("order_date").alias("first_sale_date"),
    ]
    counts = {"total_orders": "order_number", "total_customers": "customer_key"}
    stats = grouped_with_distinct_counts(lines, "product_key", measures, counts)
    prices = mean_unit_price(lines).withColumnRenamed("product_key", "__price_key")
    with_prices = stats.join(prices, stats["product_key"].eqNullSafe(prices["__price_key"]), "left")
    lookup = products.select(
        F.col("product_key").alias("__dim_product_key"), "product_name", "category", "subcategory", "cost"
    )
    joined = lookup_join(with_prices, lookup, "product_key", "__dim_product_key")
    lifespan = completed_months("first_sale_date", "last_sale_date")
    avg_selling_price = round_ratio(
        with_ties(F.col("__ratio_units"), F.col("__ratio_parts")),
        F.col("__ratio_lines").cast("decimal(38,0)") * F.lit(10**MEAN_SCALE).cast("decimal(38,0)"),
        1,
    )
    out = joined.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "last_sale_date",
        completed_months("last_sale_date", F.lit(as_of)).alias("recency_in_months"),
        product_segment(F.col("total_sales")).alias("product_segment"),
        lifespan.alias("lifespan"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        avg_selling_price.alias("avg_selling_price"),
    )
    return out.select(
        *[c for c in out.columns],
        _per_order_average(F.col("total_sales"), F.col("total_orders")).alias("avg_order_revenue"),
        _per_month_average(F.col("total_sales"), F.col("lifespan")).alias("avg_monthly_revenue"),
    )


_MONTHS = "(12 * (year({b}) - year({a})) + month({b}) - month({a}) - CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)"
_YEARS = (
    "(year({b}) - year({a}) - CASE WHEN month({b}) < month({a}) OR (month({b}) = month({a}) AND day({b}) < day({a}))"
    " THEN 1 ELSE 0 END)"
)

# Reference SQL over the star schema; {as_of} stands for a date literal.
REPORT_CUSTOMERS_SQL = (
    """
WITH stats AS (
    SELECT f.customer_key, count(DISTINCT f.order_number) AS total_orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.product_key) AS total_products,
           max(f.order_date) AS last_order_date, min(f.order_date) AS first_order_date
    FROM fact_sales f WHERE f.order_date IS NOT NULL GROUP BY f.customer_key
), base AS (
    SELECT s.*, c.customer_number, concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
           CAST("""
    + _YEARS.format(a="c.birthdate", b="DATE '{as_of}'")
    + """ AS INTEGER) AS age,
           CAST("""
    + _MONTHS.format(a="s.first_order_date", b="s.last_order_date")
    + """ AS INTEGER) AS lifespan,
           CAST("""
    + _MONTHS.format(a="s.last_order_date", b="DATE '{as_of}'")
    + """ AS INTEGER) AS recency
    FROM stats s LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
)
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29' WHEN age BETWEEN 30 AND 39 THEN '30-39'
            WHEN age BETWEEN 40 AND 49 THEN '40-49' ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       last_order_date, recency, total_orders, total_sales, total_quantity, total_products, lifespan,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE trunc(total_sales / total_orders) END AS BIGINT) AS avg_order_value,
       CASE WHEN lifespan = 0 THEN CAST(total_sales AS DOUBLE) ELSE total_sales / lifespan END AS avg_monthly_spend
FROM base
"""
)

REPORT_PRODUCTS_SQL = (
    """
WITH dated AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL),
stats AS (
    SELECT product_key, count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           max(order_date) AS last_sale_date, min(order_date) AS first_sale_date
    FROM dated GROUP BY product_key
), by_quantity AS (
    SELECT product_key, quantity, CAST(sum(sales_amount) AS HUGEINT) AS qs, count(*) AS lines
    FROM dated WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL AND quantity != 0
    GROUP BY product_key, quantity
), prices AS (
    SELECT product_key,
           sum(sign(qs) * sign(quantity) * ((2 * abs(qs) * CAST(1000000000000000000 AS HUGEINT) + abs(quantity)) // (2 * abs(quantity))))
               AS units,
           count(*) AS parts, sum(lines) AS n
    FROM by_quantity GROUP BY product_key
), base AS (
    SELECT s.*, p.product_name, p.category, p.subcategory, p.cost, pr.units, pr.parts, pr.n,
           CAST("""
    + _MONTHS.format(a="s.first_sale_date", b="s.last_sale_date")
    + """ AS INTEGER) AS lifespan,
           CAST("""
    + _MONTHS.format(a="s.last_sale_date", b="DATE '{as_of}'")
    + """ AS INTEGER) AS recency_in_months
    FROM stats s
    LEFT JOIN prices pr ON pr.product_key IS NOT DISTINCT FROM s.product_key
    LEFT JOIN dim_products p ON p.product_key = s.product_key
)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date, recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END
           AS product_segment,
       lifespan, total_orders, total_sales, total_quantity, total_customers,
       CAST(CASE WHEN n > 0 THEN
            CAST(sign(units) * ((20 * (abs(CAST(units AS HUGEINT)) + parts) + n * CAST(1000000000000000000 AS HUGEINT))
                 // (2 * n * CAST(1000000000000000000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.1 END AS DECIMAL(38,1))
           AS avg_selling_price,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE trunc(total_sales / total_orders) END AS BIGINT) AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN CAST(total_sales AS DOUBLE) ELSE total_sales / lifespan END AS avg_monthly_revenue
FROM base
"""
)
