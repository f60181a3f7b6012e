"""Rankings of products and customers.

Two families differ on purpose. The "matched" rankings keep only sales of a current product, so
orphan sales vanish. The others start from every fact row, so all unmatched sales compete as one
nameless group whose NULL total, when all its amounts are NULL, ranks above any number.

A top-n is ``orderBy(...).limit(n)``, which Spark plans as a per-partition top-n followed by one
small merge (TakeOrderedAndProject) instead of a full sort. Ranks with ties filter a ``rank``
window; Spark pushes that filter below the shuffle as a per-partition group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..operators.joins import lookup_join
from .explore import sales_by_customer_key, sales_by_product_key


def _product_totals(fact: DataFrame, products: DataFrame, matched_only: bool) -> DataFrame:
    """Revenue per product name, from a per-key pre-aggregate joined to the dimension."""
    if matched_only:
        fact = fact.where(F.col("sales_amount").isNotNull() & F.col("product_key").isNotNull())
    parts = sales_by_product_key(fact)
    names = products.select(F.col("product_key").alias("__dim_product_key"), "product_name")
    joined = lookup_join(parts, names, "product_key", "__dim_product_key")
    if matched_only:
        joined = joined.where(F.col("__dim_product_key").isNotNull())
    return joined.groupBy("product_name").agg(F.sum("__part").cast("bigint").alias("total_revenue"))


def top_products_matched(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n product names with the highest revenue among sales matching a current product."""
    totals = _product_totals(fact, products, matched_only=True)
    return totals.orderBy(F.col("total_revenue").desc(), F.col("product_name").asc_nulls_last()).limit(n)


def top_products_numbered(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """As top_products_matched, with positions 1..n (ties take consecutive positions)."""
    top = top_products_matched(fact, products, n)
    position = W.orderBy(F.col("total_revenue").desc(), F.col("product_name").asc_nulls_last())
    return top.withColumn("rank_products", F.row_number().over(position))


def bottom_products_matched(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n product names with the lowest revenue among matched sales; unsold products are absent."""
    totals = _product_totals(fact, products, matched_only=True)
    return totals.orderBy(F.col("total_revenue").asc(), F.col("product_name").asc_nulls_last()).limit(n)


def product_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name over all sales; unmatched sales form the NULL name."""
    return _product_totals(fact, products, matched_only=False)


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n highest-revenue names over all sales; a NULL total counts as the highest."""
    return product_revenue(fact, products).orderBy(
        F.col("total_revenue").desc_nulls_first(), F.col("product_name").asc_nulls_last()
    ).limit(n)


def top_products_with_ties(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Every name ranked n or better, equal totals sharing a rank (so there can be more than n rows)."""
    ranked = product_revenue(fact, products).withColumn(
        "rank_products", F.rank().over(W.orderBy(F.col("total_revenue").desc_nulls_first()))
    )
    return ranked.where(F.col("rank_products") <= n).orderBy("rank_products", F.col("product_name").asc_nulls_last())


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n lowest-revenue names over all sales; a NULL total counts as the highest and comes last."""
    return product_revenue(fact, products).orderBy(
        F.col("total_revenue").asc_nulls_last(), F.col("product_name").asc_nulls_last()
    ).limit(n)


def _customer_lookup(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("customer_key").alias("__dim_customer_key"), "first_name", "last_name")


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue; unmatched sales compete as one NULL-key group."""
    parts = lookup_join(sales_by_customer_key(fact), _customer_lookup(customers), "customer_key", "__dim_customer_key")
    return (
        parts.select("customer_key", "first_name", "last_name", F.col("__part").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("customer_key").asc_nulls_last())
        .limit(n)
    )


def least_active_customers(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The n customers with the fewest distinct orders among buyers; unmatched sales form one group."""
    orders = fact.groupBy("customer_key").agg(F.countDistinct("order_number").alias("total_orders"))
    parts = lookup_join(orders, _customer_lookup(customers), "customer_key", "__dim_customer_key")
    return (
        parts.select("customer_key", "first_name", "last_name", "total_orders")
        .orderBy(F.col("total_orders").asc(), F.col("customer_key").asc_nulls_last())
        .limit(n)
    )


def _top_products_by_period_country(
    fact: DataFrame, products: DataFrame, customers: DataFrame, period, period_name: str, n: int
) -> DataFrame:
    """Product names ranked n or better by revenue within each period and customer country.

    Lines get their customer's country first and are then summed per (period, country, product key), as
    sums per customer would be almost as many as the lines. Only the sums are joined to the products.
    Groups with a NULL total are left out; equal totals share a rank and the next rank skips.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    names = products.select(F.col("product_key").alias("__dim_product_key"), "product_name")
    countries = customers.select(F.col("customer_key").alias("__dim_customer_key"), "country")
    placed = lookup_join(dated, countries, "customer_key", "__dim_customer_key")
    parts = placed.groupBy(period.alias(period_name), "country", "product_key").agg(F.sum("sales_amount").alias("__part"))
    joined = lookup_join(parts, names, "product_key", "__dim_product_key")
    totals = (
        joined.groupBy(period_name, "country", "product_name")
        .agg(F.sum("__part").cast("bigint").alias("total_revenue"))
        .where(F.col("total_revenue").isNotNull())
    )
    by_group = W.partitionBy(period_name, "country").orderBy(F.col("total_revenue").desc())
    return totals.withColumn("rank_products", F.rank().over(by_group)).where(F.col("rank_products") <= n)


def top_products_by_year_country(fact: DataFrame, products: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """For each order year and customer country, the product names ranked n or better by revenue."""
    ranked = _top_products_by_period_country(fact, products, customers, F.year("order_date"), "order_year", n)
    return ranked.select(F.col("order_year").cast("int"), "country", "product_name", "total_revenue", "rank_products")


def top_products_by_month_country(fact: DataFrame, products: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """For each calendar month and customer country, the product names ranked n or better by revenue,
    to follow the best sellers over time at the dashboard's monthly grain."""
    month = F.trunc("order_date", "month")
    ranked = _top_products_by_period_country(fact, products, customers, month, "order_month", n)
    return ranked.select(F.col("order_month").cast("date"), "country", "product_name", "total_revenue", "rank_products")


# Reference SQL over the star schema.
_MATCHED_TOTALS = """
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
WHERE f.sales_amount IS NOT NULL
GROUP BY p.product_name
"""
_ALL_TOTALS = """
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.product_name
"""
TOP_PRODUCTS_MATCHED_SQL = f"SELECT * FROM ({_MATCHED_TOTALS}) t ORDER BY total_revenue DESC, product_name ASC NULLS LAST LIMIT 5"
TOP_PRODUCTS_NUMBERED_SQL = f"""
SELECT product_name, total_revenue,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, product_name ASC NULLS LAST) AS INTEGER) AS rank_products
FROM ({_MATCHED_TOTALS}) t
QUALIFY rank_products <= 5
"""
BOTTOM_PRODUCTS_MATCHED_SQL = f"SELECT * FROM ({_MATCHED_TOTALS}) t ORDER BY total_revenue ASC, product_name ASC NULLS LAST LIMIT 5"
TOP_PRODUCTS_SQL = f"SELECT * FROM ({_ALL_TOTALS}) t ORDER BY total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST LIMIT 5"
TOP_PRODUCTS_WITH_TIES_SQL = f"""
SELECT product_name, total_revenue,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS rank_products
FROM ({_ALL_TOTALS}) t
QUALIFY rank_products <= 5
"""
BOTTOM_PRODUCTS_SQL = f"SELECT * FROM ({_ALL_TOTALS}) t ORDER BY total_revenue ASC NULLS LAST, product_name ASC NULLS LAST LIMIT 5"
TOP_CUSTOMERS_SQL = """
SELECT f.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS FIRST, f.customer_key ASC NULLS LAST LIMIT 10
"""
LEAST_ACTIVE_CUSTOMERS_SQL = """
SELECT f.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_orders ASC, f.customer_key ASC NULLS LAST LIMIT 3
"""
TOP_PRODUCTS_BY_YEAR_COUNTRY_SQL = """
SELECT CAST(order_year AS INTEGER) AS order_year, country, product_name, total_revenue,
       CAST(rank() OVER (PARTITION BY order_year, country ORDER BY total_revenue DESC) AS INTEGER) AS rank_products
FROM (
    SELECT year(f.order_date) AS order_year, c.country, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM fact_sales f
    LEFT JOIN dim_products p ON p.product_key = f.product_key
    LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2, 3
) t
WHERE total_revenue IS NOT NULL
QUALIFY rank_products <= 5
"""
TOP_PRODUCTS_BY_MONTH_COUNTRY_SQL = """
SELECT order_month, country, product_name, total_revenue,
       CAST(rank() OVER (PARTITION BY order_month, country ORDER BY total_revenue DESC) AS INTEGER) AS rank_products
FROM (
    SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, c.country, p.product_name,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM fact_sales f
    LEFT JOIN dim_products p ON p.product_key = f.product_key
    LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2, 3
) t
WHERE total_revenue IS NOT NULL
QUALIFY rank_products <= 5
"""
