"""Datasets behind the sales dashboard: four KPI cards, the yearly trend, the category breakdown
and the best sellers, all over one slice of the fact chosen by order dates and customer countries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FACT_SALES, columns
from .analysis import approx_distinct
from .explore import revenue_by_category
from .ranking import top_products


def slice_sales(
    fact: DataFrame,
    customers: DataFrame,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Fact rows ordered within [date_from, date_to] (both included) whose customer's country is in
    ``countries``; each filter applies only when given.

    Date bounds reach the Parquet scan as pushed filters; when the stored fact carries its
    ``order_year`` partition column, the year bounds prune whole partitions too. The country filter is
    a semi join against the matching customer keys, broadcast only when their count is proven small.
    """
    rows = fact
    if date_from is not None:
        rows = rows.where(F.col("order_date") >= F.lit(date_from))
        if "order_year" in fact.columns:
            rows = rows.where(F.col("order_year") >= F.lit(date_from.year))
    if date_to is not None:
        rows = rows.where(F.col("order_date") <= F.lit(date_to))
        if "order_year" in fact.columns:
            rows = rows.where(F.col("order_year") <= F.lit(date_to.year))
    if countries is not None:
        keys = customers.where(F.col("country").isin(list(countries))).select(
            F.col("customer_key").alias("__slice_key")
        )
        rows = rows.join(keys, F.col("customer_key") == F.col("__slice_key"), "left_semi")
    return rows.select(*columns(FACT_SALES))


def dashboard_kpis(sliced: DataFrame) -> DataFrame:
    """Total sales, distinct customers, distinct orders and total quantity of a slice."""
    return sliced.agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.countDistinct("customer_key").alias("total_customers"),
        F.countDistinct("order_number").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def approx_dashboard_kpis(fact: DataFrame, lg_k: int = 16) -> DataFrame:
    """The KPI cards with sketch-based distinct counts of customers and orders (see
    ``approx_distinct``): sums stay exact, and no shuffle carries the distinct values themselves."""
    return fact.agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        approx_distinct("customer_key", lg_k).cast("bigint").alias("total_customers"),
        approx_distinct("order_number", lg_k).cast("bigint").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def dashboard_sales_by_year(sliced: DataFrame) -> DataFrame:
    """Yearly sales of a slice; undated rows form a NULL year. The years add up to the sales card."""
    return (
        sliced.groupBy(F.year("order_date").cast("int").alias("order_year"))
        .agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))
        .orderBy(F.col("order_year").asc_nulls_last())
    )


def dashboard_sales_by_category(sliced: DataFrame, products: DataFrame) -> DataFrame:
    return revenue_by_category(sliced, products)


def dashboard_top_products(sliced: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    return top_products(sliced, products, n)


def slice_sql(date_from: dt.date | None, date_to: dt.date | None, countries: Sequence[str] | None) -> str:
    """Reference SQL of a slice over the star schema."""
    conds = ["TRUE"]
    if date_from is not None:
        conds.append(f"f.order_date >= DATE '{date_from.isoformat()}'")
    if date_to is not None:
        conds.append(f"f.order_date <= DATE '{date_to.isoformat()}'")
    if countries is not None:
        names = ", ".join("'" + c.replace("'", "''") + "'" for c in countries) or "NULL"
        conds.append(f"f.customer_key IN (SELECT customer_key FROM dim_customers WHERE country IN ({names}))")
    return "SELECT f.* FROM fact_sales f WHERE " + " AND ".join(conds)


DASHBOARD_KPIS_SQL = """
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers,
       count(DISTINCT order_number) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sliced
"""
DASHBOARD_SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM sliced GROUP BY 1 ORDER BY 1 NULLS LAST
"""
DASHBOARD_SALES_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM sliced f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.category ORDER BY total_revenue DESC NULLS FIRST
"""
DASHBOARD_TOP_PRODUCTS_SQL = """
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM sliced f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.product_name ORDER BY total_revenue DESC NULLS FIRST, p.product_name ASC NULLS LAST LIMIT 10
"""


def with_slice_sql(query: str, date_from: dt.date | None, date_to: dt.date | None, countries: Sequence[str] | None) -> str:
    """``query`` over the slice, named ``sliced``; run it through the star-schema prefix."""
    return f"WITH sliced AS ({slice_sql(date_from, date_to, countries)})\n{query.strip()}"
