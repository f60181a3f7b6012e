"""Exploration: dimension profiles, headline measures and magnitude breakdowns.

Breakdowns over the fact aggregate it by surrogate key first and only then join the dimension, so
the join sees one row per key instead of one per sales line, and all unmatched lines (the NULL key)
collapse into one partial result per partition before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import completed_years
from ..functions.numbers import mean_rounded
from ..operators.joins import lookup_join


def _sum_bigint(col: str) -> Column:
    return F.sum(F.col(col)).cast("bigint")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type name and number of NULLs, from one scan."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    entries = ", ".join(
        f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', n{i}" for i, f in enumerate(fields)
    )
    return counts.select(
        F.expr(f"stack({len(fields)}, {entries}) AS (column_name, ordinal_position, data_type, null_count)")
    ).select(
        "column_name",
        F.col("ordinal_position").cast("int"),
        "data_type",
        F.col("null_count").cast("bigint"),
    )


def profile_values(df: DataFrame) -> DataFrame:
    """One row that tells whether a copy of ``df`` is complete: its rows, NULLs, empty strings and characters."""
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    total = lambda names, count: sum((count(F.col(c)) for c in names), F.lit(0)).cast("bigint")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        total(df.columns, lambda c: F.count_if(c.isNull())).alias("null_count"),
        total(texts, lambda c: F.count_if(c == "")).alias("empty_count"),
        total(texts, lambda c: F.coalesce(F.sum(F.length(c)), F.lit(0))).alias("text_length"),
    )


def distinct_countries(customers: DataFrame) -> DataFrame:
    """The country domain of the customer dimension, NULL included."""
    return customers.select("country").distinct()


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct category, subcategory and product name triples, sorted with NULLs last."""
    return (
        products.select("category", "subcategory", "product_name")
        .distinct()
        .orderBy(*[F.col(c).asc_nulls_last() for c in ("category", "subcategory", "product_name")])
    )


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order dates and the completed years between them."""
    bounds = fact.agg(F.max("order_date").alias("last_order_date"), F.min("order_date").alias("first_order_date"))
    return bounds.select(
        "last_order_date", "first_order_date", completed_years("first_order_date", "last_order_date").alias("range_years")
    )


def customer_age_range(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Oldest and youngest birthdates and the completed years they give on ``as_of``."""
    bounds = customers.agg(F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate"))
    today = F.lit(as_of)
    return bounds.select(
        "oldest_birthdate",
        completed_years("oldest_birthdate", today).alias("oldest_customer_age_years"),
        "youngest_birthdate",
        completed_years("youngest_birthdate", today).alias("youngest_customer_age_years"),
    )


def total_sales(fact: DataFrame) -> DataFrame:
    return fact.agg(_sum_bigint("sales_amount").alias("total_sales"))


def total_items(fact: DataFrame) -> DataFrame:
    return fact.agg(_sum_bigint("quantity").alias("total_items"))


def avg_price(fact: DataFrame) -> DataFrame:
    """Unweighted mean line price, rounded once to two places."""
    return fact.agg(mean_rounded(F.sum("price"), F.count("price"), 2).alias("avg_price"))


def total_orders(fact: DataFrame) -> DataFrame:
    return fact.agg(F.countDistinct("order_number").alias("total_orders"))


def total_products(products: DataFrame) -> DataFrame:
    return products.agg(F.count(F.lit(1)).alias("total_products"))


def total_customers(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count(F.lit(1)).alias("total_customers"))


def ordering_customers(fact: DataFrame) -> DataFrame:
    return fact.agg(F.countDistinct("customer_key").alias("total_customers_with_order"))


# Labels of the headline measures, in report order.
KPI_LABELS = (
    "Total Sales",
    "Total Quantity",
    "Average Price",
    "Total Nr. Orders",
    "Total Nr. Products",
    "Total Customers",
    "Total Customers with order",
)


def kpi_snapshot(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The seven headline measures as labelled decimal rows, in report order. Each table is read once and its totals are
    unpivoted together."""
    money = "decimal(38,2)"
    fact_measures = fact.agg(
        F.sum("sales_amount").cast(money).alias("m0"),
        F.sum("quantity").cast(money).alias("m1"),
        mean_rounded(F.sum("price"), F.count("price"), 2).cast(money).alias("m2"),
        F.countDistinct("order_number").cast(money).alias("m3"),
        F.countDistinct("customer_key").cast(money).alias("m6"),
    )
    product_count = products.agg(F.count(F.lit(1)).cast(money).alias("m4"))
    customer_count = customers.agg(F.count(F.lit(1)).cast(money).alias("m5"))


    def rows(df: DataFrame, *positions: int) -> DataFrame:
        entries = ", ".join(f"{i}, '{KPI_LABELS[i]}', m{i}" for i in positions)
        return df.select(F.expr(f"stack({len(positions)}, {entries}) AS (position, measure_name, measure_value)"))

    labelled = rows(fact_measures, 0, 1, 2, 3, 6).unionByName(rows(product_count, 4)).unionByName(rows(customer_count, 5))
    return labelled.orderBy("position").drop("position")


def breakdown(df: DataFrame, by: str, measure: Column, name: str) -> DataFrame:
    """Group by ``by`` (NULL is a group) and sort by the measure, largest first with NULL first."""
    return df.groupBy(by).agg(measure.alias(name)).orderBy(F.col(name).desc_nulls_first())


def customers_by_country(customers: DataFrame) -> DataFrame:
    return breakdown(customers, "country", F.count(F.lit(1)), "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return breakdown(customers, "gender", F.count(F.lit(1)), "total_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    return breakdown(products, "category", F.count(F.lit(1)), "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Mean cost per category, rounded once to two places; defaulted zero costs count."""
    return breakdown(products, "category", mean_rounded(F.sum("cost"), F.count("cost"), 2), "avg_cost")


def sales_by_product_key(fact: DataFrame, measure: str = "sales_amount") -> DataFrame:
    """Fact summed per product key: the pre-aggregate every product breakdown joins from."""
    return fact.groupBy("product_key").agg(F.sum(measure).cast("bigint").alias("__part"))


def sales_by_customer_key(fact: DataFrame, measure: str = "sales_amount") -> DataFrame:
    """Fact summed per customer key: the pre-aggregate every customer breakdown joins from."""
    return fact.groupBy("customer_key").agg(F.sum(measure).cast("bigint").alias("__part"))


def _with_dimension(parts: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    lookup = dim.select(F.col(key).alias(f"__dim_{key}"), *attrs)
    return lookup_join(parts, lookup, key, f"__dim_{key}")


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category over all sales; unmatched sales form the NULL category."""
    parts = _with_dimension(sales_by_product_key(fact), products, "product_key", ["category"])
    return breakdown(parts, "category", F.sum("__part").cast("bigint"), "total_revenue")


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer natural id and name; unmatched sales form one all-NULL group."""
    parts = _with_dimension(
        sales_by_customer_key(fact), customers, "customer_key", ["customer_id", "first_name", "last_name"]
    )
    return (
        parts.groupBy("customer_id", "first_name", "last_name")
        .agg(F.sum("__part").cast("bigint").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first())
    )


def quantity_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Units per customer country; unmatched sales and customers without a location form NULL."""
    parts = _with_dimension(sales_by_customer_key(fact, "quantity"), customers, "customer_key", ["country"])
    return breakdown(parts, "country", F.sum("__part").cast("bigint"), "distribution_per_country")


# Reference SQL over the star schema; {as_of} is a date literal.
DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers"

PRODUCT_HIERARCHY_SQL = """
SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST
"""

ORDER_DATE_RANGE_SQL = """
SELECT max(order_date) AS last_order_date, min(order_date) AS first_order_date,
       CAST(date_part('year', max(order_date)) - date_part('year', min(order_date))
            - CASE WHEN date_part('month', max(order_date)) < date_part('month', min(order_date))
                     OR (date_part('month', max(order_date)) = date_part('month', min(order_date))
                         AND date_part('day', max(order_date)) < date_part('day', min(order_date)))
                   THEN 1 ELSE 0 END AS INTEGER) AS range_years
FROM fact_sales
"""

CUSTOMER_AGE_RANGE_SQL = """
SELECT oldest_birthdate,
       CAST(year(DATE '{as_of}') - year(oldest_birthdate)
            - CASE WHEN month(DATE '{as_of}') < month(oldest_birthdate)
                     OR (month(DATE '{as_of}') = month(oldest_birthdate) AND day(DATE '{as_of}') < day(oldest_birthdate))
                   THEN 1 ELSE 0 END AS INTEGER) AS oldest_customer_age_years,
       youngest_birthdate,
       CAST(year(DATE '{as_of}') - year(youngest_birthdate)
            - CASE WHEN month(DATE '{as_of}') < month(youngest_birthdate)
                     OR (month(DATE '{as_of}') = month(youngest_birthdate) AND day(DATE '{as_of}') < day(youngest_birthdate))
                   THEN 1 ELSE 0 END AS INTEGER) AS youngest_customer_age_years
FROM (SELECT min(birthdate) AS oldest_birthdate, max(birthdate) AS youngest_birthdate FROM dim_customers) b
"""

TOTAL_SALES_SQL = "SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales"
TOTAL_ITEMS_SQL = "SELECT CAST(sum(quantity) AS BIGINT) AS total_items FROM fact_sales"

# Exact rounding of sum/count half away from zero to two places, as whole-number arithmetic.
_ROUNDED_MEAN = (
    "CAST(sign(sum({c})) * ((200 * abs(CAST(sum({c}) AS HUGEINT)) + count({c})) // (2 * count({c})))"
    " AS DECIMAL(38,0)) * 0.01"
)
AVG_PRICE_SQL = (
    "SELECT CAST(CASE WHEN count(price) > 0 THEN " + _ROUNDED_MEAN.format(c="price") + " END AS DECIMAL(38,2))"
    " AS avg_price FROM fact_sales"
)
TOTAL_ORDERS_SQL = "SELECT count(DISTINCT order_number) AS total_orders FROM fact_sales"
TOTAL_PRODUCTS_SQL = "SELECT count(*) AS total_products FROM dim_products"
TOTAL_CUSTOMERS_SQL = "SELECT count(*) AS total_customers FROM dim_customers"
ORDERING_CUSTOMERS_SQL = "SELECT count(DISTINCT customer_key) AS total_customers_with_order FROM fact_sales"

KPI_SNAPSHOT_SQL = (
    "SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS measure_value FROM fact_sales\n"
    "UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS DECIMAL(38,2)) FROM fact_sales\n"
    "UNION ALL SELECT 'Average Price', CAST(CASE WHEN count(price) > 0 THEN "
    + _ROUNDED_MEAN.format(c="price")
    + " END AS DECIMAL(38,2)) FROM fact_sales\n"
    "UNION ALL SELECT 'Total Nr. Orders', CAST(count(DISTINCT order_number) AS DECIMAL(38,2)) FROM fact_sales\n"
    "UNION ALL SELECT 'Total Nr. Products', CAST(count(*) AS DECIMAL(38,2)) FROM dim_products\n"
    "UNION ALL SELECT 'Total Customers', CAST(count(*) AS DECIMAL(38,2)) FROM dim_customers\n"
    "UNION ALL SELECT 'Total Customers with order', CAST(count(DISTINCT customer_key) AS DECIMAL(38,2)) FROM fact_sales"
)

CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY country ORDER BY total_customers DESC
"""
CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender ORDER BY total_customers DESC
"""
PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, count(*) AS total_products FROM dim_products GROUP BY category ORDER BY total_products DESC
"""
AVG_COST_BY_CATEGORY_SQL = (
    "SELECT category, CAST(" + _ROUNDED_MEAN.format(c="cost") + " AS DECIMAL(38,2)) AS avg_cost\n"
    "FROM dim_products GROUP BY category ORDER BY avg_cost DESC NULLS FIRST"
)
REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.category ORDER BY total_revenue DESC NULLS FIRST
"""
REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.customer_id, c.first_name, c.last_name ORDER BY total_revenue DESC NULLS FIRST
"""
QUANTITY_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS distribution_per_country
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.country ORDER BY distribution_per_country DESC NULLS FIRST
"""
PROFILE_COLUMNS_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS ordinal_position, data_type, CAST(null_count AS BIGINT) AS null_count
FROM (
    SELECT 'customer_key' AS column_name, 1 AS ordinal_position, 'bigint' AS data_type, count(*) - count(customer_key) AS null_count FROM dim_customers
    UNION ALL SELECT 'customer_id', 2, 'bigint', count(*) - count(customer_id) FROM dim_customers
    UNION ALL SELECT 'customer_number', 3, 'string', count(*) - count(customer_number) FROM dim_customers
    UNION ALL SELECT 'first_name', 4, 'string', count(*) - count(first_name) FROM dim_customers
    UNION ALL SELECT 'last_name', 5, 'string', count(*) - count(last_name) FROM dim_customers
    UNION ALL SELECT 'country', 6, 'string', count(*) - count(country) FROM dim_customers
    UNION ALL SELECT 'marital_status', 7, 'string', count(*) - count(marital_status) FROM dim_customers
    UNION ALL SELECT 'gender', 8, 'string', count(*) - count(gender) FROM dim_customers
    UNION ALL SELECT 'birthdate', 9, 'date', count(*) - count(birthdate) FROM dim_customers
    UNION ALL SELECT 'create_date', 10, 'date', count(*) - count(create_date) FROM dim_customers
) profile
"""
