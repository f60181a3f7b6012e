"""Data-quality checks of the silver and gold layers. Each returns the offending rows (or, for the
domain listings, the values in use), so an empty violation result means the check passed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ERP_GENDER_CODES, decode_code, normalize_country, remove_char
from ..operators.joins import lookup_join
from ..operators.quality import repeated_keys, repeated_or_null_keys, untrimmed_rows, value_domain
from ..schemas import FACT_SALES, columns
from .silver import repaired_price, repaired_sales

# Earliest birthdate considered plausible.
OLDEST_PLAUSIBLE_BIRTHDATE = dt.date(1926, 1, 1)
# Plausible range of integer ship dates in the raw extract.
INT_DATE_MIN, INT_DATE_MAX = 19001231, 20501231
# So many keys at most are sent to every task (about 50 MB).
BROADCAST_KEYS = 1_000_000


def check_customer_id(customers: DataFrame) -> DataFrame:
    return repeated_or_null_keys(customers, "cst_id", "count")


def check_customer_spaces(customers: DataFrame) -> DataFrame:
    return untrimmed_rows(customers, ["cst_firstname"]).select("cst_id", "cst_firstname")


def domain_gender(customers: DataFrame) -> DataFrame:
    return value_domain(customers, "cst_gender")


def domain_marital_status(customers: DataFrame) -> DataFrame:
    return value_domain(customers, "cst_marital_status")


def check_product_id(products: DataFrame) -> DataFrame:
    return repeated_or_null_keys(products, "prd_id", "count")


def check_product_spaces(products: DataFrame) -> DataFrame:
    return untrimmed_rows(products, ["prd_nm"]).select("prd_id", "prd_nm")


def check_product_cost(products: DataFrame) -> DataFrame:
    return products.where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_cost")


def domain_product_line(products: DataFrame) -> DataFrame:
    return value_domain(products, "prd_line")


def check_validity_order(products: DataFrame) -> DataFrame:
    return products.where(F.col("prd_end_dt") < F.col("prd_start_dt"))


def check_int_dates(raw_sales: DataFrame, col: str = "sls_ship_dt") -> DataFrame:
    """Raw integer dates that are 0 or below, not eight characters, or outside the plausible range;
    0 is shown as NULL. NULL values are not listed."""
    v = F.col(col)
    bad = (v <= 0) | (F.length(v.cast("string")) != 8) | (v > INT_DATE_MAX) | (v < INT_DATE_MIN)
    return raw_sales.where(bad).select(F.nullif(v, F.lit(0)).alias(col))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    return sales.where((F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt")))


def check_sales_arithmetic(sales: DataFrame) -> DataFrame:
    """Distinct inconsistent amount, quantity and price combinations with the repair that would apply,
    sorted by the repaired values with NULLs last."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (
        (s != q * p) | s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
    )
    return (
        sales.where(bad)
        .select(
            s.alias("old_sales"),
            "sls_quantity",
            p.alias("old_price"),
            repaired_sales().alias("sls_sales"),
            repaired_price().alias("sls_price"),
        )
        .distinct()
        .orderBy(*[F.col(c).asc_nulls_last() for c in ("sls_sales", "sls_quantity", "sls_price")])
    )


def check_birthdate_range(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    d = F.col("bdate")
    return demographics.where((d < F.lit(OLDEST_PLAUSIBLE_BIRTHDATE)) | (d > F.lit(as_of))).select("bdate")


def preview_gender_mapping(demographics: DataFrame) -> DataFrame:
    return demographics.select("gen", decode_code("gen", ERP_GENDER_CODES).alias("gen_clean")).distinct()


def preview_location_keys(locations: DataFrame) -> DataFrame:
    return locations.select(remove_char("cid", "-").alias("cid"), "cntry")


def domain_country(locations: DataFrame) -> DataFrame:
    return locations.select(normalize_country("cntry").alias("cntry")).distinct().orderBy(F.col("cntry").asc_nulls_last())


def check_category_spaces(categories: DataFrame) -> DataFrame:
    return untrimmed_rows(categories, ["cat", "subcat", "maintenance"])


def domain_maintenance(categories: DataFrame) -> DataFrame:
    return value_domain(categories, "maintenance")


def check_customer_key(customers: DataFrame) -> DataFrame:
    return repeated_keys(customers, "customer_key", "duplicate_count")


def check_product_key(products: DataFrame) -> DataFrame:
    return repeated_keys(products, "product_key", "duplicate_count")


def check_dimension_natural_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Natural keys held by several dimension rows: these multiply fact rows on the join."""
    cust = repeated_keys(customers, "customer_id", "duplicate_count").select(
        F.lit("dim_customers").alias("dimension"), F.col("customer_id").cast("string").alias("natural_key"), "duplicate_count"
    )
    prod = repeated_keys(products, "product_number", "duplicate_count").select(
        F.lit("dim_products").alias("dimension"), F.col("product_number").alias("natural_key"), "duplicate_count"
    )
    return cust.unionByName(prod)


def _missing_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """The fact's keys that ``dimension`` lacks, as ``__missing_<key>``. They are found first, from the distinct keys
    alone: there are rarely any, and then the fact's lines need not be moved to be compared with them."""
    used = fact.where(F.col(key).isNotNull()).select(key).distinct()
    missing = used.join(dimension.select(key), key, "left_anti").withColumnRenamed(key, f"__missing_{key}").checkpoint()
    return F.broadcast(missing) if missing.count() <= BROADCAST_KEYS else missing


def check_orphan_facts(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose customer key or product key is NULL or missing from its dimension."""
    joined = fact
    for key, dimension in (("customer_key", customers), ("product_key", products)):
        joined = lookup_join(joined, _missing_keys(fact, dimension, key), key, f"__missing_{key}")
    orphan = [F.col(c).isNull() | F.col(f"__missing_{c}").isNotNull() for c in ("customer_key", "product_key")]
    return joined.where(orphan[0] | orphan[1]).select(*columns(FACT_SALES))


# Reference SQL over the silver and gold tables; {as_of} stands for a date literal.
CHECK_CUSTOMER_ID_SQL = "SELECT cst_id, count(*) AS count FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"
CHECK_CUSTOMER_SPACES_SQL = "SELECT cst_id, cst_firstname FROM silver_customers WHERE cst_firstname != trim(cst_firstname, ' ')"
DOMAIN_GENDER_SQL = "SELECT DISTINCT cst_gender FROM silver_customers"
DOMAIN_MARITAL_STATUS_SQL = "SELECT DISTINCT cst_marital_status FROM silver_customers"
CHECK_PRODUCT_ID_SQL = "SELECT prd_id, count(*) AS count FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"
CHECK_PRODUCT_SPACES_SQL = "SELECT prd_id, prd_nm FROM silver_products WHERE prd_nm != trim(prd_nm, ' ')"
CHECK_PRODUCT_COST_SQL = "SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL"
DOMAIN_PRODUCT_LINE_SQL = "SELECT DISTINCT prd_line FROM silver_products"
CHECK_INT_DATES_SQL = """
SELECT nullif(sls_ship_dt, 0) AS sls_ship_dt FROM crm_sales_details
WHERE sls_ship_dt <= 0 OR length(CAST(sls_ship_dt AS VARCHAR)) != 8 OR sls_ship_dt > 20501231 OR sls_ship_dt < 19001231
"""
CHECK_BIRTHDATE_RANGE_SQL = "SELECT bdate FROM silver_demographics WHERE bdate < DATE '1926-01-01' OR bdate > DATE '{as_of}'"
PREVIEW_GENDER_MAPPING_SQL = """
SELECT DISTINCT gen, CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                          WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'unknown' END AS gen_clean
FROM silver_demographics
"""
PREVIEW_LOCATION_KEYS_SQL = "SELECT replace(cid, '-', '') AS cid, cntry FROM silver_locations"
DOMAIN_COUNTRY_SQL = """
SELECT DISTINCT CASE WHEN trim(cntry, ' ') = 'DE' THEN 'Germany' WHEN starts_with(trim(cntry, ' '), 'US') THEN 'United States'
                     WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'unknown' ELSE trim(cntry, ' ') END AS cntry
FROM silver_locations ORDER BY 1
"""
DOMAIN_MAINTENANCE_SQL = "SELECT DISTINCT maintenance FROM silver_categories"
CHECK_CUSTOMER_KEY_SQL = "SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key HAVING count(*) > 1"
CHECK_PRODUCT_KEY_SQL = "SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY product_key HAVING count(*) > 1"
CHECK_DIMENSION_NATURAL_KEYS_SQL = """
SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS duplicate_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_number, count(*) FROM dim_products GROUP BY product_number HAVING count(*) > 1
"""
CHECK_ORPHAN_FACTS_SQL = """
SELECT f.* FROM fact_sales f
WHERE f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers)
   OR f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_products)
"""
