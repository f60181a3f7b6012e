"""Sales followed from the extract to the fact, to account for every difference in lines and revenue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import int_to_date
from ..operators.joins import lookup_join
from ..operators.quality import repeated_keys


def reconcile_sales(raw: DataFrame, sales: DataFrame, fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and revenue per order year in the raw extract, the cleaned table and the fact.

    ``multiplied_lines`` counts cleaned lines whose product number or customer id several dimension rows hold, which
    puts them into the fact more than once. Every table is summed per year by itself, so a difference between the sums is
    one between the tables. Lines without an order date form a year of their own.
    """
    repeated = lambda dim, key, name: repeated_keys(dim.where(F.col(key).isNotNull()), key, name).withColumnRenamed(key, f"__{key}")
    traced = lookup_join(sales, repeated(products, "product_number", "__as_product"), "sls_prd_key", "__product_number")
    traced = lookup_join(traced, repeated(customers, "customer_id", "__as_customer"), "sls_cust_id", "__customer_id")
    year = lambda date: F.year(date).alias("order_year")
    parts = [
        raw.groupBy(year(int_to_date("sls_order_dt"))).agg(F.sum("sls_sales").alias("raw_sales")),
        traced.groupBy(year("sls_order_dt")).agg(
            F.count(F.lit(1)).alias("source_lines"), F.sum("sls_sales").alias("silver_sales"),
            F.count_if(F.col("__as_product").isNotNull() | F.col("__as_customer").isNotNull()).alias("multiplied_lines"),
        ),
        fact.groupBy(year("order_date")).agg(F.count(F.lit(1)).alias("fact_lines"), F.sum("sales_amount").alias("fact_sales")),
    ]
    years = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("order_year")
    counted = {"source_lines", "fact_lines", "multiplied_lines"}
    columns = ["source_lines", "fact_lines", "raw_sales", "silver_sales", "fact_sales", "multiplied_lines"]
    return years.agg(*[(F.coalesce(F.sum(c), F.lit(0)) if c in counted else F.sum(c)).alias(c) for c in columns])
