"""Products over time and together: margins at the cost of the day, what drives revenue, and products that share orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..operators.joins import lookup_join


def daily_unit_costs(days: DataFrame, versions: DataFrame) -> DataFrame:
    """``days`` (``product_number``, ``day`` and more) with ``unit_cost``, the cost of the product version in force.

    That is the version with the latest start on or before the day, of equal starts the one with the highest id; NULL
    if there is none. Versions and days of a product are put in one order and each day takes the last cost before it.
    A product has at most one row of each kind per calendar day, so no window grows with the number of sales.
    """
    started = versions.where("prd_start_dt IS NOT NULL").groupBy(F.col("prd_key").alias("product_number"), F.col("prd_start_dt").alias("day"))
    starts = started.agg(F.coalesce(F.max_by("prd_cost", F.coalesce("prd_id", F.lit(-1))), F.lit(0)).alias("__cost"))
    both = days.withColumn("__sold", F.lit(1)).unionByName(starts.withColumn("__sold", F.lit(0)), allowMissingColumns=True)
    so_far = W.partitionBy("product_number").orderBy("day", "__sold").rowsBetween(W.unboundedPreceding, W.currentRow)
    return both.withColumn("unit_cost", F.last("__cost", ignorenulls=True).over(so_far)).where("__sold = 1").drop("__sold", "__cost")


def product_margins(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales, costs and gross margin per product and order year, each line at the cost of its order date.

    Lines are first summed per product and day, which leaves at most a few thousand rows of a best seller, and only
    then meet the product versions. Lines without a quantity, an amount or a version count in ``total_sales`` alone.
    """
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.where("sls_order_dt IS NOT NULL").groupBy(F.col("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
        F.sum("sls_sales").alias("sales"),
        F.sum(F.when(complete, F.col("sls_sales"))).alias("costed"),
        F.sum(F.when(complete, F.col("sls_quantity"))).alias("units"),
    )
    known = F.col("unit_cost").isNotNull()
    years = daily_unit_costs(days, versions).groupBy("product_number", F.year("day").alias("order_year")).agg(
        F.sum("sales").alias("total_sales"),
        F.sum(F.when(known, F.col("costed"))).alias("costed_sales"),
        F.sum(F.when(known, F.col("units") * F.col("unit_cost"))).alias("total_cost"),
    )
    margin = F.col("costed_sales") - F.col("total_cost")
    rate = F.when(F.col("costed_sales") != 0, margin.cast("double") / F.col("costed_sales"))
    return years.withColumns({"gross_margin": margin, "margin_rate": rate})


def revenue_drivers(fact: DataFrame, products: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Each category's change in revenue from year to year, split by its causes.

    Products sold in one of the two years only count as new or dropped. For the others the change in units at the earlier
    revenue per unit is the volume effect, and what remains is due to prices. The four parts add up to the change. Sales
    without a product are one product without a category. The fact is summed per product and year before anything else; each
    sum then counts for its own year and as the earlier one of the next.
    """
    year = F.year("order_date")
    sums = fact.where(year.between(first_year, last_year)).groupBy("product_key", year.alias("year")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("sales"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    roles = sums.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn("order_year", F.col("year") + F.col("later"))
    of = lambda later, column: F.sum(F.when(F.col("later") == later, F.col(column)))
    pairs = roles.where(F.col("order_year").between(first_year + 1, last_year)).groupBy("product_key", "order_year").agg(
        of(0, "sales").alias("now"), of(1, "sales").alias("before"), of(0, "units").alias("units_now"), of(1, "units").alias("units_before"))
    both = F.col("now").isNotNull() & F.col("before").isNotNull()
    more_units = (F.col("units_now") - F.col("units_before")).cast("double")
    volume = F.when(F.col("units_before") == 0, 0.0).otherwise(more_units * F.col("before") / F.nullif("units_before", F.lit(0)))
    categories = products.select(F.col("product_key").alias("__product"), "category")
    parts = lookup_join(pairs, categories, "product_key", "__product").withColumn("volume", F.when(both, volume))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return parts.groupBy(F.col("order_year").cast("int").alias("order_year"), "category").agg(
        total(F.col("before")).alias("previous_sales"),
        total(F.col("now")).alias("total_sales"),
        total(F.when(F.col("before").isNull(), F.col("now"))).alias("new_products"),
        total(F.when(F.col("now").isNull(), -F.col("before"))).alias("dropped_products"),
        total(F.col("volume")).cast("double").alias("volume_effect"),
        total(F.col("now") - F.col("before") - F.col("volume")).cast("double").alias("price_effect"),
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the orders holding both, each, and the lift.

    The lift is the number of common orders over the number to expect if products were ordered independently. Pairs are
    formed inside orders only, and a product counts once per order however often it is named.
    """
    held = sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).dropna().distinct()
    other = held.select("order", F.col("product").alias("product_b"))
    pairs = held.withColumnRenamed("product", "product_a").join(other, "order").where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: orders.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    counted = together.join(of("a"), "product_a").join(of("b"), "product_b")
    total = sales.agg(F.count_distinct("sls_ord_num")).scalar()
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# Reference SQL over the sales extract.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details),
     alone AS (SELECT p, count(*) AS n FROM held GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM held) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.o = b.o AND a.p < b.p JOIN alone x ON x.p = a.p JOIN alone y ON y.p = b.p
GROUP BY a.p, b.p
"""
