"""Trends, comparisons and segmentation over the sales fact.

Windows here only ever run over aggregated rows (one per month, per category or per product and
year), never over sales lines, so even the unpartitioned running totals handle a bounded row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..functions.dates import completed_months
from ..functions.numbers import percent_text, round_ratio
from ..operators.joins import lookup_join

# Scale of the exact decimal used for a mean that is itself averaged again.
MEAN_SCALE = 18


def dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and units per calendar month over dated sales."""
    return (
        dated(fact)
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.countDistinct("customer_key").alias("total_customers"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
        .select(F.col("order_year").cast("int"), F.col("order_month").cast("int"), "total_sales", "total_customers", "total_quantity")
        .orderBy("order_year", "order_month")
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months, and for how much.

    Lines are summed per customer and month first, so the window that finds a customer's first month sees one row per
    month. Months in which nobody of a cohort orders have no row.
    """
    month = F.trunc("order_date", "month")
    active = dated(fact).where("customer_key IS NOT NULL").groupBy("customer_key", month.alias("month")).agg(F.sum("sales_amount").alias("sales"))
    joined = active.withColumn("cohort_month", F.min("month").over(W.partitionBy("customer_key")))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = joined.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("total_sales"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(W.partitionBy("cohort_month"))
    rate = F.col("active_customers").cast("double") / F.col("cohort_customers")
    return cohorts.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", rate.alias("retention_rate"), "total_sales")


def approx_distinct(col: str, lg_k: int = 16) -> Column:
    """Approximate count of distinct non-NULL values from a HyperLogLog sketch with 2^lg_k buckets
    (relative standard error about 1.04 / 2^(lg_k/2): 0.41 % at 16). Each task keeps one compact,
    mergeable sketch per group, so memory and shuffle volume do not grow with the distinct count."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_monthly_active_customers(fact: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct buying customers per calendar month; a month whose lines all lack a
    customer key shows 0."""
    return (
        dated(fact)
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(approx_distinct("customer_key", lg_k).alias("active_customers"))
        .select(F.col("order_year").cast("int"), F.col("order_month").cast("int"), F.col("active_customers").cast("bigint"))
        .orderBy("order_year", "order_month")
    )


def exact_mean(total: Column, count: Column, scale: int = MEAN_SCALE) -> Column:
    """``total / count`` as decimal(38, scale), rounded half away from zero at ``scale`` places."""
    return F.when(count != 0, total.cast("decimal(20,0)") / count.cast("decimal(20,0)")).cast(f"decimal(38,{scale})")


def _scaled_whole(value: Column, scale: int = MEAN_SCALE) -> Column:
    """A decimal with ``scale`` places as the whole number of its smallest units."""
    return (value * F.lit(10**scale)).cast("decimal(38,0)")


def with_ties(units: Column, parts: Column) -> Column:
    """A sum of ``parts`` rounded means, moved away from zero by one of its smallest units per part.

    Means such as 1/3 are cut at the last place, so a sum that is a tie (0.125) can come out just below
    it; moved, it rounds as the exact sum does."""
    parts = parts.cast("decimal(38,0)")
    return units + F.when(units < 0, -parts).otherwise(parts)


def cumulative_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total and a running mean of the monthly mean prices.

    Each month weighs one in the running mean (January 10, 10, 10 and February 40 give 25.00), and
    months without prices are skipped. The running mean is rounded once to two places.
    """
    months = dated(fact).groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        exact_mean(F.sum("price"), F.count("price")).alias("__mean_price"),
    )
    so_far = W.orderBy("order_month").rowsBetween(W.unboundedPreceding, W.currentRow)
    priced_months = F.count("__mean_price").over(so_far)
    running_sum = with_ties(F.sum(_scaled_whole(F.col("__mean_price"))).over(so_far), priced_months)
    running_count = priced_months.cast("decimal(38,0)") * F.lit(10**MEAN_SCALE).cast("decimal(38,0)")
    return months.select(
        F.col("order_month").cast("date"),
        "total_sales",
        F.sum("total_sales").over(so_far).cast("bigint").alias("running_total_sales"),
        round_ratio(running_sum, running_count, 2).alias("running_avg_price"),
    ).orderBy("order_month")


def _with_product_attr(parts: DataFrame, products: DataFrame, attr: str) -> DataFrame:
    lookup = products.select(F.col("product_key").alias("__dim_product_key"), attr)
    return lookup_join(parts, lookup, "product_key", "__dim_product_key")


def product_yearly_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each product name's yearly sales against its own mean year and its previous year with sales."""
    parts = dated(fact).groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        F.sum("sales_amount").alias("__part")
    )
    yearly = (
        _with_product_attr(parts, products, "product_name")
        .groupBy("order_year", "product_name")
        .agg(F.sum("__part").cast("bigint").alias("current_sales"))
    )
    per_name = W.partitionBy("product_name")
    by_year = per_name.orderBy("order_year")
    n = F.count("current_sales").over(per_name)
    s = F.sum("current_sales").over(per_name)
    # current - mean, scaled by n to stay whole: n * current - sum
    scaled_diff = F.col("current_sales").cast("decimal(38,0)") * n - s
    previous = F.lag("current_sales").over(by_year)
    out = yearly.select(
        F.col("order_year").cast("int"),
        "product_name",
        "current_sales",
        round_ratio(s, n, 2).alias("avg_sales"),
        round_ratio(scaled_diff, n, 2).alias("diff_avg"),
        F.when(scaled_diff > 0, "Above Avg").when(scaled_diff < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        previous.alias("previous_sales"),
    )
    diff_previous = F.col("current_sales") - F.col("previous_sales")
    return out.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        "diff_avg",
        "avg_change",
        "previous_sales",
        diff_previous.alias("diff_previous"),
        F.when(F.col("previous_sales").isNull(), "No Prior Year")
        .when(diff_previous > 0, "Increase")
        .when(diff_previous < 0, "Decrease")
        .otherwise("No Change")
        .alias("yoy_change"),
    ).orderBy(F.col("product_name").asc_nulls_last(), "order_year")


def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of all revenue (undated sales count) as text such as '12.50%'."""
    parts = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("__part"))
    totals = (
        _with_product_attr(parts, products, "category")
        .groupBy("category")
        .agg(F.sum("__part").cast("bigint").alias("total_sales"))
    )
    overall = F.sum("total_sales").over(W.partitionBy()).cast("bigint")
    return (
        totals.withColumn("overall_sales", overall)
        .withColumn("percentage_of_total", percent_text(F.col("total_sales"), F.col("overall_sales")))
        .orderBy(F.col("total_sales").desc_nulls_first())
    )


def category_share_by_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of its order year's revenue, over dated sales."""
    parts = dated(fact).groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        F.sum("sales_amount").alias("__part")
    )
    totals = (
        _with_product_attr(parts, products, "category")
        .groupBy("order_year", "category")
        .agg(F.sum("__part").cast("bigint").alias("total_sales"))
    )
    overall = F.sum("total_sales").over(W.partitionBy("order_year")).cast("bigint")
    return (
        totals.withColumn("overall_sales", overall)
        .select(
            F.col("order_year").cast("int"),
            "category",
            "total_sales",
            "overall_sales",
            percent_text(F.col("total_sales"), F.col("overall_sales")).alias("percentage_of_total"),
        )
        .orderBy("order_year", F.col("total_sales").desc_nulls_first())
    )


def category_share_by_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of its calendar month's revenue over dated sales, for monitoring how
    concentrated revenue is from month to month."""
    parts = dated(fact).groupBy(F.trunc("order_date", "month").alias("order_month"), "product_key").agg(
        F.sum("sales_amount").alias("__part")
    )
    totals = (
        _with_product_attr(parts, products, "category")
        .groupBy("order_month", "category")
        .agg(F.sum("__part").cast("bigint").alias("total_sales"))
    )
    overall = F.sum("total_sales").over(W.partitionBy("order_month")).cast("bigint")
    return (
        totals.withColumn("overall_sales", overall)
        .select(
            F.col("order_month").cast("date"),
            "category",
            "total_sales",
            "overall_sales",
            percent_text(F.col("total_sales"), F.col("overall_sales")).alias("percentage_of_total"),
        )
        .orderBy("order_month", F.col("total_sales").desc_nulls_first())
    )


def yearly_sales_coverage(fact: DataFrame) -> DataFrame:
    """Sales per order year with how much of the year the data covers.

    The data covers the days between its first and last order date. A year is full when that window
    holds the whole calendar year; the first and last years are usually partial, so their totals are
    not comparable with full years. ``sales_per_covered_day`` normalises a year's sales by its covered
    days (two places), and ``yoy_change_pct`` compares a full year only with the previous full year.
    """
    yearly = dated(fact).groupBy(F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.min("order_date").alias("__year_first"),
        F.max("order_date").alias("__year_last"),
    )
    # the data's first and last order dates, as windows over the per-year rows (a few rows)
    all_years = W.partitionBy()
    year_start = F.make_date(F.col("order_year"), F.lit(1), F.lit(1))
    year_end = F.make_date(F.col("order_year"), F.lit(12), F.lit(31))
    covered = yearly.select(
        F.col("order_year").cast("int").alias("order_year"),
        "total_sales",
        F.greatest(F.min("__year_first").over(all_years), year_start).alias("coverage_start"),
        F.least(F.max("__year_last").over(all_years), year_end).alias("coverage_end"),
        (F.datediff(year_end, year_start) + 1).alias("__days_in_year"),
    ).withColumn("covered_days", (F.datediff("coverage_end", "coverage_start") + 1).cast("int"))
    full = covered.withColumn("is_full_year", F.col("covered_days") == F.col("__days_in_year"))
    previous_full = F.lag(F.when(F.col("is_full_year"), F.col("total_sales"))).over(
        W.partitionBy("is_full_year").orderBy("order_year")
    )
    return full.select(
        "order_year",
        "total_sales",
        "coverage_start",
        "coverage_end",
        "covered_days",
        "is_full_year",
        round_ratio(F.col("total_sales"), F.col("covered_days"), 2).alias("sales_per_covered_day"),
        F.when(
            F.col("is_full_year"),
            round_ratio((F.col("total_sales") - previous_full).cast("decimal(38,0)") * F.lit(100), previous_full, 2),
        ).alias("yoy_change_pct"),
    ).orderBy("order_year")


def sales_by_country_year(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, distinct orders, distinct customers and units per order year and customer country,
    over dated sales; unmatched lines and customers without a location form the NULL country."""
    countries = customers.select(F.col("customer_key").alias("__dim_customer_key"), "country")
    # one row per order meets the customers, not one per line
    orders = dated(fact).groupBy(F.year("order_date").cast("int").alias("order_year"), "customer_key", "order_number").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    return (
        lookup_join(orders, countries, "customer_key", "__dim_customer_key")
        .groupBy("order_year", "country")
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.countDistinct("order_number").alias("total_orders"),
            F.countDistinct("customer_key").alias("total_customers"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
        .orderBy("order_year", F.col("total_sales").desc_nulls_first(), F.col("country").asc_nulls_last())
    )


def category_concentration_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per calendar month, how much revenue depends on one category: the number of categories with
    sales, the leading category (highest total, ties to the first name, NULL category last) and its
    share of the month in percent, and the concentration index sum(share^2) over categories, from 1/n
    for an even split to 1 for a single category. Shares are exact ratios rounded once."""
    parts = dated(fact).groupBy(F.trunc("order_date", "month").alias("order_month"), "product_key").agg(
        F.sum("sales_amount").alias("__part")
    )
    totals = (
        _with_product_attr(parts, products, "category")
        .groupBy("order_month", "category")
        .agg(F.sum("__part").cast("bigint").alias("total"))
        .where(F.col("total").isNotNull())
    )
    leader = W.partitionBy("order_month").orderBy(F.col("total").desc(), F.col("category").asc_nulls_last())
    ranked = totals.withColumn("__position", F.row_number().over(leader))
    per_month = ranked.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("categories"),
        F.max(F.when(F.col("__position") == 1, F.struct(F.col("category"), F.col("total")))).alias("__top"),
        F.sum("total").alias("__overall"),
        F.sum(F.col("total").cast("decimal(38,0)") * F.col("total").cast("decimal(38,0)")).alias("__squares"),
    )
    overall = F.col("__overall").cast("decimal(38,0)")
    return per_month.select(
        F.col("order_month").cast("date"),
        "categories",
        F.col("__top.category").alias("top_category"),
        round_ratio(F.col("__top.total").cast("decimal(38,0)") * F.lit(100), overall, 2).alias("top_share_pct"),
        round_ratio(F.col("__squares"), overall * overall, 4).alias("concentration_index"),
    ).orderBy("order_month")


def cost_band(cost: Column) -> Column:
    """'Below 100'; '100-500' (both ends included); '500-1000' (above 500 up to 1000); else 'Above 1000',
    NULL included."""
    return (
        F.when(cost < 100, "Below 100")
        .when(cost.between(100, 500), "100-500")
        .when((cost > 500) & (cost <= 1000), "500-1000")
        .otherwise("Above 1000")
    )


def product_cost_bands(products: DataFrame) -> DataFrame:
    """Current products per unit-cost band, largest band first."""
    return (
        products.groupBy(cost_band(F.col("cost")).alias("cost_range"))
        .agg(F.count(F.lit(1)).alias("total_products"))
        .orderBy(F.col("total_products").desc())
    )


def value_segment(lifespan: Column, spending: Column, months: int = 12, threshold: int = 5000) -> Column:
    """'VIP' for at least ``months`` of history and spending above ``threshold``; 'Regular' for at least
    ``months`` and at most ``threshold``; anything else, NULL spending included, 'New'."""
    return (
        F.when((lifespan >= months) & (spending > threshold), "VIP")
        .when((lifespan >= months) & (spending <= threshold), "Regular")
        .otherwise("New")
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers per value segment over dated sales; the keyless group is classified but not counted."""
    per_customer = dated(fact).groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spending"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    segment = value_segment(completed_months("first_order", "last_order"), F.col("spending"))
    return (
        per_customer.groupBy(segment.alias("customer_segment"))
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc())
    )


# Reference SQL over the star schema.
MONTHLY_TREND_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

# Whole-number helpers: a monthly mean at 18 places, rounded half away from zero, as its count
# of 1e-18 units; then the running mean of those rounded once to two places.
CUMULATIVE_SALES_SQL = """
WITH months AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales,
           CASE WHEN count(price) > 0 THEN
               sign(sum(price)) * ((2 * abs(CAST(sum(price) AS HUGEINT)) * CAST(1000000000000000000 AS HUGEINT) + count(price))
                                   // (2 * count(price))) END AS mean_units
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
), running AS (
    SELECT order_month, total_sales,
           CAST(sum(total_sales) OVER w AS BIGINT) AS running_total_sales,
           sum(mean_units) OVER w AS unit_sum,
           count(mean_units) OVER w AS month_count
    FROM months
    WINDOW w AS (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT order_month, total_sales, running_total_sales,
       CAST(CASE WHEN month_count > 0 THEN
           CAST(sign(unit_sum) * ((200 * (abs(CAST(unit_sum AS HUGEINT)) + month_count) + month_count * CAST(1000000000000000000 AS HUGEINT))
                // (2 * month_count * CAST(1000000000000000000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(38,2))
           AS running_avg_price
FROM running ORDER BY order_month
"""

PRODUCT_YEARLY_PERFORMANCE_SQL = """
WITH yearly AS (
    SELECT year(f.order_date) AS order_year, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
), stats AS (
    SELECT *, count(current_sales) OVER (PARTITION BY product_name) AS n,
           sum(current_sales) OVER (PARTITION BY product_name) AS s,
           lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_sales
    FROM yearly
), diffs AS (
    SELECT *, CAST(current_sales AS HUGEINT) * n - s AS scaled_diff FROM stats
)
SELECT CAST(order_year AS INTEGER) AS order_year, product_name, current_sales,
       CAST(CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(CAST(s AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(38,2)) AS avg_sales,
       CAST(CASE WHEN n > 0 THEN CAST(sign(scaled_diff) * ((200 * abs(scaled_diff) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(38,2)) AS diff_avg,
       CASE WHEN scaled_diff > 0 THEN 'Above Avg' WHEN scaled_diff < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       previous_sales,
       current_sales - previous_sales AS diff_previous,
       CASE WHEN previous_sales IS NULL THEN 'No Prior Year'
            WHEN current_sales - previous_sales > 0 THEN 'Increase'
            WHEN current_sales - previous_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS yoy_change
FROM diffs ORDER BY product_name ASC NULLS LAST, order_year
"""

_PERCENT = (
    "CASE WHEN {t} IS NOT NULL AND {o} IS NOT NULL AND {o} != 0 THEN "
    "CAST(CAST(sign({t}) * sign({o}) * ((200 * 100 * abs(CAST({t} AS HUGEINT)) + abs({o})) // (2 * abs({o}))) AS DECIMAL(38,0)) * 0.01"
    " AS DECIMAL(38,2))::VARCHAR || '%' ELSE '%' END"
)

CATEGORY_SHARE_SQL = (
    """
WITH totals AS (
    SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY p.category
), shares AS (
    SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales FROM totals
)
SELECT category, total_sales, overall_sales, """
    + _PERCENT.format(t="total_sales", o="overall_sales")
    + """ AS percentage_of_total
FROM shares ORDER BY total_sales DESC NULLS FIRST
"""
)

CATEGORY_SHARE_BY_YEAR_SQL = (
    """
WITH totals AS (
    SELECT year(f.order_date) AS order_year, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
), shares AS (
    SELECT order_year, category, total_sales,
           CAST(sum(total_sales) OVER (PARTITION BY order_year) AS BIGINT) AS overall_sales FROM totals
)
SELECT CAST(order_year AS INTEGER) AS order_year, category, total_sales, overall_sales, """
    + _PERCENT.format(t="total_sales", o="overall_sales")
    + """ AS percentage_of_total
FROM shares ORDER BY order_year, total_sales DESC NULLS FIRST
"""
)

PRODUCT_COST_BANDS_SQL = """
SELECT cost_range, count(*) AS total_products FROM (
    SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
                WHEN cost > 500 AND cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range
    FROM dim_products
) b GROUP BY cost_range ORDER BY total_products DESC
"""

_COMPLETED_MONTHS = (
    "(12 * (year({b}) - year({a})) + month({b}) - month({a}) - CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)"
)

CUSTOMER_SEGMENTS_SQL = (
    """
WITH per_customer AS (
    SELECT customer_key, sum(sales_amount) AS spending, """
    + _COMPLETED_MONTHS.format(a="min(order_date)", b="max(order_date)")
    + """ AS lifespan
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_key
)
SELECT customer_segment, count(customer_key) AS total_customers FROM (
    SELECT customer_key, CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
                              WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment
    FROM per_customer
) s GROUP BY customer_segment ORDER BY total_customers DESC
"""
)

CATEGORY_SHARE_BY_MONTH_SQL = (
    """
WITH totals AS (
    SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, p.category,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
), shares AS (
    SELECT order_month, category, total_sales,
           CAST(sum(total_sales) OVER (PARTITION BY order_month) AS BIGINT) AS overall_sales FROM totals
)
SELECT order_month, category, total_sales, overall_sales, """
    + _PERCENT.format(t="total_sales", o="overall_sales")
    + """ AS percentage_of_total
FROM shares ORDER BY order_month, total_sales DESC NULLS FIRST
"""
)

_RATIO2 = (
    "CAST(CAST(sign({n}) * sign({d}) * ((200 * abs(CAST({n} AS HUGEINT)) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0))"
    " * 0.01 AS DECIMAL(38,2))"
)

YEARLY_SALES_COVERAGE_SQL = (
    """
WITH dated AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL),
bounds AS (SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM dated),
yearly AS (SELECT year(order_date) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM dated GROUP BY 1),
covered AS (
    SELECT CAST(y.order_year AS INTEGER) AS order_year, y.total_sales,
           greatest(b.first_day, make_date(CAST(y.order_year AS INTEGER), 1, 1)) AS coverage_start,
           least(b.last_day, make_date(CAST(y.order_year AS INTEGER), 12, 31)) AS coverage_end,
           make_date(CAST(y.order_year AS INTEGER), 12, 31) - make_date(CAST(y.order_year AS INTEGER), 1, 1) + 1 AS days_in_year
    FROM yearly y, bounds b
), flagged AS (
    SELECT *, CAST(coverage_end - coverage_start + 1 AS INTEGER) AS covered_days,
           (coverage_end - coverage_start + 1) = days_in_year AS is_full_year
    FROM covered
), compared AS (
    SELECT *, lag(CASE WHEN is_full_year THEN total_sales END) OVER (PARTITION BY is_full_year ORDER BY order_year) AS prev_full
    FROM flagged
)
SELECT order_year, total_sales, coverage_start, coverage_end, covered_days, is_full_year,
       CASE WHEN covered_days != 0 THEN """
    + _RATIO2.format(n="total_sales", d="covered_days")
    + """ END AS sales_per_covered_day,
       CASE WHEN is_full_year AND prev_full IS NOT NULL AND prev_full != 0 THEN """
    + _RATIO2.format(n="(total_sales - prev_full) * 100", d="prev_full")
    + """ END AS yoy_change_pct
FROM compared ORDER BY order_year
"""
)

SALES_BY_COUNTRY_YEAR_SQL = """
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT f.order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 3 DESC NULLS FIRST, 2 ASC NULLS LAST
"""

CATEGORY_CONCENTRATION_TREND_SQL = (
    """
WITH totals AS (
    SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY total DESC, category ASC NULLS LAST) AS position
    FROM totals WHERE total IS NOT NULL
), per_month AS (
    SELECT order_month, count(*) AS categories,
           max(CASE WHEN position = 1 THEN category END) AS top_category,
           max(CASE WHEN position = 1 THEN total END) AS top_total,
           sum(total) AS overall, sum(CAST(total AS HUGEINT) * total) AS squares
    FROM ranked GROUP BY order_month
)
SELECT order_month, categories, top_category,
       CASE WHEN overall != 0 THEN """
    + _RATIO2.format(n="top_total * 100", d="overall")
    + """ END AS top_share_pct,
       CASE WHEN overall != 0 THEN CAST(CAST(sign(squares) * ((20000 * abs(CAST(squares AS HUGEINT)) + CAST(overall AS HUGEINT) * overall)
            // (2 * CAST(overall AS HUGEINT) * overall)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) END AS concentration_index
FROM per_month ORDER BY order_month
"""
)
