"""Expected demand per product from its recent sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quarters of history that a forecast rests on, and past quarters on which the weights are tried out.
QUARTERS, TRIALS = 12, 4
#: How much less a quarter weighs than the next one.
DECAYS = (0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 1.0)


def quarterly_quantities(sales: DataFrame, start: dt.date) -> DataFrame:
    """Per product with sales in the year before ``start``: ``units``, an array of the quantities of each three months
    back from there, the latest first, and ``age``, the number of those since its first sale."""
    months = 12 * (start.year - F.year("sls_order_dt")) + start.month - F.month("sls_order_dt")
    past = sales.where(F.col("sls_order_dt") < F.lit(start)).withColumn("back", F.floor((months - 1) / 3).cast("int"))
    sums = [F.coalesce(F.sum(F.when(F.col("back") == i, F.col("sls_quantity"))), F.lit(0)).cast("bigint") for i in range(QUARTERS)]
    products = past.groupBy(F.col("sls_prd_key").alias("product_number")).agg(
        F.array(*sums).alias("units"), F.least(F.max("back") + 1, F.lit(QUARTERS)).alias("age"), F.min("back").alias("latest"))
    return products.where("latest < 4").drop("latest")


def expected_units(decay: float, skipped: int = 0) -> Column:
    """The weighted mean of a product's quarters since its first sale, without the ``skipped`` latest ones."""
    known = F.greatest(F.col("age") - skipped, F.lit(1))
    weights = [F.when(known > i, F.lit(decay**i)).otherwise(0.0) for i in range(QUARTERS - skipped)]
    total = sum(F.element_at("units", i + skipped + 1) * w for i, w in enumerate(weights))
    return F.greatest(total / sum(weights), F.lit(0.0))


def forecast_demand(sales: DataFrame, start: dt.date) -> DataFrame:
    """Units of each product to expect in the three months from ``start``, beside those of the same months a year ago.

    A product's forecast is a weighted mean of its past quarters. How fast the weights fall is fitted: each decay
    forecasts the latest quarters from those before them, and the one with the smallest error over all products is
    used. Only lines ordered before ``start`` count; products without any in the last twelve months have no row.
    """
    products = quarterly_quantities(sales, start)
    missed = lambda decay: sum(F.when(F.col("age") > q + 1, F.abs(F.element_at("units", q + 1) - expected_units(decay, q + 1))).otherwise(0.0) for q in range(TRIALS))
    errors = products.agg(*[F.sum(missed(decay)) for decay in DECAYS]).first()
    best = min(zip(errors, DECAYS), key=lambda pair: pair[0] or 0.0)[1]
    return products.select("product_number", F.element_at("units", 4).alias("previous_quantity"), expected_units(best).alias("forecast_quantity"))
