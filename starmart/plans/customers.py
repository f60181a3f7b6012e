"""Customers over time: what was known of them when, and who is likely to order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..operators.dedup import keep_latest
from .silver import cleaned_customer_columns

#: Quarters of order history that a prediction looks at, and past quarters whose outcome it learns from.
QUARTERS, TRIALS = 12, 4
SIGNS = ["last_quarter", "last_year", "all_orders", "quarters_since"]


def customer_history(crm_cust_info: DataFrame) -> DataFrame:
    """The periods in which a customer's number, names, marital status and gender stayed the same.

    Of a customer's rows with the same creation date one counts, the one that the silver table would take; rows without a
    date come last. That leaves at most one row per calendar day, so a customer with very many rows is reduced before the
    shuffle and never fills a window. A period ends the day before the next one starts, and the last one has no end.
    """
    date = F.col("cst_create_date")
    dated = crm_cust_info.withColumns({"__undated": date.isNull(), "__day": F.coalesce(date, F.lit(dt.date(1970, 1, 1)))})
    rows = keep_latest(dated, ["cst_id", "__undated", "__day"], "cst_create_date").select("cst_id", *cleaned_customer_columns(), "__undated", "__day")
    known = F.struct("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gender")
    in_order = W.partitionBy("cst_id").orderBy("__undated", "__day")
    changes = rows.withColumn("__before", F.lag(known).over(in_order)).where(F.col("__before").isNull() | ~known.eqNullSafe(F.col("__before")))
    return changes.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gender",
        date.alias("valid_from"),
        F.date_sub(F.lead("cst_create_date").over(in_order), 1).alias("valid_to"),
        F.lead("__day").over(in_order).isNull().alias("is_current"),
    )


def quarterly_orders(sales: DataFrame, start: dt.date) -> DataFrame:
    """Per customer with lines before ``start``: ``total_orders``, ``last_order_date`` and ``orders``, an array of the
    orders in each three months back from there, the latest first. Lines are first reduced to orders."""
    past = sales.where((F.col("sls_order_dt") < F.lit(start)) & F.col("sls_cust_id").isNotNull())
    orders = past.groupBy(F.col("sls_cust_id").alias("customer_id"), "sls_ord_num").agg(F.max("sls_order_dt").alias("day"))
    months = 12 * (start.year - F.year("day")) + start.month - F.month("day")
    back = F.floor((months - 1) / 3)
    return orders.groupBy("customer_id").agg(
        F.count("sls_ord_num").alias("total_orders"), F.max("day").alias("last_order_date"),
        F.array(*[F.count_if(back == i) for i in range(QUARTERS)]).alias("orders"))


def _signs(skipped: int):
    """What is known of a customer without the ``skipped`` latest quarters."""
    known = F.slice("orders", skipped + 1, QUARTERS - skipped)
    total = lambda quarters: F.aggregate(quarters, F.lit(0).cast("bigint"), lambda a, b: a + b)
    later = total(F.slice("orders", 1, skipped)) if skipped else F.lit(0)
    since = F.array_position(F.transform(known, lambda n: n > 0), True)
    values = [F.element_at(known, 1), total(F.slice(known, 1, 4)), F.col("total_orders") - later, F.when(since > 0, since).otherwise(QUARTERS + 1)]
    return [F.log1p(value.cast("double")).alias(name) for name, value in zip(SIGNS, values)]


def predict_repeat_customers(sales: DataFrame, start: dt.date) -> DataFrame:
    """Each customer's chance of ordering in the three months from ``start``, with the orders so far.

    A logistic regression on how often and how recently a customer ordered learns from the latest quarters before
    ``start``: who ordered in each of them, given what was known before it. Customers with the same history are one
    weighted row. Lines from ``start`` on and undated lines are never read. If all past outcomes are the same, or there are
    none, everybody has the share of past outcomes, or one half.
    """
    customers = quarterly_orders(sales, start)
    trials = [F.struct((F.element_at("orders", q + 1) > 0).cast("double").alias("ordered"), *_signs(q + 1)) for q in range(TRIALS)]
    past = customers.select(F.inline(F.array(*trials))).where("all_orders > 0")
    # kept, since the regression reads these few rows several times and would else go through all sales lines each time
    past = past.groupBy("ordered", *SIGNS).agg(F.count(F.lit(1)).cast("double").alias("customers")).checkpoint()
    outcome = past.agg(F.sum("customers").alias("all"), F.sum(F.col("customers") * F.col("ordered")).alias("again")).first()
    kept = ["customer_id", "total_orders", "last_order_date"]
    if not outcome["all"] or outcome["again"] in (0, outcome["all"]):
        share = outcome["again"] / outcome["all"] if outcome["all"] else 0.5
        return customers.select(*kept, F.lit(float(share)).alias("order_probability"))
    assembler = VectorAssembler(inputCols=SIGNS, outputCol="signs")
    regression = LogisticRegression(featuresCol="signs", labelCol="ordered", weightCol="customers", regParam=1e-4)
    model = regression.fit(assembler.transform(past))
    # The model's own transform would send it to the tasks with its training summary, which holds the session; that
    # fails in a session that has stored tables.
    weighted = sum((F.lit(float(w)) * F.col(sign) for w, sign in zip(model.coefficients, SIGNS)), F.lit(float(model.intercept)))
    return customers.select(*kept, *_signs(0)).select(*kept, (1 / (1 + F.exp(-weighted))).alias("order_probability"))
