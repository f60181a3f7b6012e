"""Edge cases on hand-written rows; every name, key, date and amount in them is made up for the test."""

import datetime as dt

from starmart.plans import checks

from .conftest import AS_OF, rows
from .star_rows import customers, fact, products

D = dt.date


def test_sales_arithmetic_lists_distinct_faults_with_their_repair(spark):
    from starmart.schemas import SILVER

    stamp = dt.datetime(2025, 1, 1)
    lines = [(90, 2, 50), (90, 2, 50), (None, 2, -50), (100, 0, None), (100, 2, 50)]
    silver = spark.createDataFrame(
        [("SO", "P", 1, None, None, None, s, q, p, stamp) for s, q, p in lines], SILVER["crm_sales_details"]
    )
    assert rows(checks.check_sales_arithmetic(silver)) == [
        (100, 0, None, 100, None),
        (90, 2, 50, 100, 50),
        (None, 2, -50, 100, None),
    ]


def test_gold_checks(spark):
    c = customers(spark, [(1, "A", "B", "DE", None), (2, "C", "D", "DE", None)])
    p = products(spark, [(1, "X", "C", 1)])
    assert checks.check_customer_key(c).count() == 0
    assert rows(checks.check_customer_key(c.unionByName(c.where("customer_key = 2")))) == [(2, 2)]
    assert checks.check_product_key(p).count() == 0
    f = fact(spark, [("S1", 1, 1, None, 1, 1, 1), ("S2", None, 1, None, 1, 1, 1), ("S3", 1, 9, None, 1, 1, 1)])
    assert sorted(r.order_number for r in checks.check_orphan_facts(f, c, p).collect()) == ["S2", "S3"]
    dup = c.unionByName(c.where("customer_key = 1").withColumn("customer_key", c.customer_key + 10))
    assert rows(checks.check_dimension_natural_keys(dup, p)) == [("dim_customers", "1", 2)]
