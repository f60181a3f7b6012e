"""Customer periods and order predictions against plain loops over made-up rows."""

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from starmart.plans import customers
from starmart.schemas import BRONZE, SILVER

DAY = dt.date(2021, 1, 1)
SHARED = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gender"]


def _extract(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_cust_info"]).repartition(5)


def test_periods_of_one_customer(spark):
    on = lambda days: DAY + dt.timedelta(days)
    rows = [(1, "CU1", " Ann", "Lee", "S", "F", on(0)), (1, "CU1", "Ann ", "Lee", "s", "f", on(5)), (1, "CU1", "Ann", "Roe", "M", "F", on(9)),
            (1, "CU1", "Ann", "Lee", "S", "F", on(20)), (1, "CU1", "Ann", None, "S", "F", None), (1, "CU1", "Ann", None, "S", "F", None),
            (2, None, None, None, None, None, None), (None, "CU3", "No", "Id", "S", "F", on(1))]
    expected = [(1, "Lee", on(0), on(8), False), (1, "Roe", on(9), on(19), False), (1, "Lee", on(20), None, False), (1, None, None, None, True),
                (2, None, None, None, True)]
    for given in (rows, rows[::-1] * 2):
        found = customers.customer_history(_extract(spark, given)).select("cst_id", "cst_lastname", "valid_from", "valid_to", "is_current")
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def _line(order, customer, day):
    return (order, "P", customer, day, None, None, 5, 1, 5, None)


def test_prediction_beats_the_average_and_ignores_later_lines(spark):
    rng = random.Random(32)
    start, rows = dt.date(2023, 7, 1), []
    for customer in range(300):
        often = rng.choice([0.02, 0.1, 0.7])
        for month in range(33):
            if rng.random() < often:
                day = dt.date(2021 + month // 12, month % 12 + 1, rng.randint(1, 28))
                rows += [_line(f"SO{len(rows)}", customer, day)] * rng.choice([1, 2])
    rows += [_line("SOn", None, DAY), _line("SOu", 999, None), _line("SOl", 998, start), _line("SOold", 997, dt.date(2010, 1, 1))]
    sales = lambda given: spark.createDataFrame(given, SILVER["crm_sales_details"]).repartition(5)
    found = {r["customer_id"]: tuple(r)[1:] for r in customers.predict_repeat_customers(sales(rows), start).collect()}
    before = [r for r in rows if r[3] and r[3] < start and r[2] is not None]
    assert {c: v[:2] for c, v in found.items()} == {
        c: (len({r[0] for r in before if r[2] == c}), max(r[3] for r in before if r[2] == c)) for c in {r[2] for r in before}}
    again = {r[2] for r in rows if r[3] and start <= r[3] < dt.date(2023, 10, 1)}
    share = sum(c in again for c in found) / len(found)
    error = lambda chance: sum((chance(c) - (c in again)) ** 2 for c in found)
    assert error(lambda c: found[c][2]) < 0.8 * error(lambda c: share)
    alone = {r["customer_id"]: r["order_probability"] for r in customers.predict_repeat_customers(sales(before), start).collect()}
    assert alone.keys() == found.keys() and all(abs(alone[c] - found[c][2]) < 1e-9 for c in alone)


def test_prediction_without_different_outcomes(spark):
    sales = spark.createDataFrame([_line("S1", 1, dt.date(2023, 6, 30))], SILVER["crm_sales_details"])
    predicted = lambda start: [tuple(r) for r in customers.predict_repeat_customers(sales, start).collect()]
    assert predicted(dt.date(2023, 7, 1)) == [(1, 1, dt.date(2023, 6, 30), 0.5)]
    assert predicted(dt.date(2024, 7, 1)) == [(1, 1, dt.date(2023, 6, 30), 0.0)]
    assert predicted(dt.date(2023, 6, 1)) == []


def test_prediction_reads_the_sales_lines_twice(spark):
    """Once to learn and once to predict, however often the regression goes through what it learns from."""
    rows = [_line(f"S{c}-{m}", c, dt.date(2022, m, 1)) for c in range(40) for m in range(1, 13) if (c * m) % 7 < 3]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    sales = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), SILVER["crm_sales_details"])
    assert customers.predict_repeat_customers(sales, dt.date(2023, 1, 1)).count() > 0
    assert read.value <= 2 * len(rows)


def test_prediction_works_in_a_session_that_has_counted_rows_on_the_way(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    rows = [_line(f"S{c}-{m}", c, dt.date(2022, m, 1)) for c in range(40) for m in range(1, 13) if (c * m) % 7 < 3]
    sales = spark.createDataFrame(rows, SILVER["crm_sales_details"])
    found = customers.predict_repeat_customers(sales, dt.date(2023, 1, 1)).collect()
    assert len(found) == 40 and all(0 < r["order_probability"] < 1 for r in found)
