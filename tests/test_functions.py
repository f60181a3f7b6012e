"""Edge cases on hand-written rows; every name, key, date and amount in them is made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.dates import completed_months, completed_years, int_to_date
from starmart.functions.numbers import percent_text, round_ratio, truncated_div
from starmart.functions.text import (
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    decode_code,
    normalize_country,
    remove_char,
    strip_prefix,
)

from .conftest import rows


def test_round_ratio_rounds_once_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, 201), (31, 3), (1, 8), (-1, 8), (3, 8), (7, -2), (5, 0), (None, 3), (0, 5)], "n long, d long"
    )
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [
        Decimal("0.00"), Decimal("10.33"), Decimal("0.13"), Decimal("-0.13"), Decimal("0.38"),
        Decimal("-3.50"), None, None, Decimal("0.00"),
    ]


def test_percent_text_keeps_two_decimals(spark):
    df = spark.createDataFrame([(1, 8), (7, 8), (0, 0), (None, 5), (-1, 250)], "t long, o long")
    got = [r[0] for r in df.select(percent_text(F.col("t"), F.col("o"))).collect()]
    assert got == ["12.50%", "87.50%", "%", "%", "-0.40%"]


def test_truncated_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(101, 2), (-101, 2), (7, 0), (None, 1)], "n long, d long")
    assert [r[0] for r in df.select(truncated_div("n", "d")).collect()] == [50, -50, None, None]


def test_int_to_date(spark):
    df = spark.createDataFrame([(20200229,), (0,), (5489,), (None,), (123456789,)], "x int")
    assert [r[0] for r in df.select(int_to_date("x")).collect()] == [dt.date(2020, 2, 29), None, None, None, None]


def test_int_to_date_strict_and_lenient(spark):
    bad = spark.createDataFrame([(20130231,)], "x int")
    assert bad.select(int_to_date("x", strict=False)).first()[0] is None
    try:
        bad.select(int_to_date("x", strict=True)).collect()
    except Exception as exc:
        assert "not a calendar date" in str(exc)
    else:
        raise AssertionError("an impossible date must fail the strict conversion")


def test_completed_months_and_years(spark):
    pairs = [
        (dt.date(2013, 1, 31), dt.date(2013, 2, 28), 0, 0),
        (dt.date(2000, 2, 29), dt.date(2001, 2, 28), 11, 0),
        (dt.date(2019, 3, 1), dt.date(2024, 2, 29), 59, 4),
        (dt.date(2019, 3, 1), dt.date(2024, 3, 1), 60, 5),
        (dt.date(2020, 1, 15), dt.date(2020, 1, 15), 0, 0),
    ]
    df = spark.createDataFrame([p[:2] for p in pairs], "a date, b date")
    got = rows(df.select(completed_months("a", "b").alias("m"), completed_years("a", "b").alias("y")))
    assert got == [(p[2], p[3]) for p in pairs]


def test_gender_codes_differ_between_sources(spark):
    df = spark.createDataFrame([(" f ",), ("Female",), ("male",), ("",), (None,)], "g string")
    crm = [r[0] for r in df.select(decode_code("g", CRM_GENDER_CODES)).collect()]
    erp = [r[0] for r in df.select(decode_code("g", ERP_GENDER_CODES)).collect()]
    assert crm == ["Female", "unknown", "unknown", "unknown", "unknown"]
    assert erp == ["Female", "Female", "Male", "unknown", "unknown"]


def test_key_conforming(spark):
    df = spark.createDataFrame([("NASK1",), ("nasK1",), ("K-0-1",)], "k string")
    assert [r[0] for r in df.select(strip_prefix("k", "NAS")).collect()] == ["K1", "nasK1", "K-0-1"]
    assert [r[0] for r in df.select(remove_char("k", "-")).collect()] == ["NASK1", "nasK1", "K01"]


def test_country_normalisation(spark):
    df = spark.createDataFrame([(" DE ",), ("US",), ("USA",), ("USSR",), ("de",), ("  ",), ("",), (None,), ("Germany",)], "c string")
    got = [r[0] for r in df.select(normalize_country("c")).collect()]
    assert got == ["Germany", "United States", "United States", "United States", "de", "unknown", "unknown", "unknown", "Germany"]
