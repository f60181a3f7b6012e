"""Date rules: integer dates and calendar differences.

Calendar differences use integer arithmetic on the date parts instead of interval or
``months_between`` functions, so they agree with the reports' definition in every session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_to_date(c, strict: bool = True) -> Column:
    """Read a ``yyyymmdd`` integer as a date.

    0, NULL and values whose decimal text is not exactly eight characters give NULL. An eight-character
    value that is no calendar date (20130231, or a negative value such as -1234567) fails the job when
    ``strict``; otherwise it gives NULL.

    The date is assembled from integer parts (year, month and day by division and remainder) rather
    than by formatting and parsing text, which keeps the conversion in cheap generated arithmetic.
    """
    value = _col(c)
    eight_chars = value.between(10000000, 99999999) | value.between(-9999999, -1000000)
    year = F.floor(value / 10000).cast("int")
    month = (F.floor(value / 100) % 100).cast("int")
    day = (value % 100).cast("int")
    month_ok = (value > 0) & month.between(1, 12)
    days_in_month = F.when(month_ok, F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    valid = eight_chars & month_ok & day.between(F.lit(1), days_in_month)
    parsed = F.when(valid, F.make_date(year, month, day))
    if strict:
        return F.when(
            eight_chars & ~F.coalesce(valid, F.lit(False)),
            F.raise_error(F.concat(F.lit("not a calendar date (yyyymmdd): "), value.cast("string"))).cast("date"),
        ).otherwise(parsed)
    return parsed


def completed_months(start, end) -> Column:
    """Completed months from ``start`` to ``end``: 12 x year difference + month difference, minus 1 when
    the end's day of month is smaller than the start's. 31 January to 28 February is 0."""
    s, e = _col(start), _col(end)
    return (
        (F.year(e) - F.year(s)) * 12
        + (F.month(e) - F.month(s))
        - F.when(F.dayofmonth(e) < F.dayofmonth(s), F.lit(1)).otherwise(F.lit(0))
    ).cast("int")


def completed_years(start, end) -> Column:
    """Completed years from ``start`` to ``end``: a year counts once its month and day are reached."""
    s, e = _col(start), _col(end)
    before_anniversary = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))
    )
    return (F.year(e) - F.year(s) - F.when(before_anniversary, F.lit(1)).otherwise(F.lit(0))).cast("int")
