"""Deployment settings that jobs fall back on when a caller passes no value.

The reporting date stands for "today" in age, recency and future-date rules, and is the current day by
default. To reproduce an earlier report, pass ``as_of``, set the ``spark.starmart.asOf`` session option or
pin ``AS_OF`` here.
"""

from __future__ import annotations

import datetime as dt

# Reporting date used when neither an argument nor the session option names one; None is the current day.
AS_OF: dt.date | None = None

# The sales dashboard's saved slicer: order dates (both ends included) and customer countries.
SAVED_SLICER = {"date_from": dt.date(2022, 1, 1), "date_to": dt.date(2022, 12, 31), "countries": ("Germany", "Canada")}

# Session option that overrides AS_OF for every job of a session.
AS_OF_OPTION = "spark.starmart.asOf"

# Longest string a bronze column may hold, counted in characters.
MAX_STRING_CHARS = 50


def resolve_as_of(spark, as_of=None) -> dt.date:
    """Return the reporting date: the argument, else the session option, else AS_OF, else the current day."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_OPTION, None) or AS_OF or dt.date.today()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))
