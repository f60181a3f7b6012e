"""The shapes of data-quality checks: each returns the violating rows, so an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_untrimmed


def repeated_or_null_keys(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Keys held by more than one row, plus the NULL key whenever it occurs, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where((F.col(count_name) > 1) | F.col(key).isNull())


def repeated_keys(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def untrimmed_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` has leading or trailing spaces; NULL values never select a row."""
    cond = None
    for c in cols:
        test = F.coalesce(is_untrimmed(c), F.lit(False))
        cond = test if cond is None else cond | test
    return df.where(cond)


def value_domain(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of ``col``, NULL included."""
    return df.select(col).distinct()
