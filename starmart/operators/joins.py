"""Joins against lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer join of ``left`` to a lookup table on ``left_key = right_key`` (two distinct column
    names); unmatched rows keep NULLs and a key matching several lookup rows fans out.

    No hint is given: adaptive execution broadcasts the lookup when its measured size allows, and
    otherwise splits a hot key's rows on the left side over several tasks. ``left`` is read once.
    """
    return left.join(right, F.col(left_key) == F.col(right_key), "left")
