"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str, null_is_latest: bool = True) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order_col``.

    With ``null_is_latest`` a NULL ``order_col`` wins over any value. Among rows tied on the order
    column the remaining columns decide, each compared with NULL below any value, so the choice is
    deterministic; identical rows give one row.

    Written as a ``max`` over a struct rather than a ``row_number`` window, so Spark combines rows on
    the map side before the shuffle: a key holding a large share of all rows is reduced to one
    partial result per input partition instead of being sorted in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    ranking = []
    if null_is_latest:
        ranking.append(F.col(order_col).isNull().alias("__order_is_null"))
    ranking.append(F.col(order_col).alias("__order"))
    ranking.extend(F.col(c).alias(c) for c in payload)
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    best = df.where(not_null).groupBy(*keys).agg(F.max(F.struct(*ranking)).alias("__best"))
    return best.select(*[(F.col(c) if c in keys else F.col("__best")[c]).alias(c) for c in df.columns])
