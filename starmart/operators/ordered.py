"""Order-dependent steps over a global sort, without sending any key's rows to a single task.

``globally_sorted`` range-partitions rows by a total order and numbers them within their sort
partition; the result is checkpointed, because range bounds come from sampling and must not be
recomputed. Operators then work per sort partition and stitch partition boundaries together with a
table holding one row per partition, which is small by construction and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..session import checkpoint_dir

MID, PART = "__mid", "__part"
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def globally_sorted(df: DataFrame, sort_exprs: Sequence[Column]) -> DataFrame:
    """``df`` sorted by ``sort_exprs`` with ``__mid`` (increasing along the order) and ``__part`` (the
    sort partition), checkpointed to the session's checkpoint folder."""
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("ordered operators need a checkpoint folder: set spark.checkpoint.dir")
    return (
        df.orderBy(*sort_exprs)
        .withColumn(MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn(PART, F.shiftright(F.col(MID), _ROW_BITS))
    )


def next_within_key(df: DataFrame, key: str, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``key`` in ``order`` (NULL for the last row).

    Equal to ``lead(value) OVER (PARTITION BY key ORDER BY order)`` when ``order`` is a total order
    within each key. It runs over a global sort, so a key with many rows is spread over several sort
    partitions instead of being processed by one task.
    """
    cols = df.columns
    ranked = globally_sorted(df, [F.col(key).asc_nulls_last(), *order])
    segment = W.partitionBy(key, PART).orderBy(MID)
    with_lead = ranked.withColumn("__has_next", F.lead(MID).over(segment).isNotNull()).withColumn(
        "__next", F.lead(value).over(segment)
    )
    first_rows = ranked.groupBy(PART).agg(F.min_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.col(MID)).alias("__first"))
    following = first_rows.select(
        PART, F.lead("__first").over(W.orderBy(PART)).alias("__following")
    )  # one row per sort partition
    stitched = with_lead.join(F.broadcast(following), PART, "left")
    crosses = (~F.col("__has_next")) & F.col("__following").isNotNull() & (F.col("__following.k") == F.col(key))
    return stitched.select(
        *cols, F.when(crosses, F.col("__following.v")).otherwise(F.col("__next")).alias(out)
    )
