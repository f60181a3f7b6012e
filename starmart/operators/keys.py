"""Dense surrogate keys computed without a single-partition window.

``row_number()`` over a window without ``PARTITION BY`` sends every row to one task. Here the rows
are range-partitioned by a total order instead, and each row's key is its partition's offset plus
its position inside the partition:

1. Exact copies are collapsed to one row with a copy count (a map-side partial aggregate), so a
   group of copies holding a large share of all rows cannot pin one sort partition.
2. The distinct rows are sorted globally (range partitioning on the requested order, then on every
   other column, so the sort key is unique and even one hot natural key spreads over partitions).
   The sorted table is checkpointed: range bounds come from sampling and must not be recomputed.
3. Per-partition row totals (one row per partition) give partition offsets by a running sum; that
   tiny table is broadcast. A window per sort partition gives each row the copies before it.
4. Each distinct row expands to its copies' consecutive keys. Copy groups larger than ``chunk_rows``
   are first cut into chunks and spread over partitions, so no task emits a hot group alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from .ordered import MID as _MID
from .ordered import PART as _PART
from .ordered import globally_sorted

_COPIES, _FIRST = "__copies", "__first"


def _asc(c) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def assign_dense_key(
    df: DataFrame,
    key_name: str,
    order: Sequence[str | Column],
    chunk_rows: int = 1 << 20,
) -> DataFrame:
    """Prepend ``key_name`` numbering all rows 1..N without gaps in ``order``.

    ``order`` holds column names (ascending, NULLs last) or sort expressions. Rows that tie on
    ``order`` are ordered by their remaining columns, so the numbering is reproducible; identical
    rows take consecutive keys. Needs a checkpoint folder (``spark.checkpoint.dir``).
    """
    cols = df.columns
    named = {c for c in order if isinstance(c, str)}
    sort_exprs = [_asc(c) for c in order] + [F.col(c).asc_nulls_last() for c in cols if c not in named]
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    ranked = globally_sorted(distinct_rows, sort_exprs)

    part_sizes = ranked.groupBy(_PART).agg(F.sum(_COPIES).alias("__size"))
    before_part = W.orderBy(_PART).rowsBetween(W.unboundedPreceding, -1)
    part_offsets = part_sizes.select(_PART, F.coalesce(F.sum("__size").over(before_part), F.lit(0)).alias("__offset"))

    before_row = W.partitionBy(_PART).orderBy(_MID).rowsBetween(W.unboundedPreceding, -1)
    first = (
        ranked.withColumn("__before", F.coalesce(F.sum(_COPIES).over(before_row), F.lit(0)))
        # one row per sort partition: bounded by the partition count, so broadcasting it is safe
        .join(F.broadcast(part_offsets), _PART)
        .withColumn(_FIRST, F.col("__offset") + F.col("__before") + F.lit(1))
        .select(*cols, _COPIES, _FIRST)
    )

    last = F.col(_FIRST) + F.col(_COPIES) - F.lit(1)
    small = first.where(F.col(_COPIES) <= chunk_rows).select(
        F.explode(F.sequence(F.col(_FIRST), last)).alias(key_name), *cols
    )
    chunk = F.lit(chunk_rows).cast("bigint")
    big = (
        first.where(F.col(_COPIES) > chunk_rows)
        .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(_COPIES) - 1) / chunk))))
        .repartition(F.col(_FIRST), F.col("__chunk"))
        .withColumn("__lo", F.col(_FIRST) + F.col("__chunk") * chunk)
        .select(
            F.explode(F.sequence(F.col("__lo"), F.least(last, F.col("__lo") + chunk - F.lit(1)))).alias(key_name),
            *cols,
        )
    )
    return small.unionByName(big)
