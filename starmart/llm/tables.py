"""Reading the corpus tables and cutting lineage on storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: Words are runs of characters other than the space and the five ASCII control blanks.
BLANK = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor reaches, the cluster's ``spark.checkpoint.dir``.
    Only a session that sets none, such as a local run, uses a folder beside its warehouse."""
    return ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a reliable checkpoint in the shared folder, so that several
    readers share it and a lost executor costs no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


#: Marks in a :func:`possibly_among` table, which is thus at most 262,144 rows of two numbers.
MARKS = 1 << 24


def possibly_among(rows: DataFrame, key: str, wanted: DataFrame, flag: str) -> DataFrame:
    """``rows`` with the new column ``flag``: true where ``wanted`` holds the row's ``key``, and for some others.

    It saves a join the rows that cannot match. Every wanted key sets one of ``MARKS`` marks by its hash, 64 to a
    number, so what is broadcast has a fixed size; with very many wanted keys more rows are flagged, never fewer.
    """
    mark = F.xxhash64(key).bitwiseAND(MARKS - 1)
    numbered = wanted.select(mark.alias("__mark"))
    bit = F.expr("shiftleft(1L, int(__mark & 63))")
    marks = numbered.groupBy(F.shiftright("__mark", 6).alias("__number")).agg(F.bit_or(bit).alias("__bits"))
    found = rows.withColumn("__mark", mark).join(F.broadcast(marks), F.shiftright("__mark", 6) == F.col("__number"), "left")
    return found.withColumn(flag, F.expr("coalesce(bit_get(__bits, int(__mark & 63)) = 1, false)")).drop("__mark", "__number", "__bits")
