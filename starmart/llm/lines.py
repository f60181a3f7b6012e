"""Removal of boilerplate lines, such as licence notes and menus, that many sites carry.

A line is boilerplate by the number of distinct sites it stands on, not by how often it occurs. Every
line, known by its hash, gets a HyperLogLog sketch of its sites. Sketches merge, so tasks send one small
sketch per line however often it occurs. Lines whose estimate is too close to the limit to decide get an
exact distinct count; the others are settled by the sketch.

A text that stands on as many sites line by line is a syndicated article. It stays as it is, for
near-duplicate removal to judge, and does not count for its lines: a site that adds a line of its own to
the article keeps the article. All other texts lose their boilerplate, however much of them it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, stored

#: Sites from which on a line is boilerplate.
SITES = 10
#: Logarithm of the sketch's size, and relative distance from the limit that its estimate settles: over
#: three standard errors (1.04 / 2**(LOG_SIZE / 2)).
LOG_SIZE, SETTLED = 8, 0.25


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """Hashes of lines that stand on at least ``sites`` distinct sites, from ``line`` and ``site``. Null
    sites do not count."""
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", LOG_SIZE)).alias("sites"))
    spread = stored(spread.where(F.col("sites") >= int(sites * (1 - SETTLED))))
    certain = F.col("sites") > sites * (1 + SETTLED)
    close = lines.join(spread.where(~certain).select("line"), "line")
    exact = close.groupBy("line").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= sites)
    return spread.where(certain).select("line").unionByName(exact.select("line"))


def without_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source", sites: int = SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; all rows and columns stay.

    Lines are compared without the spaces around them, and blank lines are never boilerplate. Null texts
    stay null. Rows that repeat a key are judged by their own text.
    """
    body = F.split(F.col(text), "\n")
    hashes = F.transform(F.filter(body, lambda line: F.trim(line) != ""), _line_hash)
    known = docs.withColumn("__digest", F.xxhash64(hashes))
    lines = stored(known.select(F.col(key).alias("key"), "__digest", F.col(site).cast("string").alias("site"), F.explode(F.array_distinct(hashes)).alias("line")))
    spread = stored(lines.join(boilerplate(lines, sites), "line"))  # holds all lines of syndicated articles
    articles = boilerplate(spread.select(F.col("__digest").alias("line"), "site"), sites)
    pages = stored(spread.join(articles.select(F.col("line").alias("__digest")), "__digest", "left_anti"))
    found = pages.join(boilerplate(pages, sites), "line")
    listed = found.groupBy(F.col("key").alias("__key"), F.col("__digest").alias("__of")).agg(F.collect_set("line").alias("__lines"))
    same = known[key].eqNullSafe(listed["__key"]) & (known["__digest"] == listed["__of"])
    rest = F.array_join(F.filter(body, lambda line: ~F.array_contains("__lines", _line_hash(line))), "\n")
    joined = known.join(listed, same, "left")
    return joined.withColumn(text, F.when(F.col("__lines").isNotNull(), rest).otherwise(F.col(text))).select(*docs.columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate lines."""
    return without_boilerplate(read_table(spark, folder, "documents")).select("doc_id", "text")
