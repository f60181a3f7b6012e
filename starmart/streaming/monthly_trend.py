"""A continuously maintained monthly sales trend.

Arriving lines become fact rows (joined to the static dimensions). One streaming query unions two
branches of them: the dated lines themselves, and the (month, customer) pairs seen for the first
time, which a stateful ``dropDuplicates`` finds by keeping every pair seen so far in Spark's state
store (sharded by key across tasks and checkpointed with the query). With first-seen pairs, every
measure of a month is additive over micro-batches: sales and units are sums, and distinct
customers are the count of pairs first seen in each batch. So each micro-batch writes one small
row per month it touched, and a month's trend is the sum of its committed batch rows.

Exactly once: a batch writes its rows under a fresh attempt folder and then a marker naming that
attempt; readers use committed attempts only, and a replayed batch whose marker exists is skipped.
Nothing is overwritten. No watermark is used, so late lines of any age update their month.

Layout under ``root``::

    batches/batch=B/attempt=A/     per-month rows of one micro-batch
    committed/batch=B/             the batch's committed attempt
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.gold import fact_sales
from ..plans.silver import silver_sales
from .sales_ingest import sales_stream

_BATCH_SCHEMA = "order_year int, order_month int, sales bigint, quantity bigint, new_customers bigint"
_LINE = ["order_year", "order_month", "sales_amount", "quantity", "new_customer"]


def month_lines(facts: DataFrame) -> DataFrame:
    """Dated fact rows reduced to what the trend needs, plus the first-seen (month, customer) pairs.

    On a stream the ``dropDuplicates`` is stateful across micro-batches; on a static DataFrame it is
    an ordinary distinct.
    """
    dated = facts.where(F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        "sales_amount",
        "quantity",
        "customer_key",
    )
    lines = dated.select("order_year", "order_month", "sales_amount", "quantity", F.lit(None).cast("bigint").alias("new_customer"))
    pairs = (
        dated.where(F.col("customer_key").isNotNull())
        .dropDuplicates(["order_year", "order_month", "customer_key"])
        .select(
            "order_year",
            "order_month",
            F.lit(None).cast("int").alias("sales_amount"),
            F.lit(None).cast("int").alias("quantity"),
            F.col("customer_key").alias("new_customer"),
        )
    )
    return lines.unionByName(pairs)


class MonthlyTrendStream:
    """Maintains the monthly trend under ``root`` from a stream of raw sales lines."""

    # Version of the folder layout and state format; a new version starts from fresh folders, so
    # a checkpoint of an older format is never resumed by code that cannot read it.
    LAYOUT_VERSION = 2

    def __init__(self, spark: SparkSession, root: str, dim_products: DataFrame, dim_customers: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dim_products = dim_products
        self.dim_customers = dim_customers
        # empty, schema-only seeds so the logs can always be read (batch -1 never runs)
        spark.createDataFrame([], "attempt string").coalesce(1).write.mode("ignore").parquet(f"{self.root}/committed/batch=-1")
        spark.createDataFrame([], _BATCH_SCHEMA).coalesce(1).write.mode("ignore").parquet(
            f"{self.root}/batches/batch=-1/attempt=seed"
        )

    def _committed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/committed")

    def _process(self, lines: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``month_lines`` rows, once."""
        if self._committed().where(F.col("batch") == batch_id).limit(1).count() > 0:
            return
        attempt = uuid.uuid4().hex
        per_month = lines.groupBy("order_year", "order_month").agg(
            F.sum("sales_amount").cast("bigint").alias("sales"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.count("new_customer").alias("new_customers"),
        )
        per_month.write.mode("errorifexists").parquet(f"{self.root}/batches/batch={batch_id}/attempt={attempt}")
        self.spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/committed/batch={batch_id}"
        )

    def start(
        self,
        source_path: str,
        checkpoint_path: str,
        available_now: bool = True,
        processing_time: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        lines = silver_sales(sales_stream(self.spark, source_path, max_files_per_trigger))
        facts = fact_sales(lines, self.dim_products, self.dim_customers)
        writer = month_lines(facts).writeStream.foreachBatch(self._process).option("checkpointLocation", checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
        return writer.start()

    def current(self) -> DataFrame:
        """Every month's trend from the committed micro-batches, sorted by year and month."""
        batches = self.spark.read.parquet(f"{self.root}/batches")
        committed = batches.join(self._committed().select("batch", "attempt"), ["batch", "attempt"], "left_semi")
        return (
            committed.groupBy("order_year", "order_month")
            .agg(
                F.sum("sales").cast("bigint").alias("total_sales"),
                F.sum("new_customers").cast("bigint").alias("total_customers"),
                F.sum("quantity").cast("bigint").alias("total_quantity"),
            )
            .select(F.col("order_year").cast("int"), F.col("order_month").cast("int"), "total_sales", "total_customers", "total_quantity")
            .orderBy("order_year", "order_month")
        )
