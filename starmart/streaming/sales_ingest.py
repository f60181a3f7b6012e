"""Continuous silver load of sales lines.

Arriving extract files are read as a stream, each line is cleaned exactly as the batch silver job
cleans it, and the result is appended to the silver sales table through the file sink. The sink's
metadata log and the query checkpoint make every input row land exactly once, also across a stop
and restart. The job is stateless and uses no watermark, so late lines are never dropped, however
old their dates; each line carries the load time of the micro-batch that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.silver import silver_sales
from ..schemas import BRONZE, SILVER


def sales_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales lines as a stream from ``source_path`` (a folder or glob of extract files)."""
    reader = spark.readStream.schema(BRONZE["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def start_sales_ingest(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending cleaned lines to the silver sales table at ``table_path``.

    ``available_now`` processes everything that has arrived and stops; otherwise the query keeps
    running with ``processing_time`` triggers. Restarting with the same ``checkpoint_path`` resumes
    from the last committed position.
    """
    cleaned = silver_sales(sales_stream(spark, source_path, max_files_per_trigger))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(table_path)


def read_ingested_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The silver sales table written by the stream (only files its log has committed)."""
    return spark.read.schema(SILVER["crm_sales_details"]).parquet(table_path)
