import os
import tempfile

import pyarrow.parquet as pq

from starmart.jobs import SourceModel
from starmart.plans import analysis
from starmart.streaming.monthly_trend import MonthlyTrendStream, month_lines
from starmart.streaming.sales_ingest import read_ingested_sales, start_sales_ingest

from .conftest import AS_OF


def _land(small_dir, landing, parts, start):
    """Write rows of the sales extract, in arrival order, as files ``start`` .. into ``landing``."""
    table = pq.read_table(f"{small_dir}/crm_sales_details.parquet")
    size = -(-table.num_rows // 4)
    for i in parts:
        pq.write_table(table.slice(i * size, size), f"{landing}/part-{start + i:03d}.parquet")


def _multiset(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_ingest_appends_each_row_once_across_restarts(spark, small_dir, scratch):
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    landing = f"{base}/landing"
    os.makedirs(landing)
    _land(small_dir, landing, [0, 1], 0)
    start_sales_ingest(spark, landing, f"{base}/table", f"{base}/ck", max_files_per_trigger=1).awaitTermination()
    _land(small_dir, landing, [2, 3], 0)
    start_sales_ingest(spark, landing, f"{base}/table", f"{base}/ck", max_files_per_trigger=1).awaitTermination()
    start_sales_ingest(spark, landing, f"{base}/table", f"{base}/ck").awaitTermination()
    out = read_ingested_sales(spark, f"{base}/table")
    batch = SourceModel(spark, small_dir, AS_OF).silver.sales
    cols = [c for c in batch.columns if c != "dwh_create_date"]
    assert _multiset(out, cols) == _multiset(batch, cols)
    assert out.select("dwh_create_date").distinct().count() >= 2


def test_monthly_trend_stream_matches_batch_after_restart(spark, small_dir, scratch):
    base = tempfile.mkdtemp(prefix="trend-", dir=scratch)
    landing = f"{base}/landing"
    os.makedirs(landing)
    model = SourceModel(spark, small_dir, AS_OF)
    trend = MonthlyTrendStream(spark, f"{base}/state", model.dim_products, model.dim_customers)
    _land(small_dir, landing, [0, 1, 2], 0)
    trend.start(landing, f"{base}/ck", max_files_per_trigger=1).awaitTermination()
    _land(small_dir, landing, [3], 0)
    again = MonthlyTrendStream(spark, f"{base}/state", model.dim_products, model.dim_customers)
    again.start(landing, f"{base}/ck", max_files_per_trigger=1).awaitTermination()
    expected = [tuple(r) for r in analysis.monthly_trend(model.fact_sales).collect()]
    assert [tuple(r) for r in again.current().collect()] == expected


def test_replayed_batch_is_not_counted_twice(spark, small_dir, scratch):
    base = tempfile.mkdtemp(prefix="replay-", dir=scratch)
    model = SourceModel(spark, small_dir, AS_OF)
    trend = MonthlyTrendStream(spark, f"{base}/state", model.dim_products, model.dim_customers)
    lines = month_lines(model.fact_sales)
    trend._process(lines, 0)
    trend._process(lines, 0)  # a replay of the same batch after a restart
    expected = [tuple(r) for r in analysis.monthly_trend(model.fact_sales).collect()]
    assert [tuple(r) for r in trend.current().collect()] == expected
