"""Totals that must reconcile across jobs, checked on real extracts."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.jobs import SourceModel
from starmart.plans import analysis, dashboard, explore, reports

from .conftest import AS_OF


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def model(request, spark, data_root):
    return SourceModel(spark, os.path.join(data_root, request.param), AS_OF)


def _one(df):
    return df.first()[0]


def test_breakdowns_add_up_to_total_sales(model):
    f, p, c = model.fact_sales, model.dim_products, model.dim_customers
    total = _one(explore.total_sales(f))
    assert _one(explore.revenue_by_category(f, p).agg(F.sum("total_revenue"))) == total
    assert _one(explore.revenue_by_customer(f, c).agg(F.sum("total_revenue"))) == total
    assert _one(analysis.category_share(f, p).select("overall_sales")) == total
    assert _one(dashboard.dashboard_sales_by_year(dashboard.slice_sales(f, c)).agg(F.sum("total_sales"))) == total


def test_running_total_ends_at_dated_sales(model):
    f = model.fact_sales
    dated = _one(f.where("order_date IS NOT NULL").agg(F.sum("sales_amount")))
    last = analysis.cumulative_sales(f).orderBy(F.col("order_month").desc()).first()
    assert last.running_total_sales == dated
    assert _one(reports.report_customers(f, model.dim_customers, AS_OF).agg(F.sum("total_sales"))) == dated
    assert _one(reports.report_products(f, model.dim_products, AS_OF).agg(F.sum("total_sales"))) == dated


def test_every_raw_product_key_keeps_an_open_version(model):
    products = model.silver.products.withColumn("raw_key", F.concat_ws("-", F.translate("cat_id", "_", "-"), "prd_key"))
    open_per_key = products.groupBy("raw_key").agg(F.count_if(F.col("prd_end_dt").isNull()).alias("open"))
    assert open_per_key.where("open = 0").count() == 0


def test_sales_lines_are_conserved(model):
    raw = model.extracts.crm_sales_details.count()
    assert model.silver.sales.count() == raw
    unmatched_or_single = model.fact_sales.count()
    assert unmatched_or_single >= raw  # lines fan out over repeated dimension rows, never vanish


def test_surrogate_keys_are_dense(model):
    for dim, key in ((model.dim_customers, "customer_key"), (model.dim_products, "product_key")):
        stats = dim.agg(F.min(key), F.max(key), F.count(key), F.countDistinct(key)).first()
        assert (stats[0], stats[1], stats[3]) == (1, stats[2], stats[2])
