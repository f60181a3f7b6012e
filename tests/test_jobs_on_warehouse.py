"""Jobs read from a committed warehouse give the same rows as jobs derived from the extracts."""

import datetime as dt
import os
import tempfile

import pytest

from starmart import config, jobs
from starmart.plans.warehouse import Warehouse

from .conftest import AS_OF

NAMES = [
    "silver_products", "dim_customers", "fact_sales", "revenue_by_category", "report_customers",
    "report_products", "slice_sales", "dashboard_kpis", "top_products_by_month_country", "check_int_dates",
    "check_orphan_facts", "cumulative_sales",
]


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, scratch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="jobs-", dir=scratch))
    wh.refresh(small_dir, AS_OF)
    return wh


def _rows(df):
    cols = [c for c in df.columns if c != "dwh_create_date"]
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", NAMES)
def test_job_on_warehouse_equals_job_on_extracts(spark, small_dir, warehouse, name):
    fn = getattr(jobs, name)
    kwargs = {"as_of": AS_OF} if "as_of" in fn.__code__.co_varnames else {}
    on_warehouse = fn(spark, warehouse, **kwargs)
    on_extracts = fn(spark, small_dir, **kwargs)
    assert on_warehouse.columns == on_extracts.columns
    assert _rows(on_warehouse) == _rows(on_extracts)


def test_tables_of_a_model_come_from_one_commit(spark, small_dir, scratch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="model-", dir=scratch))
    wh.load_bronze(small_dir)
    before = wh.snapshot()
    wh.load_bronze(small_dir)
    assert before.table("bronze", "crm_prd_info").inputFiles() != wh.table("bronze", "crm_prd_info").inputFiles()
    assert len({e.run.rpartition("-")[0] for e in before.entries}) == 1


def test_slice_without_filters_is_the_whole_fact(spark, small_dir, warehouse):
    assert jobs.slice_sales(spark, warehouse).count() == jobs.fact_sales(spark, warehouse).count()
    assert 0 < jobs.saved_slice(spark, warehouse).count() < jobs.fact_sales(spark, warehouse).count()


def test_jobs_read_csv_extracts(spark, small_dir, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    for file in os.listdir(small_dir):
        if file.startswith(("crm_", "erp_")):
            spark.read.parquet(f"{small_dir}/{file}").write.csv(f"{folder}/{file.removesuffix('.parquet')}.csv", header=True)
    model = jobs.SourceModel(spark, folder, AS_OF, fmt="csv")
    assert _rows(jobs.revenue_by_category(spark, model)) == _rows(jobs.revenue_by_category(spark, small_dir))


def test_streamed_sales_become_the_silver_table_that_gold_reads(spark, small_dir, scratch):
    root = tempfile.mkdtemp(prefix="adopted-", dir=scratch)
    wh = Warehouse(spark, root)
    wh.load_bronze(small_dir)
    wh.load_silver(["crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"], AS_OF)
    streamed = jobs.stream_sales_ingest(spark, small_dir, root)
    jobs.stream_sales_ingest(spark, small_dir, root)
    assert wh.table("silver", "crm_sales_details").count() == streamed.count() == wh.table("bronze", "crm_sales_details").count()
    wh.build_gold(AS_OF)
    assert wh.table("gold", "fact_sales").count() >= streamed.count()


def test_quality_checks_store_what_they_find_even_if_one_cannot_run(spark, warehouse, monkeypatch):
    found = {r[0]: r[1] for r in jobs.check_warehouse(warehouse, AS_OF).collect()}
    assert list(found) == [check.__name__ for check in jobs.QUALITY_CHECKS] and len(found) == 15
    for check in ("check_orphan_facts", "check_int_dates", "check_product_key"):
        kwargs = {"as_of": AS_OF} if "as_of" in getattr(jobs, check).__code__.co_varnames else {}
        assert _rows(warehouse.table("checks", check)) == _rows(getattr(jobs, check)(spark, warehouse, **kwargs))
        assert spark.table(f"checks.{check}").count() == found[check]
    assert found["check_int_dates"] > 0 == found["check_product_key"]
    assert warehouse.profile_tables().count() == 17

    def check_broken(spark, source):
        raise ValueError("made up for the test")

    monkeypatch.setattr(jobs, "QUALITY_CHECKS", (check_broken, jobs.check_product_id))
    before = warehouse.table("checks", "check_product_id").inputFiles()
    with pytest.raises(ExceptionGroup, match="check_broken"):
        jobs.check_warehouse(warehouse, AS_OF)
    assert warehouse.table("checks", "check_product_id").inputFiles() != before


def test_the_reporting_date_is_the_current_day_unless_given(spark):
    assert config.resolve_as_of(spark) == dt.date.today()
    assert config.resolve_as_of(spark, "2024-02-29") == dt.date(2024, 2, 29)
