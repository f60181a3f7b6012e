"""Physical-plan properties that matter at scale."""

import io
import tempfile
from contextlib import redirect_stdout

import pytest

from starmart import config
from starmart.plans import analysis, checks, dashboard, explore, ranking, reports
from starmart.plans.warehouse import Warehouse

from .conftest import AS_OF


def plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def star(spark, small_dir, scratch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="plans-", dir=scratch))
    wh.refresh(small_dir, AS_OF)
    return wh.star()


def _all(star):
    f, p, c = star.fact_sales, star.dim_products, star.dim_customers
    sliced = dashboard.slice_sales(f, c, **config.SAVED_SLICER)
    return {
        "slice": sliced,
        "kpis": dashboard.dashboard_kpis(sliced),
        "revenue_by_category": explore.revenue_by_category(f, p),
        "kpi_snapshot": explore.kpi_snapshot(f, p, c),
        "report_customers": reports.report_customers(f, c, AS_OF),
        "report_products": reports.report_products(f, p, AS_OF),
        "cumulative_sales": analysis.cumulative_sales(f),
        "product_yearly_performance": analysis.product_yearly_performance(f, p),
        "top_products_with_ties": ranking.top_products_with_ties(f, p),
        "top_products_by_year_country": ranking.top_products_by_year_country(f, p, c),
        "top_customers": ranking.top_customers(f, c),
        "orphans": checks.check_orphan_facts(f, c, p),
    }


def test_no_python_and_no_cross_joins(star):
    for name, df in _all(star).items():
        text = plan(df)
        for forbidden in ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in text, (name, forbidden)


def test_slice_prunes_years_and_pushes_dates(star):
    text = plan(_all(star)["slice"])
    assert "PartitionFilters: [isnotnull(order_year" in text
    assert "GreaterThanOrEqual(order_date,2022-01-01)" in text
    assert "LessThanOrEqual(order_date,2022-12-31)" in text
    assert "LeftSemi" in text


def test_scans_read_only_needed_columns(star):
    text = plan(analysis.monthly_trend(star.fact_sales))
    assert "ReadSchema: struct<customer_key:bigint,order_date:date,sales_amount:int,quantity:int>" in text


def test_headline_measures_read_each_table_once(star):
    df = explore.kpi_snapshot(star.fact_sales, star.dim_products, star.dim_customers)
    assert plan(df).count("\n(1) Scan parquet") == 1 and plan(df).count(") Scan parquet") == 3
    assert [row["measure_name"] for row in df.collect()] == list(explore.KPI_LABELS)


def test_rank_filters_are_pushed_below_the_shuffle(star):
    assert plan(_all(star)["top_products_with_ties"]).count("WindowGroupLimit") >= 2
    assert "TakeOrderedAndProject" in plan(_all(star)["top_customers"])


def test_breakdowns_aggregate_before_joining_dimensions(star):
    text = plan(_all(star)["revenue_by_category"])
    join_at = text.index("BroadcastHashJoin")
    assert "HashAggregate" in text[join_at:]  # the fact side is aggregated below the join
    assert "ReadSchema: struct<product_key:bigint,sales_amount:int>" in text


def test_dimensions_use_no_global_row_number(spark, small_dir):
    from starmart.jobs import SourceModel

    model = SourceModel(spark, small_dir, AS_OF)
    for df in (model.dim_customers, model.dim_products):
        assert "row_number" not in plan(df)
    # validity ends: the lead runs per (product key, sort partition), not per product key
    assert "__part" in plan(model.silver.products)


def test_fact_reads_the_sales_lines_once_without_broadcasts(spark, small_dir):
    from starmart.jobs import SourceModel

    model = SourceModel(spark, small_dir, AS_OF)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(model.fact_sales)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len([line for line in text.splitlines() if line.startswith("Location") and "crm_sales_details" in line]) == 1


def test_reports_do_not_multiply_lines_to_count_distinct_values(star):
    for name in ("report_customers", "report_products"):
        assert "Expand" not in plan(_all(star)[name]), name


def test_orphan_check_does_not_move_the_sales_lines(spark, star):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(_all(star)["orphans"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in text and "hashpartitioning" not in text


@pytest.mark.parametrize("most", [0, 10])
def test_orphans_lack_a_key_or_its_dimension_row(star, monkeypatch, most):
    monkeypatch.setattr(checks, "BROADCAST_KEYS", most)
    customers, products = star.dim_customers.where("customer_key > 3"), star.dim_products.where("product_key != 5")
    found = checks.check_orphan_facts(star.fact_sales, customers, products)
    expected = star.fact_sales.where("customer_key IS NULL OR customer_key <= 3 OR product_key IS NULL OR product_key = 5")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, expected.select(*found.columns).collect()), key=repr)


def test_pairs_for_distinct_counts_are_dealt_out_before_they_are_collected(star):
    for name in ("report_customers", "report_products"):
        assert plan(_all(star)[name]).count("REPARTITION_BY_COL") == 2, name
