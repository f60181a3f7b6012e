"""Each plan against its reference SQL, run by DuckDB over the same extracts and star schema."""

import os

import pytest

from starmart import config
from starmart.jobs import SourceModel
from starmart.plans import analysis, checks, dashboard, explore, products, ranking, reports
from starmart.plans.dashboard import with_slice_sql

from .conftest import AS_OF, duck_with_extracts

SLICE = tuple(config.SAVED_SLICER.values())


def _sliced(m):
    return dashboard.slice_sales(m.fact_sales, m.dim_customers, *SLICE)


CASES = {
    "products_bought_together": (
        lambda m: products.products_bought_together(m.extracts.crm_sales_details), products.PRODUCTS_BOUGHT_TOGETHER_SQL,
    ),
    "profile_columns": (lambda m: explore.profile_columns(m.dim_customers), explore.PROFILE_COLUMNS_SQL),
    "distinct_countries": (lambda m: explore.distinct_countries(m.dim_customers), explore.DISTINCT_COUNTRIES_SQL),
    "product_hierarchy": (lambda m: explore.product_hierarchy(m.dim_products), explore.PRODUCT_HIERARCHY_SQL),
    "order_date_range": (lambda m: explore.order_date_range(m.fact_sales), explore.ORDER_DATE_RANGE_SQL),
    "customer_age_range": (lambda m: explore.customer_age_range(m.dim_customers, m.as_of), explore.CUSTOMER_AGE_RANGE_SQL),
    "total_sales": (lambda m: explore.total_sales(m.fact_sales), explore.TOTAL_SALES_SQL),
    "total_items": (lambda m: explore.total_items(m.fact_sales), explore.TOTAL_ITEMS_SQL),
    "avg_price": (lambda m: explore.avg_price(m.fact_sales), explore.AVG_PRICE_SQL),
    "total_orders": (lambda m: explore.total_orders(m.fact_sales), explore.TOTAL_ORDERS_SQL),
    "total_products": (lambda m: explore.total_products(m.dim_products), explore.TOTAL_PRODUCTS_SQL),
    "total_customers": (lambda m: explore.total_customers(m.dim_customers), explore.TOTAL_CUSTOMERS_SQL),
    "ordering_customers": (lambda m: explore.ordering_customers(m.fact_sales), explore.ORDERING_CUSTOMERS_SQL),
    "kpi_snapshot": (lambda m: explore.kpi_snapshot(m.fact_sales, m.dim_products, m.dim_customers), explore.KPI_SNAPSHOT_SQL),
    "customers_by_country": (lambda m: explore.customers_by_country(m.dim_customers), explore.CUSTOMERS_BY_COUNTRY_SQL),
    "customers_by_gender": (lambda m: explore.customers_by_gender(m.dim_customers), explore.CUSTOMERS_BY_GENDER_SQL),
    "products_by_category": (lambda m: explore.products_by_category(m.dim_products), explore.PRODUCTS_BY_CATEGORY_SQL),
    "avg_cost_by_category": (lambda m: explore.avg_cost_by_category(m.dim_products), explore.AVG_COST_BY_CATEGORY_SQL),
    "revenue_by_category": (lambda m: explore.revenue_by_category(m.fact_sales, m.dim_products), explore.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_customer": (lambda m: explore.revenue_by_customer(m.fact_sales, m.dim_customers), explore.REVENUE_BY_CUSTOMER_SQL),
    "quantity_by_country": (lambda m: explore.quantity_by_country(m.fact_sales, m.dim_customers), explore.QUANTITY_BY_COUNTRY_SQL),
    "top_products_matched": (lambda m: ranking.top_products_matched(m.fact_sales, m.dim_products), ranking.TOP_PRODUCTS_MATCHED_SQL),
    "top_products_numbered": (lambda m: ranking.top_products_numbered(m.fact_sales, m.dim_products), ranking.TOP_PRODUCTS_NUMBERED_SQL),
    "bottom_products_matched": (lambda m: ranking.bottom_products_matched(m.fact_sales, m.dim_products), ranking.BOTTOM_PRODUCTS_MATCHED_SQL),
    "top_products": (lambda m: ranking.top_products(m.fact_sales, m.dim_products), ranking.TOP_PRODUCTS_SQL),
    "top_products_with_ties": (lambda m: ranking.top_products_with_ties(m.fact_sales, m.dim_products), ranking.TOP_PRODUCTS_WITH_TIES_SQL),
    "bottom_products": (lambda m: ranking.bottom_products(m.fact_sales, m.dim_products), ranking.BOTTOM_PRODUCTS_SQL),
    "top_customers": (lambda m: ranking.top_customers(m.fact_sales, m.dim_customers), ranking.TOP_CUSTOMERS_SQL),
    "least_active_customers": (lambda m: ranking.least_active_customers(m.fact_sales, m.dim_customers), ranking.LEAST_ACTIVE_CUSTOMERS_SQL),
    "top_products_by_year_country": (
        lambda m: ranking.top_products_by_year_country(m.fact_sales, m.dim_products, m.dim_customers),
        ranking.TOP_PRODUCTS_BY_YEAR_COUNTRY_SQL,
    ),
    "top_products_by_month_country": (
        lambda m: ranking.top_products_by_month_country(m.fact_sales, m.dim_products, m.dim_customers),
        ranking.TOP_PRODUCTS_BY_MONTH_COUNTRY_SQL,
    ),
    "monthly_trend": (lambda m: analysis.monthly_trend(m.fact_sales), analysis.MONTHLY_TREND_SQL),
    "cumulative_sales": (lambda m: analysis.cumulative_sales(m.fact_sales), analysis.CUMULATIVE_SALES_SQL),
    "product_yearly_performance": (
        lambda m: analysis.product_yearly_performance(m.fact_sales, m.dim_products), analysis.PRODUCT_YEARLY_PERFORMANCE_SQL,
    ),
    "category_share": (lambda m: analysis.category_share(m.fact_sales, m.dim_products), analysis.CATEGORY_SHARE_SQL),
    "category_share_by_year": (lambda m: analysis.category_share_by_year(m.fact_sales, m.dim_products), analysis.CATEGORY_SHARE_BY_YEAR_SQL),
    "product_cost_bands": (lambda m: analysis.product_cost_bands(m.dim_products), analysis.PRODUCT_COST_BANDS_SQL),
    "category_share_by_month": (lambda m: analysis.category_share_by_month(m.fact_sales, m.dim_products), analysis.CATEGORY_SHARE_BY_MONTH_SQL),
    "yearly_sales_coverage": (lambda m: analysis.yearly_sales_coverage(m.fact_sales), analysis.YEARLY_SALES_COVERAGE_SQL),
    "sales_by_country_year": (lambda m: analysis.sales_by_country_year(m.fact_sales, m.dim_customers), analysis.SALES_BY_COUNTRY_YEAR_SQL),
    "category_concentration_trend": (
        lambda m: analysis.category_concentration_trend(m.fact_sales, m.dim_products), analysis.CATEGORY_CONCENTRATION_TREND_SQL,
    ),
    "customer_segments": (lambda m: analysis.customer_segments(m.fact_sales), analysis.CUSTOMER_SEGMENTS_SQL),
    "report_customers": (lambda m: reports.report_customers(m.fact_sales, m.dim_customers, m.as_of), reports.REPORT_CUSTOMERS_SQL),
    "report_products": (lambda m: reports.report_products(m.fact_sales, m.dim_products, m.as_of), reports.REPORT_PRODUCTS_SQL),
    "slice_sales": (_sliced, with_slice_sql("SELECT * FROM sliced", *SLICE)),
    "dashboard_kpis": (lambda m: dashboard.dashboard_kpis(_sliced(m)), with_slice_sql(dashboard.DASHBOARD_KPIS_SQL, *SLICE)),
    "dashboard_sales_by_year": (
        lambda m: dashboard.dashboard_sales_by_year(_sliced(m)), with_slice_sql(dashboard.DASHBOARD_SALES_BY_YEAR_SQL, *SLICE),
    ),
    "dashboard_sales_by_category": (
        lambda m: dashboard.dashboard_sales_by_category(_sliced(m), m.dim_products),
        with_slice_sql(dashboard.DASHBOARD_SALES_BY_CATEGORY_SQL, *SLICE),
    ),
    "dashboard_top_products": (
        lambda m: dashboard.dashboard_top_products(_sliced(m), m.dim_products),
        with_slice_sql(dashboard.DASHBOARD_TOP_PRODUCTS_SQL, *SLICE),
    ),
    "check_customer_id": (lambda m: checks.check_customer_id(m.silver.customers), checks.CHECK_CUSTOMER_ID_SQL),
    "check_customer_spaces": (lambda m: checks.check_customer_spaces(m.silver.customers), checks.CHECK_CUSTOMER_SPACES_SQL),
    "domain_gender": (lambda m: checks.domain_gender(m.silver.customers), checks.DOMAIN_GENDER_SQL),
    "domain_marital_status": (lambda m: checks.domain_marital_status(m.silver.customers), checks.DOMAIN_MARITAL_STATUS_SQL),
    "check_product_id": (lambda m: checks.check_product_id(m.silver.products), checks.CHECK_PRODUCT_ID_SQL),
    "check_product_spaces": (lambda m: checks.check_product_spaces(m.silver.products), checks.CHECK_PRODUCT_SPACES_SQL),
    "check_product_cost": (lambda m: checks.check_product_cost(m.silver.products), checks.CHECK_PRODUCT_COST_SQL),
    "domain_product_line": (lambda m: checks.domain_product_line(m.silver.products), checks.DOMAIN_PRODUCT_LINE_SQL),
    "check_int_dates": (lambda m: checks.check_int_dates(m.extracts.crm_sales_details), checks.CHECK_INT_DATES_SQL),
    "check_birthdate_range": (lambda m: checks.check_birthdate_range(m.silver.demographics, m.as_of), checks.CHECK_BIRTHDATE_RANGE_SQL),
    "preview_gender_mapping": (lambda m: checks.preview_gender_mapping(m.silver.demographics), checks.PREVIEW_GENDER_MAPPING_SQL),
    "preview_location_keys": (lambda m: checks.preview_location_keys(m.silver.locations), checks.PREVIEW_LOCATION_KEYS_SQL),
    "domain_country": (lambda m: checks.domain_country(m.silver.locations), checks.DOMAIN_COUNTRY_SQL),
    "domain_maintenance": (lambda m: checks.domain_maintenance(m.silver.categories), checks.DOMAIN_MAINTENANCE_SQL),
    "check_customer_key": (lambda m: checks.check_customer_key(m.dim_customers), checks.CHECK_CUSTOMER_KEY_SQL),
    "check_product_key": (lambda m: checks.check_product_key(m.dim_products), checks.CHECK_PRODUCT_KEY_SQL),
    "check_dimension_natural_keys": (
        lambda m: checks.check_dimension_natural_keys(m.dim_customers, m.dim_products), checks.CHECK_DIMENSION_NATURAL_KEYS_SQL,
    ),
    "check_orphan_facts": (lambda m: checks.check_orphan_facts(m.fact_sales, m.dim_customers, m.dim_products), checks.CHECK_ORPHAN_FACTS_SQL),
}

SILVER_CASES = {
    "check_validity_order": (
        lambda m: checks.check_validity_order(m.silver.products),
        "SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt",
    ),
    "check_sales_date_order": (
        lambda m: checks.check_sales_date_order(m.silver.sales),
        "SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt",
    ),
    "check_category_spaces": (
        lambda m: checks.check_category_spaces(m.silver.categories),
        "SELECT * FROM silver_categories WHERE cat != trim(cat, ' ') OR subcat != trim(subcat, ' ')"
        " OR maintenance != trim(maintenance, ' ')",
    ),
}

STAR = ("dim_customers", "dim_products", "fact_sales")
_models = {}


@pytest.fixture(params=["sf0.001", "odd"])
def model_and_duck(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if folder not in _models:
        model, duck = SourceModel(spark, folder, AS_OF), duck_with_extracts(folder)
        for name in STAR:
            duck.register(name, getattr(model, name).toArrow())
        for name in ("customers", "products", "sales", "demographics", "locations", "categories"):
            duck.register(f"silver_{name}", getattr(model.silver, name).drop("dwh_create_date").toArrow())
        _models[folder] = (model, duck)
    return _models[folder]


def _normalise(rows, cols):
    return sorted((tuple(round(r[c], 9) if isinstance(r[c], float) else r[c] for c in cols) for r in rows), key=repr)


def _compare(spark_df, duck, sql):
    expected = duck.sql(sql.replace("{as_of}", AS_OF.isoformat())).to_arrow_table()
    got = spark_df.toArrow()
    assert got.column_names == expected.column_names
    assert [str(f.type) for f in got.schema] == [str(f.type) for f in expected.schema]
    assert _normalise(got.to_pylist(), got.column_names) == _normalise(expected.to_pylist(), expected.column_names)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, model_and_duck):
    model, duck = model_and_duck
    build, sql = CASES[name]
    _compare(build(model), duck, sql)


@pytest.mark.parametrize("name", sorted(SILVER_CASES))
def test_silver_checks_match_reference_sql_and_keep_one_load_time(name, model_and_duck):
    model, duck = model_and_duck
    build, sql = SILVER_CASES[name]
    df = build(model)
    assert df.select("dwh_create_date").distinct().count() <= 1
    _compare(df.drop("dwh_create_date"), duck, sql)


def test_sorted_results_come_in_reference_order(model_and_duck):
    model, duck = model_and_duck
    for name in ("product_hierarchy", "monthly_trend", "cumulative_sales", "product_yearly_performance", "domain_country"):
        build, sql = CASES[name]
        got = [tuple(r) for r in build(model).collect()]
        expected = [tuple(r) for r in duck.sql(sql.replace("{as_of}", AS_OF.isoformat())).fetchall()]
        assert [tuple(x if not isinstance(x, float) else round(x, 9) for x in r) for r in got] == [
            tuple(x if not isinstance(x, float) else round(x, 9) for x in r) for r in expected
        ], name


def test_star_is_the_same_without_broadcasts(spark, data_root):
    """With broadcasts off every lookup is a shuffle join; the star schema must not change."""
    folder = os.path.join(data_root, "odd")

    def star():
        model = SourceModel(spark, folder, AS_OF)
        return {name: sorted(map(tuple, getattr(model, name).collect()), key=repr) for name in STAR}

    expected = star()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert star() == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
