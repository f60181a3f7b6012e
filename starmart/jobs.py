"""Named jobs: each computes one result from the raw extracts in a source folder.

Every job takes ``(spark, source_dir)`` plus optional parameters and returns a lazy DataFrame. The
silver and gold layers are derived on the way, and only as far as the job needs them. Instead of a
folder, the analysis and check jobs also accept a :class:`~starmart.plans.warehouse.Warehouse`, whose
committed tables they then read, or a :class:`SourceModel`, for CSV extracts. Reporting parameters default to the deployment settings in
:mod:`starmart.config`.

Jobs that maintain the stored warehouse (loads, refresh, profiles, streams) live in
:mod:`starmart.plans.warehouse` and :mod:`starmart.streaming`; their job entry points are at the end
of this module.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import config
from .plans import analysis, checks, customers, dashboard, demand, explore, products, ranking, reconcile, reports
from .plans import gold as gd
from .plans.warehouse import Warehouse
from .session import ensure_checkpoint_dir
from .schemas import FACT_SALES, SOURCE_TABLES, columns
from .sources.extracts import Extracts, extract_path, read_extracts
from .streaming.monthly_trend import MonthlyTrendStream
from .streaming.sales_ingest import read_ingested_sales, start_sales_ingest


def default_warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """A warehouse root for ``source_dir`` under the session's shared warehouse folder
    (``spark.sql.warehouse.dir``), one per source folder."""
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    resolved = source_dir.rstrip("/")
    if "://" not in resolved:
        resolved = os.path.abspath(resolved)
    name = os.path.basename(resolved) or "source"
    digest = hashlib.sha1(resolved.encode()).hexdigest()[:10]
    return f"{base}/starmart/{name}-{digest}"


class SourceModel:
    """Silver and gold derived lazily from one source folder, for one reporting date."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=None, load_time: dt.datetime | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.as_of = config.resolve_as_of(spark, as_of)
        self.load_time = load_time
        ensure_checkpoint_dir(spark, default_warehouse_root(spark, source_dir) + "/_checkpoints")

    @cached_property
    def extracts(self):
        return read_extracts(self.spark, self.source_dir, self.fmt)

    @cached_property
    def silver(self) -> gd.Silver:
        return gd.build_silver(self.extracts, self.as_of, self.load_time)

    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return gd.dim_customers(s.customers, s.demographics, s.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gd.dim_products(self.silver.products, self.silver.categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gd.fact_sales(self.silver.sales, self.dim_products, self.dim_customers)


class WarehouseModel:
    """The same layers as SourceModel, read from the tables of a warehouse's latest commit instead of
    being derived from extracts. A commit made meanwhile changes nothing, so no two tables come from
    different runs. The fact keeps its ``order_year`` partition column, so date slices prune."""

    def __init__(self, warehouse: Warehouse, as_of=None):
        self.spark = warehouse.spark
        self.tables = warehouse.snapshot()
        self.as_of = config.resolve_as_of(warehouse.spark, as_of)

    @cached_property
    def extracts(self) -> Extracts:
        return Extracts(**{name: self.tables.table("bronze", name) for name in SOURCE_TABLES})

    @cached_property
    def silver(self) -> gd.Silver:
        return self.tables.silver()

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.tables.table("gold", "dim_customers")

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.tables.table("gold", "dim_products")

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.tables.table("gold", "fact_sales")


def _model(spark, source, as_of=None, load_time=None):
    """A model of ``source``: a folder of extracts, a Warehouse whose committed tables are read, or a
    model already made, which keeps its own date and load time."""
    if isinstance(source, (SourceModel, WarehouseModel)):
        return source
    if isinstance(source, Warehouse):
        return WarehouseModel(source, as_of)
    return SourceModel(spark, source, as_of, load_time)


# Silver
def silver_customers(spark, source_dir, load_time=None):
    """One clean row per CRM customer id: latest row kept, names trimmed, codes decoded."""
    return _model(spark, source_dir, load_time=load_time).silver.customers


def silver_products(spark, source_dir, load_time=None):
    """Every product version with its category id, defaulted cost, decoded line and validity end."""
    return _model(spark, source_dir, load_time=load_time).silver.products


def silver_sales(spark, source_dir, load_time=None):
    """Sales lines with typed dates and repaired amounts and prices; no line dropped."""
    return _model(spark, source_dir, load_time=load_time).silver.sales


def silver_demographics(spark, source_dir, as_of=None, load_time=None):
    """ERP demographics with conformed keys, future birthdates removed and gender decoded."""
    return _model(spark, source_dir, as_of, load_time).silver.demographics


def silver_locations(spark, source_dir, load_time=None):
    """ERP locations with conformed keys and normalised countries."""
    return _model(spark, source_dir, load_time=load_time).silver.locations


def silver_categories(spark, source_dir, load_time=None):
    """The ERP category lookup with a load time."""
    return _model(spark, source_dir, load_time=load_time).silver.categories


# Gold
def dim_customers(spark, source_dir, as_of=None):
    """Customer dimension with a dense surrogate key."""
    return _model(spark, source_dir, as_of).dim_customers


def dim_products(spark, source_dir, as_of=None):
    """Product dimension of current versions with a dense surrogate key."""
    return _model(spark, source_dir, as_of).dim_products


def fact_sales(spark, source_dir, as_of=None):
    """Sales fact keyed by the surrogate keys of the same run's dimensions."""
    return _model(spark, source_dir, as_of).fact_sales.select(*columns(FACT_SALES))


def gender_reconciliation(spark, source_dir, as_of=None):
    """How CRM and ERP gender values combine into the resolved gender."""
    s = _model(spark, source_dir, as_of).silver
    return gd.gender_reconciliation(s.customers, s.demographics)


# Exploration
def profile_columns(spark, source_dir, as_of=None):
    """Position, type and NULL count of every customer-dimension column."""
    return explore.profile_columns(_model(spark, source_dir, as_of).dim_customers)


def distinct_countries(spark, source_dir, as_of=None):
    """The customer country domain."""
    return explore.distinct_countries(_model(spark, source_dir, as_of).dim_customers)


def product_hierarchy(spark, source_dir, as_of=None):
    """Distinct category, subcategory and product name triples, sorted."""
    return explore.product_hierarchy(_model(spark, source_dir, as_of).dim_products)


def order_date_range(spark, source_dir, as_of=None):
    """First and last order dates and the completed years between them."""
    return explore.order_date_range(_model(spark, source_dir, as_of).fact_sales)


def customer_age_range(spark, source_dir, as_of=None):
    """Oldest and youngest birthdates and the ages they give on the reporting date."""
    m = _model(spark, source_dir, as_of)
    return explore.customer_age_range(m.dim_customers, m.as_of)


def total_sales(spark, source_dir, as_of=None):
    """Total revenue."""
    return explore.total_sales(_model(spark, source_dir, as_of).fact_sales)


def total_items(spark, source_dir, as_of=None):
    """Total units sold."""
    return explore.total_items(_model(spark, source_dir, as_of).fact_sales)


def avg_price(spark, source_dir, as_of=None):
    """Unweighted mean line price to two places."""
    return explore.avg_price(_model(spark, source_dir, as_of).fact_sales)


def total_orders(spark, source_dir, as_of=None):
    """Distinct orders."""
    return explore.total_orders(_model(spark, source_dir, as_of).fact_sales)


def total_products(spark, source_dir, as_of=None):
    """Current products."""
    return explore.total_products(_model(spark, source_dir, as_of).dim_products)


def total_customers(spark, source_dir, as_of=None):
    """Customer dimension rows."""
    return explore.total_customers(_model(spark, source_dir, as_of).dim_customers)


def ordering_customers(spark, source_dir, as_of=None):
    """Distinct customers with sales."""
    return explore.ordering_customers(_model(spark, source_dir, as_of).fact_sales)


def kpi_snapshot(spark, source_dir, as_of=None):
    """The seven headline measures as labelled rows."""
    m = _model(spark, source_dir, as_of)
    return explore.kpi_snapshot(m.fact_sales, m.dim_products, m.dim_customers)


def customers_by_country(spark, source_dir, as_of=None):
    """Customers per country, largest first."""
    return explore.customers_by_country(_model(spark, source_dir, as_of).dim_customers)


def customers_by_gender(spark, source_dir, as_of=None):
    """Customers per resolved gender, largest first."""
    return explore.customers_by_gender(_model(spark, source_dir, as_of).dim_customers)


def products_by_category(spark, source_dir, as_of=None):
    """Current products per category, largest first."""
    return explore.products_by_category(_model(spark, source_dir, as_of).dim_products)


def avg_cost_by_category(spark, source_dir, as_of=None):
    """Mean unit cost per category, highest first."""
    return explore.avg_cost_by_category(_model(spark, source_dir, as_of).dim_products)


def revenue_by_category(spark, source_dir, as_of=None):
    """Revenue per category over all sales, largest first."""
    m = _model(spark, source_dir, as_of)
    return explore.revenue_by_category(m.fact_sales, m.dim_products)


def revenue_by_customer(spark, source_dir, as_of=None):
    """Revenue per customer natural id and name, largest first."""
    m = _model(spark, source_dir, as_of)
    return explore.revenue_by_customer(m.fact_sales, m.dim_customers)


def quantity_by_country(spark, source_dir, as_of=None):
    """Units per customer country, largest first."""
    m = _model(spark, source_dir, as_of)
    return explore.quantity_by_country(m.fact_sales, m.dim_customers)


# Rankings
def top_products_matched(spark, source_dir, as_of=None, n=5):
    """Highest-revenue product names among matched sales."""
    m = _model(spark, source_dir, as_of)
    return ranking.top_products_matched(m.fact_sales, m.dim_products, n)


def top_products_numbered(spark, source_dir, as_of=None, n=5):
    """Highest-revenue product names among matched sales, with positions."""
    m = _model(spark, source_dir, as_of)
    return ranking.top_products_numbered(m.fact_sales, m.dim_products, n)


def bottom_products_matched(spark, source_dir, as_of=None, n=5):
    """Lowest-revenue product names among matched sales."""
    m = _model(spark, source_dir, as_of)
    return ranking.bottom_products_matched(m.fact_sales, m.dim_products, n)


def top_products(spark, source_dir, as_of=None, n=5):
    """Highest-revenue product names over all sales; unmatched sales compete as one group."""
    m = _model(spark, source_dir, as_of)
    return ranking.top_products(m.fact_sales, m.dim_products, n)


def top_products_with_ties(spark, source_dir, as_of=None, n=5):
    """Product names ranked n or better, ties sharing a rank."""
    m = _model(spark, source_dir, as_of)
    return ranking.top_products_with_ties(m.fact_sales, m.dim_products, n)


def bottom_products(spark, source_dir, as_of=None, n=5):
    """Lowest-revenue product names over all sales."""
    m = _model(spark, source_dir, as_of)
    return ranking.bottom_products(m.fact_sales, m.dim_products, n)


def top_customers(spark, source_dir, as_of=None, n=10):
    """Biggest spenders; unmatched sales compete as one group."""
    m = _model(spark, source_dir, as_of)
    return ranking.top_customers(m.fact_sales, m.dim_customers, n)


def least_active_customers(spark, source_dir, as_of=None, n=3):
    """Buyers with the fewest distinct orders."""
    m = _model(spark, source_dir, as_of)
    return ranking.least_active_customers(m.fact_sales, m.dim_customers, n)


def top_products_by_year_country(spark, source_dir, as_of=None, n=5):
    """Best-selling product names per order year and customer country, with shared ranks."""
    m = _model(spark, source_dir, as_of)
    return ranking.top_products_by_year_country(m.fact_sales, m.dim_products, m.dim_customers, n)


def top_products_by_month_country(spark, source_dir, as_of=None, n=5):
    """Best-selling product names per calendar month and customer country, with shared ranks."""
    m = _model(spark, source_dir, as_of)
    return ranking.top_products_by_month_country(m.fact_sales, m.dim_products, m.dim_customers, n)


# Trends and segmentation
def monthly_trend(spark, source_dir, as_of=None):
    """Sales, distinct customers and units per calendar month."""
    return analysis.monthly_trend(_model(spark, source_dir, as_of).fact_sales)


def approx_monthly_active_customers(spark, source_dir, as_of=None):
    """Approximate distinct buying customers per calendar month."""
    return analysis.approx_monthly_active_customers(_model(spark, source_dir, as_of).fact_sales)


def cumulative_sales(spark, source_dir, as_of=None):
    """Monthly sales with running total and running mean of monthly mean prices."""
    return analysis.cumulative_sales(_model(spark, source_dir, as_of).fact_sales)


def product_yearly_performance(spark, source_dir, as_of=None):
    """Yearly product sales against the product's mean year and its previous year."""
    m = _model(spark, source_dir, as_of)
    return analysis.product_yearly_performance(m.fact_sales, m.dim_products)


def category_share(spark, source_dir, as_of=None):
    """Each category's share of all revenue."""
    m = _model(spark, source_dir, as_of)
    return analysis.category_share(m.fact_sales, m.dim_products)


def category_share_by_year(spark, source_dir, as_of=None):
    """Each category's share of its year's revenue."""
    m = _model(spark, source_dir, as_of)
    return analysis.category_share_by_year(m.fact_sales, m.dim_products)


def category_share_by_month(spark, source_dir, as_of=None):
    """Each category's share of its month's revenue."""
    m = _model(spark, source_dir, as_of)
    return analysis.category_share_by_month(m.fact_sales, m.dim_products)


def yearly_sales_coverage(spark, source_dir, as_of=None):
    """Yearly sales with the share of the year the data covers and full-year comparisons."""
    return analysis.yearly_sales_coverage(_model(spark, source_dir, as_of).fact_sales)


def sales_by_country_year(spark, source_dir, as_of=None):
    """Revenue, orders, customers and units per order year and customer country."""
    m = _model(spark, source_dir, as_of)
    return analysis.sales_by_country_year(m.fact_sales, m.dim_customers)


def category_concentration_trend(spark, source_dir, as_of=None):
    """Per month the leading category's share and the category concentration index."""
    m = _model(spark, source_dir, as_of)
    return analysis.category_concentration_trend(m.fact_sales, m.dim_products)


def customer_retention(spark, source_dir, as_of=None):
    """Customers per month of their first order who order again in later months."""
    return analysis.customer_retention(_model(spark, source_dir, as_of).fact_sales)


def product_margins(spark, source_dir):
    """Gross margin per product and year, each line at the cost in force on its order date."""
    silver = _model(spark, source_dir).silver
    found = products.product_margins(silver.sales, silver.products)
    return found.withColumn("order_year", F.col("order_year").cast("int"))


def products_bought_together(spark, source_dir):
    """Pairs of products that share orders, and how much more often than by chance."""
    return products.products_bought_together(_model(spark, source_dir).extracts.crm_sales_details)


def _last_quarter(as_of: dt.date) -> dt.date:
    """The first day of the last three complete months before ``as_of``."""
    month = 12 * as_of.year + as_of.month - 1 - 3
    return dt.date(month // 12, month % 12 + 1, 1)


def forecast_demand(spark, source_dir, start=None, as_of=None):
    """Units of each product to expect in the three months from ``start``. By default these are the last complete
    months before the reporting date, so that the forecast can be compared with what was sold."""
    m = _model(spark, source_dir, as_of)
    return demand.forecast_demand(m.silver.sales, start or _last_quarter(m.as_of))


def revenue_drivers(spark, source_dir, first_year=None, last_year=None, as_of=None):
    """Changes in each category's yearly revenue by new and dropped products, units and prices. By default over the last
    six full years before the reporting date."""
    m = _model(spark, source_dir, as_of)
    last_year = last_year or m.as_of.year - 1
    return products.revenue_drivers(m.fact_sales, m.dim_products, first_year or last_year - 5, last_year)


def customer_history(spark, source_dir):
    """Which number, names, marital status and gender each customer had at what time."""
    return customers.customer_history(_model(spark, source_dir).extracts.crm_cust_info)


def predict_repeat_customers(spark, source_dir, start=None, as_of=None):
    """Each customer's chance of ordering in the three months from ``start``, by default the last complete months before
    the reporting date, so that the prediction can be compared with what happened."""
    m = _model(spark, source_dir, as_of)
    return customers.predict_repeat_customers(m.silver.sales, start or _last_quarter(m.as_of))


def reconcile_sales(spark, source_dir, as_of=None):
    """Lines and revenue per order year from the raw extract to the sales fact."""
    m = _model(spark, source_dir, as_of)
    return reconcile.reconcile_sales(m.extracts.crm_sales_details, m.silver.sales, m.fact_sales, m.dim_products, m.dim_customers)


def product_cost_bands(spark, source_dir, as_of=None):
    """Current products per unit-cost band."""
    return analysis.product_cost_bands(_model(spark, source_dir, as_of).dim_products)


def customer_segments(spark, source_dir, as_of=None):
    """Customers per value segment."""
    return analysis.customer_segments(_model(spark, source_dir, as_of).fact_sales)


# Reports
def report_customers(spark, source_dir, as_of=None):
    """The customer report."""
    m = _model(spark, source_dir, as_of)
    return reports.report_customers(m.fact_sales, m.dim_customers, m.as_of)


def report_products(spark, source_dir, as_of=None):
    """The product report."""
    m = _model(spark, source_dir, as_of)
    return reports.report_products(m.fact_sales, m.dim_products, m.as_of)


# Dashboard
def _sliced(m: SourceModel, date_from, date_to, countries) -> DataFrame:
    return dashboard.slice_sales(m.fact_sales, m.dim_customers, date_from, date_to, countries)


def slice_sales(spark, source_dir, as_of=None, date_from=None, date_to=None, countries=None):
    """Fact rows between two order dates of customers in some countries; each filter applies only when given."""
    return _sliced(_model(spark, source_dir, as_of), date_from, date_to, countries)


def dashboard_kpis(spark, source_dir, as_of=None, date_from=None, date_to=None, countries=None):
    """The four KPI cards of the dashboard slice."""
    return dashboard.dashboard_kpis(_sliced(_model(spark, source_dir, as_of), date_from, date_to, countries))


def dashboard_sales_by_year(spark, source_dir, as_of=None, date_from=None, date_to=None, countries=None):
    """Yearly sales of the dashboard slice."""
    return dashboard.dashboard_sales_by_year(_sliced(_model(spark, source_dir, as_of), date_from, date_to, countries))


def dashboard_sales_by_category(spark, source_dir, as_of=None, date_from=None, date_to=None, countries=None):
    """Sales per category of the dashboard slice."""
    m = _model(spark, source_dir, as_of)
    return dashboard.dashboard_sales_by_category(_sliced(m, date_from, date_to, countries), m.dim_products)


def dashboard_top_products(spark, source_dir, as_of=None, date_from=None, date_to=None, countries=None):
    """The ten best-selling product names of the dashboard slice."""
    m = _model(spark, source_dir, as_of)
    return dashboard.dashboard_top_products(_sliced(m, date_from, date_to, countries), m.dim_products)


def saved_slice(spark, source_dir):
    """Fact rows of the dashboard's saved slicer."""
    return slice_sales(spark, source_dir, **config.SAVED_SLICER)


def saved_kpis(spark, source_dir):
    """The four KPI cards under the dashboard's saved slicer."""
    return dashboard_kpis(spark, source_dir, **config.SAVED_SLICER)


def saved_sales_by_year(spark, source_dir):
    """Yearly sales under the dashboard's saved slicer."""
    return dashboard_sales_by_year(spark, source_dir, **config.SAVED_SLICER)


def saved_sales_by_category(spark, source_dir):
    """Sales per category under the dashboard's saved slicer."""
    return dashboard_sales_by_category(spark, source_dir, **config.SAVED_SLICER)


def saved_top_products(spark, source_dir):
    """The ten best-selling product names under the dashboard's saved slicer."""
    return dashboard_top_products(spark, source_dir, **config.SAVED_SLICER)


def approx_dashboard_kpis(spark, source_dir, as_of=None):
    """The KPI cards over all sales with approximate distinct counts."""
    return dashboard.approx_dashboard_kpis(_model(spark, source_dir, as_of).fact_sales)


# Quality checks
def check_customer_id(spark, source_dir):
    """Repeated or NULL customer ids in silver."""
    return checks.check_customer_id(_model(spark, source_dir).silver.customers)


def check_customer_spaces(spark, source_dir):
    """Untrimmed silver customer first names."""
    return checks.check_customer_spaces(_model(spark, source_dir).silver.customers)


def domain_gender(spark, source_dir):
    """Gender values in use in silver customers."""
    return checks.domain_gender(_model(spark, source_dir).silver.customers)


def domain_marital_status(spark, source_dir):
    """Marital status values in use in silver customers."""
    return checks.domain_marital_status(_model(spark, source_dir).silver.customers)


def check_product_id(spark, source_dir):
    """Repeated or NULL product version ids in silver."""
    return checks.check_product_id(_model(spark, source_dir).silver.products)


def check_product_spaces(spark, source_dir):
    """Untrimmed silver product names."""
    return checks.check_product_spaces(_model(spark, source_dir).silver.products)


def check_product_cost(spark, source_dir):
    """Negative or missing silver product costs."""
    return checks.check_product_cost(_model(spark, source_dir).silver.products)


def domain_product_line(spark, source_dir):
    """Product line values in use in silver."""
    return checks.domain_product_line(_model(spark, source_dir).silver.products)


def check_validity_order(spark, source_dir):
    """Silver product versions whose validity ends before it starts."""
    return checks.check_validity_order(_model(spark, source_dir).silver.products)


def check_int_dates(spark, source_dir):
    """Implausible integer ship dates in the raw sales extract."""
    return checks.check_int_dates(_model(spark, source_dir).extracts.crm_sales_details)


def check_sales_date_order(spark, source_dir):
    """Silver sales lines ordered after their ship or due date."""
    return checks.check_sales_date_order(_model(spark, source_dir).silver.sales)


def check_sales_arithmetic(spark, source_dir):
    """Inconsistent silver amounts, quantities and prices with their repair."""
    return checks.check_sales_arithmetic(_model(spark, source_dir).silver.sales)


def check_birthdate_range(spark, source_dir, as_of=None):
    """Implausible silver birthdates."""
    m = _model(spark, source_dir, as_of)
    return checks.check_birthdate_range(m.silver.demographics, m.as_of)


def preview_gender_mapping(spark, source_dir, as_of=None):
    """Distinct silver demographic genders next to their decoding."""
    return checks.preview_gender_mapping(_model(spark, source_dir, as_of).silver.demographics)


def preview_location_keys(spark, source_dir):
    """Silver location keys with hyphens removed."""
    return checks.preview_location_keys(_model(spark, source_dir).silver.locations)


def domain_country(spark, source_dir):
    """Distinct normalised countries of silver locations, sorted."""
    return checks.domain_country(_model(spark, source_dir).silver.locations)


def check_category_spaces(spark, source_dir):
    """Silver category rows with untrimmed text."""
    return checks.check_category_spaces(_model(spark, source_dir).silver.categories)


def domain_maintenance(spark, source_dir):
    """Maintenance flag values in use in silver."""
    return checks.domain_maintenance(_model(spark, source_dir).silver.categories)


def check_customer_key(spark, source_dir, as_of=None):
    """Repeated surrogate keys in the customer dimension."""
    return checks.check_customer_key(_model(spark, source_dir, as_of).dim_customers)


def check_product_key(spark, source_dir, as_of=None):
    """Repeated surrogate keys in the product dimension."""
    return checks.check_product_key(_model(spark, source_dir, as_of).dim_products)


def check_dimension_natural_keys(spark, source_dir, as_of=None):
    """Natural keys repeated in the dimensions."""
    m = _model(spark, source_dir, as_of)
    return checks.check_dimension_natural_keys(m.dim_customers, m.dim_products)


def check_orphan_facts(spark, source_dir, as_of=None):
    """Fact rows lacking a customer or a product."""
    m = _model(spark, source_dir, as_of)
    return checks.check_orphan_facts(m.fact_sales, m.dim_customers, m.dim_products)


#: The checks that have failing rows, as against those that list values for review.
QUALITY_CHECKS = (
    check_customer_id, check_customer_spaces, check_product_id, check_product_spaces, check_product_cost, check_validity_order,
    check_int_dates, check_sales_date_order, check_sales_arithmetic, check_birthdate_range, check_category_spaces, check_customer_key,
    check_product_key, check_orphan_facts, check_dimension_natural_keys,
)


# Stored warehouse
def open_warehouse(spark, source_dir, warehouse_dir=None) -> Warehouse:
    """The warehouse in ``warehouse_dir``, else the one kept for ``source_dir``. The latter's SQL databases
    carry the name of its root (``<root name>_gold``), so warehouses of several folders stay apart."""
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir)
    root = default_warehouse_root(spark, source_dir)
    return Warehouse(spark, root, re.sub(r"[^A-Za-z0-9]", "_", os.path.basename(root)).lower() + "_")


def load_bronze(spark, source_dir, warehouse_dir=None):
    """Load the six extracts into typed bronze tables, replacing the previous ones."""
    return open_warehouse(spark, source_dir, warehouse_dir).load_bronze(source_dir)


def load_csv_extracts(spark, source_dir, warehouse_dir=None):
    """Load the six extracts from CSV files into typed bronze tables and report per stored table its rows, NULLs,
    empty strings and characters, to compare with the source system's own figures."""
    wh = open_warehouse(spark, source_dir, warehouse_dir)
    wh.load_bronze(source_dir, "csv")
    stored = wh.snapshot()
    profiles = [explore.profile_values(stored.table("bronze", n)).select(F.lit(n).alias("table_name"), "*") for n in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, profiles)


def load_silver(spark, source_dir, tables=None, as_of=None, warehouse_dir=None):
    """Reload bronze from the extracts, then clean it into silver (all tables, or ``tables``)."""
    wh = open_warehouse(spark, source_dir, warehouse_dir)
    wh.load_bronze(source_dir)
    return wh.load_silver(tables, as_of)


def build_gold(spark, source_dir, as_of=None, warehouse_dir=None):
    """Reload bronze and silver from the extracts, then build and publish the star and reports."""
    wh = open_warehouse(spark, source_dir, warehouse_dir)
    wh.load_bronze(source_dir)
    wh.load_silver(None, as_of)
    return wh.build_gold(as_of)


def refresh_warehouse(spark, source_dir, as_of=None, warehouse_dir=None):
    """End-to-end refresh published in one commit; resumes an unfinished run of the same input."""
    return open_warehouse(spark, source_dir, warehouse_dir).refresh(source_dir, as_of)


def check_warehouse(warehouse: Warehouse, as_of=None) -> DataFrame:
    """Run all quality checks on one commit's tables: each check's name and number of failing rows. The rows themselves
    are stored as tables of the layer ``checks``."""
    model = WarehouseModel(warehouse, as_of)
    found = warehouse.store_results("checks", {c.__name__: (lambda c=c: c(warehouse.spark, model)) for c in QUALITY_CHECKS})
    return found.select(F.col("table_name").alias("check_name"), F.col("row_count").alias("failing_rows"))


def run_quality_checks(spark, source_dir, as_of=None, warehouse_dir=None):
    """Refresh the warehouse from the extracts and run all quality checks on it."""
    wh = open_warehouse(spark, source_dir, warehouse_dir)
    wh.refresh(source_dir, as_of)
    return check_warehouse(wh, as_of)


def profile_tables(spark, source_dir, as_of=None, warehouse_dir=None):
    """Every table and view of a freshly refreshed warehouse with its kind and row count."""
    wh = open_warehouse(spark, source_dir, warehouse_dir)
    wh.refresh(source_dir, as_of)
    return wh.profile_tables()


def inspect_products(spark, source_dir, warehouse_dir=None):
    """The stored silver product table read back as written (reloading it from the extracts)."""
    wh = open_warehouse(spark, source_dir, warehouse_dir)
    wh.load_bronze(source_dir)
    wh.load_silver(["crm_prd_info"])
    return wh.table("silver", "crm_prd_info")


# Streams
def _sales_glob(source_dir: str) -> str:
    """A pattern that only the sales extract matches; streams take a folder or a pattern, not a file."""
    return extract_path(source_dir, "crm_sales_details")[:-1] + "[t]"


def stream_sales_ingest(spark, source_dir, warehouse_dir=None):
    """Stream the sales extract into the warehouse's silver sales table (exactly once) and read the table."""
    wh = open_warehouse(spark, source_dir, warehouse_dir)
    root = f"{wh.root}/streams/silver_sales"
    query = start_sales_ingest(spark, _sales_glob(source_dir), f"{root}/table", f"{root}/_checkpoint")
    query.awaitTermination()
    wh.adopt("silver", "crm_sales_details", f"{root}/table")
    return read_ingested_sales(spark, f"{root}/table")


def stream_monthly_trend(spark, source_dir, as_of=None, warehouse_dir=None):
    """Stream the sales extract into the continuously maintained monthly trend and read it."""
    base = warehouse_dir or default_warehouse_root(spark, source_dir)
    root = f"{base}/streams/monthly_trend_v{MonthlyTrendStream.LAYOUT_VERSION}"
    m = SourceModel(spark, source_dir, as_of)
    trend = MonthlyTrendStream(spark, root, m.dim_products, m.dim_customers)
    query = trend.start(_sales_glob(source_dir), f"{root}/_checkpoint")
    query.awaitTermination()
    return trend.current()
