import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from starmart.plans.warehouse import Warehouse
from starmart.schemas import SOURCE_TABLES

from .conftest import AS_OF, rows


def _copy_source(src, dst, tweak=None):
    os.makedirs(dst, exist_ok=True)
    for name in SOURCE_TABLES:
        table = pq.read_table(f"{src}/{name}.parquet")
        if tweak and name in tweak:
            table = tweak[name](table)
        pq.write_table(table, f"{dst}/{name}.parquet")


@pytest.fixture()
def root(scratch):
    return tempfile.mkdtemp(prefix="wh-", dir=scratch)


def test_bronze_rerun_replaces_and_counts_source_rows(spark, small_dir, root):
    wh = Warehouse(spark, root, database_prefix="t1_")
    first = dict(rows(wh.load_bronze(small_dir)))
    second = dict(rows(wh.load_bronze(small_dir)))
    raw = {n: pq.ParquetFile(f"{small_dir}/{n}.parquet").metadata.num_rows for n in SOURCE_TABLES}
    assert first == second == raw
    assert wh.table("bronze", "crm_sales_details").count() == raw["crm_sales_details"]
    assert spark.table("t1_bronze.crm_cust_info").count() == raw["crm_cust_info"]


def test_overlong_string_fails_load_and_keeps_previous_bronze(spark, small_dir, root, scratch):
    wh = Warehouse(spark, root)
    wh.load_bronze(small_dir)
    before = wh.table("bronze", "crm_cust_info").count()
    bad = tempfile.mkdtemp(prefix="src-", dir=scratch)

    def lengthen(table):
        import pyarrow as pa

        # a made-up first name of 51 characters, one over the limit
        names = table.column("cst_firstname").to_pylist()
        names[0] = "é" * 51
        return table.set_column(table.schema.get_field_index("cst_firstname"), "cst_firstname", pa.array(names))

    _copy_source(small_dir, bad, {"crm_cust_info": lengthen})
    with pytest.raises(Exception, match="longer than 50"):
        wh.load_bronze(bad)
    assert wh.table("bronze", "crm_cust_info").count() == before


def test_bronze_keeps_values_unchanged(spark, small_dir, root):
    wh = Warehouse(spark, root)
    wh.load_bronze(small_dir)
    stored = sorted(map(tuple, wh.table("bronze", "erp_loc_a101").collect()), key=repr)
    source = sorted(map(tuple, spark.read.parquet(f"{small_dir}/erp_loc_a101.parquet").collect()), key=repr)
    assert stored == source


def test_silver_subset_reload_and_one_load_time(spark, small_dir, root):
    wh = Warehouse(spark, root)
    wh.load_bronze(small_dir)
    audit = rows(wh.load_silver(as_of=AS_OF, load_time=dt.datetime(2025, 1, 31, 8, 0)))
    assert [a[0] for a in audit] == list(SOURCE_TABLES)
    assert all(a[2] >= 0 for a in audit)
    from starmart.jobs import SourceModel

    s = SourceModel(spark, small_dir, AS_OF).silver
    expected = [s.customers, s.products, s.sales, s.demographics, s.locations, s.categories]
    assert [a[1] for a in audit] == [df.count() for df in expected]
    stamps = {wh.table("silver", n).select("dwh_create_date").distinct().first()[0] for n in SOURCE_TABLES}
    assert stamps == {dt.datetime(2025, 1, 31, 8, 0)}
    again = rows(wh.load_silver(["crm_prd_info"], as_of=AS_OF, load_time=dt.datetime(2025, 2, 1)))
    assert [a[0] for a in again] == ["crm_prd_info"]
    assert wh.table("silver", "crm_prd_info").first().dwh_create_date == dt.datetime(2025, 2, 1)
    assert wh.table("silver", "crm_cust_info").first().dwh_create_date == dt.datetime(2025, 1, 31, 8, 0)


def test_gold_publishes_consistent_run(spark, small_dir, root):
    wh = Warehouse(spark, root, database_prefix="t2_")
    wh.load_bronze(small_dir)
    wh.load_silver(as_of=AS_OF)
    counts = dict(rows(wh.build_gold(AS_OF)))
    assert set(counts) == {"dim_customers", "dim_products", "fact_sales", "report_customers", "report_products"}
    fact = spark.table("t2_gold.fact_sales")
    assert fact.columns[0] == "order_number" and len(fact.columns) == 9
    assert fact.count() == counts["fact_sales"]
    dims = spark.table("t2_gold.dim_products").select("product_key")
    orphans = fact.where("product_key IS NOT NULL").join(dims, "product_key", "left_anti")
    assert orphans.count() == 0
    rerun = dict(rows(wh.build_gold(AS_OF)))
    assert rerun == counts


class _Stop(Exception):
    pass


def test_refresh_resumes_after_a_stop(spark, small_dir, root, monkeypatch):
    wh = Warehouse(spark, root)
    original = Warehouse._write
    calls = {"n": 0}

    def stopping_write(self, run_id, layer, name, df, *args, **kwargs):
        if layer == "gold" and name == "fact_sales" and calls["n"] == 0:
            calls["n"] += 1
            raise _Stop()
        return original(self, run_id, layer, name, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "_write", stopping_write)
    with pytest.raises(_Stop):
        wh.refresh(small_dir, AS_OF)
    assert wh.current_entries() == []  # nothing published by the stopped run
    written = []

    def counting_write(self, run_id, layer, name, df, *args, **kwargs):
        written.append((layer, name))
        return original(self, run_id, layer, name, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "_write", counting_write)
    resumed = {(l, n): c for l, n, c in rows(wh.refresh(small_dir, AS_OF))}
    assert ("bronze", "crm_sales_details") not in written
    assert ("gold", "fact_sales") in written
    monkeypatch.setattr(Warehouse, "_write", original)
    fresh_root = root + "-fresh"
    fresh = {(l, n): c for l, n, c in rows(Warehouse(spark, fresh_root).refresh(small_dir, AS_OF))}
    assert resumed == fresh
    assert len(fresh) == 17


@pytest.mark.parametrize("replaced", [False, True])
def test_restarted_refresh_is_visible_and_never_reuses_replaced_extracts(spark, small_dir, root, scratch, monkeypatch, replaced):
    source = tempfile.mkdtemp(prefix="src-", dir=scratch)
    _copy_source(small_dir, source)
    wh = Warehouse(spark, root)
    original = Warehouse._write

    def stopping_write(self, run_id, layer, name, df, *args, **kwargs):
        if layer == "silver":
            raise _Stop()
        return original(self, run_id, layer, name, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "_write", stopping_write)
    with pytest.raises(_Stop):
        wh.refresh(source, AS_OF)
    monkeypatch.setattr(Warehouse, "_write", original)
    wh.load_bronze(source)  # a commit later than the start of the stopped run
    if replaced:
        _copy_source(small_dir, source, {"crm_sales_details": lambda t: t.slice(0, 100)})
    wh.refresh(source, AS_OF)
    lines = pq.ParquetFile(f"{source}/crm_sales_details.parquet").metadata.num_rows
    assert wh.table("bronze", "crm_sales_details").count() == wh.table("silver", "crm_sales_details").count() == lines
    assert wh.star().fact_sales.count() >= lines
    assert wh.profile_tables().count() == 17


def _fewer_customers(table):
    import pyarrow.compute as pc

    return table.filter(pc.greater(table.column("cst_id"), 60))


def test_views_switch_together_wherever_a_publish_stops(spark, small_dir, root, scratch, monkeypatch):
    wh = Warehouse(spark, root, database_prefix="v_")
    wh.refresh(small_dir, AS_OF)
    views = [f"v_{e.layer}.{e.table_name}" for e in wh.current_entries()]
    count = lambda: {view: spark.table(view).count() for view in views}
    before = count()
    source = tempfile.mkdtemp(prefix="src-", dir=scratch)
    _copy_source(small_dir, source, {"crm_cust_info": _fewer_customers})  # all surrogate keys move

    def stop(*args, **kwargs):
        raise _Stop()

    for step in ("_gold_entries", "define_views", "_commit"):
        with monkeypatch.context() as patched, pytest.raises(_Stop):
            patched.setattr(Warehouse, step, stop)
            wh.refresh(source, AS_OF)
        assert count() == before

    customers = spark.table("v_gold.dim_customers")  # planned before the switch
    monkeypatch.setattr(Warehouse, "define_views", lambda *args: None)  # the record alone switches them
    wh.refresh(source, AS_OF)
    assert customers.count() == before["v_gold.dim_customers"]
    assert count() == {f"v_{e.layer}.{e.table_name}": e.row_count for e in wh.current_entries()} != before
    orphans = "SELECT * FROM v_gold.fact_sales ANTI JOIN v_gold.dim_customers USING (customer_key) WHERE customer_key IS NOT NULL"
    assert spark.sql(orphans).count() == 0
    joined = spark.sql("SELECT country, sum(sales_amount) FROM v_gold.fact_sales JOIN v_gold.dim_customers USING (customer_key) GROUP BY ALL")
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("PartitionFilters: [isnotnull(run") == 2  # other runs are not read
    assert "ReusedSubquery" in plan  # the run is chosen once for the whole statement


def test_profile_lists_every_layer(spark, small_dir, root):
    wh = Warehouse(spark, root)
    wh.refresh(small_dir, AS_OF)
    profile = rows(wh.profile_tables())
    assert [(p[0]) for p in profile].count("bronze") == 6
    assert [(p[0]) for p in profile].count("silver") == 6
    assert {p[1] for p in profile if p[0] == "gold"} == {
        "dim_customers", "dim_products", "fact_sales", "report_customers", "report_products"
    }


def test_csv_extracts_round_trip(spark, small_dir, scratch):
    from starmart.sources.extracts import read_extract

    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    original = spark.read.parquet(f"{small_dir}/erp_px_cat_g1v2.parquet")
    original.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{folder}/erp_px_cat_g1v2.csv")
    back = read_extract(spark, folder, "erp_px_cat_g1v2", fmt="csv")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)
    assert back.where("maintenance IS NULL").count() == original.where("maintenance IS NULL").count() == 1


def test_csv_keeps_quoted_empty_strings_and_reads_unquoted_empty_as_null(spark, scratch):
    from starmart.sources.extracts import read_extract

    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    os.makedirs(f"{folder}/erp_loc_a101.csv")
    # made-up location rows: a quoted empty country, an unquoted empty one, and padded text
    with open(f"{folder}/erp_loc_a101.csv/part-0.csv", "w") as handle:
        handle.write('CID,CNTRY\r\nCU-1,""\r\nCU-2,\r\nCU-3, DE \r\n')
    got = sorted(map(tuple, read_extract(spark, folder, "erp_loc_a101", fmt="csv").collect()))
    assert got == [("CU-1", ""), ("CU-2", None), ("CU-3", " DE ")]


def test_tables_are_stored_with_strong_compression(spark, small_dir, root):
    wh = Warehouse(spark, root)
    wh.load_bronze(small_dir)
    file = wh.table("bronze", "crm_sales_details").inputFiles()[0].removeprefix("file://")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
