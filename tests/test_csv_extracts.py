"""CSV extracts as source systems write them. All names, places and products are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from starmart import jobs
from starmart.plans.warehouse import Warehouse
from starmart.schemas import BRONZE, SOURCE_TABLES, columns
from starmart.sources.extracts import read_extract


def _written(scratch, name, *files):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    os.makedirs(f"{folder}/{name}.csv")
    for i, text in enumerate(files):
        with open(f"{folder}/{name}.csv/part-{i}.csv", "w", newline="", encoding="utf-8") as handle:
            handle.write(text)
    return folder


def _categories(spark, scratch, *files):
    return sorted(map(tuple, read_extract(spark, _written(scratch, "erp_px_cat_g1v2", *files), "erp_px_cat_g1v2", "csv").collect()), key=repr)


def test_quotes_commas_line_breaks_and_backslashes_survive(spark, scratch):
    rows = _categories(
        spark, scratch,
        'ID,CAT,SUBCAT,MAINTENANCE\n'
        'A,"say ""hi"" now","one, ""two""","line\nbreak"\n'
        'B,"ends in \\", back\\slash ,"""quoted"""\n'
        'C,"",,"two\r\nbreaks\n\n"\n'
        'C,"",,"two\r\nbreaks\n\n"\n',
        'ID,CAT,SUBCAT,MAINTENANCE\nD,Émile, "x",""""\n',
    )
    c = ("C", "", None, "two\r\nbreaks\n\n")
    assert rows == sorted([
        ("A", 'say "hi" now', 'one, "two"', "line\nbreak"), ("B", "ends in \\", " back\\slash ", '"quoted"'), c, c, ("D", "Émile", ' "x"', '"'),
    ], key=repr)


def test_records_may_end_in_carriage_return_and_line_feed(spark, scratch):
    assert _categories(spark, scratch, 'I,C,S,M\r\nA,"x\ny",z,\r\nB,,"",No\r\n') == [("A", "x\ny", "z", None), ("B", None, "", "No")]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_large_file_is_read_by_several_tasks(spark, scratch, end):
    expected = [(f"CU-{i}", 'say "a, b"' if i % 2 else None if i % 3 else "") for i in range(2000)]
    text = {'say "a, b"': '"say ""a, b"""', None: "", "": '""'}
    folder = _written(scratch, "erp_loc_a101", "".join([f"CID,CNTRY{end}", *[f"{cid},{text[country]}{end}" for cid, country in expected]]))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "8k")
    try:
        found = read_extract(spark, folder, "erp_loc_a101", "csv")
        assert found.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    finally:
        spark.conf.set(size, before)


@pytest.mark.parametrize("bad", [
    "CU-2", "CU-2,DE,1", '"CU-2,DE', "CU-2," + "x" * 51,
], ids=["missing field", "extra field", "open quote", "too long"])
def test_a_malformed_row_fails_the_load_and_keeps_the_tables(spark, small_dir, scratch, bad):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch), "csv_")
    wh.load_bronze(small_dir)
    before = wh.table("bronze", "erp_loc_a101").count()
    folder = _written(scratch, "erp_loc_a101", f"CID,CNTRY\nCU-1,DE\n{bad}\nCU-3,FR\n")
    for name in SOURCE_TABLES:
        if name != "erp_loc_a101":
            os.makedirs(f"{folder}/{name}.csv")
            with open(f"{folder}/{name}.csv/part-0.csv", "w") as handle:
                handle.write(",".join(columns(BRONZE[name])) + "\n")
    with pytest.raises(Exception):
        wh.load_bronze(folder, "csv")
    assert wh.table("bronze", "erp_loc_a101").count() == before == spark.table("csv_bronze.erp_loc_a101").count()


@pytest.mark.parametrize("row", ["1,CC-SS-1,x,1.5,R,2024-01-01,", "1,CC-SS-1,x,,R,2024-02-30,", "one,CC-SS-1,x,,R,,"])
def test_a_value_that_does_not_fit_its_type_fails(spark, scratch, row):
    folder = _written(scratch, "crm_prd_info", f"a,b,c,d,e,f,g\n{row}\n")
    with pytest.raises(Exception):
        read_extract(spark, folder, "crm_prd_info", "csv").collect()


def test_missing_fields_are_noticed_whatever_is_read(spark, scratch):
    folder = _written(scratch, "erp_loc_a101", "CID,CNTRY\nCU-1,DE\nCU-2\n")
    with pytest.raises(Exception):
        read_extract(spark, folder, "erp_loc_a101", "csv").select("cid").collect()


def test_load_reports_what_is_stored(spark, scratch):
    folder = _written(scratch, "crm_prd_info", 'a,b,c,d,e,f,g\n1,CC-SS-1,"Helm ""Ü""\n",7,R,2024-01-05,\n2,CC-SS-2,"",,,,\n')
    for name in SOURCE_TABLES:
        if name != "crm_prd_info":
            os.makedirs(f"{folder}/{name}.csv")
            with open(f"{folder}/{name}.csv/part-0.csv", "w") as handle:
                handle.write(",".join(columns(BRONZE[name])) + "\n")
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    found = {r[0]: tuple(r[1:]) for r in jobs.load_csv_extracts(spark, folder, root).collect()}
    assert found == {name: (0, 0, 0, 0) for name in SOURCE_TABLES} | {"crm_prd_info": (2, 5, 1, 24)}
    assert Warehouse(spark, root).table("bronze", "crm_prd_info").first()["prd_start_dt"] == dt.date(2024, 1, 5)
