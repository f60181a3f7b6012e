"""Declared schemas of every stored table, one StructType per table and layer.

Nothing is inferred: extracts are read and bronze tables are written under these schemas, and a
column whose type differs fails the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Source names of the six extracts, in load order.
SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gender", _S), ("cst_create_date", _D),
    ),
    "crm_prd_info": _struct(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I), ("prd_line", _S),
        ("prd_start_dt", _D), ("prd_end_dt", _D),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _I),
        ("sls_ship_dt", _I), ("sls_due_dt", _I), ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I),
    ),
    "erp_cust_az12": _struct(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_loc_a101": _struct(("cid", _S), ("cntry", _S)),
    "erp_px_cat_g1v2": _struct(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

SILVER = {
    "crm_cust_info": _struct(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gender", _S), ("cst_create_date", _D), ("dwh_create_date", _TS),
    ),
    "crm_prd_info": _struct(
        ("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I), ("prd_line", _S),
        ("prd_start_dt", _D), ("prd_end_dt", _D), ("dwh_create_date", _TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _D),
        ("sls_ship_dt", _D), ("sls_due_dt", _D), ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I),
        ("dwh_create_date", _TS),
    ),
    "erp_cust_az12": _struct(("cid", _S), ("bdate", _D), ("gen", _S), ("dwh_create_date", _TS)),
    "erp_loc_a101": _struct(("cid", _S), ("cntry", _S), ("dwh_create_date", _TS)),
    "erp_px_cat_g1v2": _struct(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S), ("dwh_create_date", _TS)),
}

DIM_CUSTOMERS = _struct(
    ("customer_key", _L), ("customer_id", _L), ("customer_number", _S), ("first_name", _S), ("last_name", _S),
    ("country", _S), ("marital_status", _S), ("gender", _S), ("birthdate", _D), ("create_date", _D),
)

DIM_PRODUCTS = _struct(
    ("product_key", _L), ("product_id", _L), ("product_number", _S), ("product_name", _S), ("category_id", _S),
    ("category", _S), ("subcategory", _S), ("maintenance", _S), ("cost", _I), ("product_line", _S),
    ("start_date", _D),
)

FACT_SALES = _struct(
    ("order_number", _S), ("product_key", _L), ("customer_key", _L), ("order_date", _D), ("shipping_date", _D),
    ("due_date", _D), ("sales_amount", _I), ("quantity", _I), ("price", _I),
)

GOLD = {"dim_customers": DIM_CUSTOMERS, "dim_products": DIM_PRODUCTS, "fact_sales": FACT_SALES}


def columns(schema: T.StructType) -> list[str]:
    return [field.name for field in schema.fields]
