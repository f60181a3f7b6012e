"""Raw CRM and ERP extracts, read under their declared schemas.

Extracts come as Parquet (``<source_dir>/<name>.parquet``, a file or a folder) or as CSV with a header
row (``<source_dir>/<name>.csv``). Columns bind by position for CSV, as a header-skipping bulk copy
does; nothing is inferred.

CSV values in double quotes may hold commas, line breaks and quotes, the last written twice. An unquoted
empty field is NULL, ``""`` an empty string. A line break inside a value hides where records begin. So an extract
that has one is read a whole file per task; all others are split like any text, however large a file is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BRONZE, SOURCE_TABLES

# Marker that never occurs in the extracts; set as the CSV null token so that a quoted empty field
# stays an empty string while an unquoted empty field is still read as NULL through emptyValue.
_CSV_NULL_TOKEN = "\u0000"

# A line that holds a whole record of two or more fields, each either in quotes or without any.
_CSV_FIELD = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})++"


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def _one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of the CSV files is a record, all ending alike. This reads the files once, in splits."""
    line = F.col("value")
    ends = [F.coalesce(F.every(line.rlike(_CSV_RECORD + end)), F.lit(True)) for end in (r"\z", r"\r\z")]
    return any(spark.read.option("lineSep", "\n").text(path).agg(*ends).first())


def read_extract(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw extract under its declared bronze schema."""
    schema = BRONZE[name]
    path = extract_path(source_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", not _one_record_per_line(spark, path))
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("columnPruning", False)  # or rows with missing or extra fields pass when few columns are read
            .option("enforceSchema", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _CSV_NULL_TOKEN)
            .option("emptyValue", "")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )
    raise ValueError(f"unsupported extract format: {fmt}")


@dataclass(frozen=True)
class Extracts:
    """The six raw extracts of one delivery."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_TABLES}


def read_extracts(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Extracts:
    return Extracts(**{name: read_extract(spark, source_dir, name, fmt) for name in SOURCE_TABLES})
