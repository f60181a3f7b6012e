"""The stored warehouse: bronze, silver and gold tables under one shared root folder.

Layout::

    <root>/tables/<layer>/<table>/run=<run_id>-<attempt>/   Parquet files of one table written by one run
    <root>/runs/<run_id>/_done/step=<layer.table>/     marker written after a table is complete
    <root>/_pending/run_id=<run_id>/                   runs started, with their source and as-of date
    <root>/_commits/run_id=<commit_id>/                one record per publish: the full table map

Every write goes to a new folder, so a failed or stopped job never touches what readers see.
Publishing is one small commit record naming, for every layer, the folder of each table; readers
follow the latest commit. A load replaces a layer by committing new folders, never by appending. Old
run folders are left in place for the operator's retention policy.

SQL views never name a run. Each reads the folder of all runs of its table and picks the one of the latest
commit, as a partition, by a subquery that is the same in every view. So the commit record switches all views
at once, and Spark runs the subquery once for a statement that joins several of them.

One job at a time writes to a warehouse root: a commit record is the previous map with the job's
tables replaced, so two loads committing at the same moment would not see each other's tables.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..schemas import BRONZE, GOLD, SILVER, SOURCE_TABLES, columns
from ..sources.extracts import extract_path, read_extract
from ..session import ensure_checkpoint_dir
from . import gold as gd
from . import reports
from . import silver as sv

LAYERS = ("bronze", "silver", "gold")
REPORTS = ("report_customers", "report_products")
GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales", *REPORTS)

_ENTRY = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)
# A commit's rows also carry its whole table map, from ``<layer>.<table>`` to the table's run.
_COMMIT = T.StructType([*_ENTRY.fields, T.StructField("runs", T.MapType(T.StringType(), T.StringType()))])


@dataclass(frozen=True)
class Entry:
    layer: str
    table_name: str
    table_type: str
    path: str
    row_count: int
    seconds: float

    @property
    def run(self) -> str:
        """The table's run partition, or its whole path if it lies elsewhere."""
        return self.path.rpartition("/run=")[2]


def _run_concurrently(tasks: Sequence[Callable]) -> list:
    """Run independent driver-side steps (each submits its own Spark jobs) on threads, so small jobs
    overlap instead of queueing; results keep the order of ``tasks`` and the first error is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(len(tasks), 8)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent drivers."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def guard_string_lengths(df: DataFrame, max_chars: int = config.MAX_STRING_CHARS) -> DataFrame:
    """Fail the job on any string longer than ``max_chars`` characters; values pass unchanged."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            too_long = F.length(c) > max_chars
            message = F.concat(F.lit(f"{field.name} longer than {max_chars} characters: "), F.substring(c, 1, 60))
            c = F.when(too_long, F.raise_error(message)).otherwise(c)
        out.append(c.cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_entry(spark: SparkSession, e: Entry) -> DataFrame:
    if e.layer == "bronze":
        return spark.read.schema(BRONZE[e.table_name]).parquet(e.path)
    if e.layer == "silver":
        return spark.read.schema(SILVER[e.table_name]).parquet(e.path)
    return spark.read.parquet(e.path)


@dataclass(frozen=True)
class Snapshot:
    """The tables of one commit."""

    spark: SparkSession
    entries: Sequence[Entry]

    def table(self, layer: str, name: str) -> DataFrame:
        for e in self.entries:
            if e.layer == layer and e.table_name == name:
                return read_entry(self.spark, e)
        raise LookupError(f"no committed {layer} table {name}")

    def silver(self) -> gd.Silver:
        return silver_tables(lambda name: self.table("silver", name))

    def star(self) -> gd.Star:
        return gd.Star(self.table("gold", "dim_customers"), self.table("gold", "dim_products"), self.table("gold", "fact_sales"))


def silver_tables(read: Callable[[str], DataFrame]) -> gd.Silver:
    """The silver layer, each table from ``read`` by its name."""
    return gd.Silver(
        customers=read("crm_cust_info"),
        products=read("crm_prd_info"),
        sales=read("crm_sales_details"),
        demographics=read("erp_cust_az12"),
        locations=read("erp_loc_a101"),
        categories=read("erp_px_cat_g1v2"),
    )


class Warehouse:
    """Bronze, silver and gold tables of one warehouse root, with atomic publishing."""

    _PENDING = T.StructType(
        [T.StructField("source_dir", T.StringType()), T.StructField("as_of", T.DateType()),
         T.StructField("load_time", T.TimestampNTZType()), T.StructField("extracts", T.LongType())]
    )

    def __init__(self, spark: SparkSession, root: str, database_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database_prefix = database_prefix
        ensure_checkpoint_dir(spark, f"{self.root}/_checkpoints")
        self._seed(f"{self.root}/_commits/run_id=0-seed", _COMMIT)
        self._seed(f"{self.root}/_pending/run_id=0-seed", self._PENDING)

    def _seed(self, path: str, schema: T.StructType) -> None:
        """Create an empty, schema-only dataset once, so the log folders can always be read."""
        self.spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(path)

    # ---- commit log -------------------------------------------------------------------------
    def _read_or_none(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            df = reader.parquet(path)
            df.schema  # resolves the path
            return df
        except AnalysisException:
            return None

    def current_entries(self) -> list[Entry]:
        """The table map of the latest commit; empty before the first one."""
        commits = self._read_or_none(f"{self.root}/_commits")
        if commits is None or "run_id" not in commits.columns:
            return []
        latest = commits.agg(F.max("run_id")).first()[0]
        if latest is None:
            return []
        rows = commits.where(F.col("run_id") == latest).drop("run_id").collect()
        return [Entry(**{f: r[f] for f in _ENTRY.fieldNames()}) for r in rows]

    def _commit(self, run_id: str, entries: Iterable[Entry]) -> None:
        entries = list(entries)
        runs = {f"{e.layer}.{e.table_name}": e.run for e in entries}
        rows = [(*(getattr(e, f) for f in _ENTRY.fieldNames()), runs) for e in entries]
        (
            self.spark.createDataFrame(rows, _COMMIT)
            .coalesce(1)
            .write.mode("errorifexists")
            .parquet(f"{self.root}/_commits/run_id={run_id}")
        )

    def _merge(self, replaced: Sequence[Entry]) -> list[Entry]:
        keep = {(e.layer, e.table_name) for e in replaced}
        return [e for e in self.current_entries() if (e.layer, e.table_name) not in keep] + list(replaced)

    def publish(self, run_id: str, entries: Sequence[Entry]) -> list[Entry]:
        """Commit ``entries`` over the current map in one record, which also switches all SQL views."""
        merged = self._merge(entries)
        known = self.spark.catalog.tableExists
        self.define_views([e for e in merged if e in entries or not known(f"{self.database(e.layer)}.{e.table_name}")])
        self._commit(run_id, merged)
        return merged

    def database(self, layer: str) -> str:
        return f"{self.database_prefix}{layer}"

    def define_views(self, entries: Sequence[Entry]) -> None:
        """Define the views ``<layer>.<table>`` of ``entries``. Until these are committed, the views show the
        tables of the latest commit, and a view of a new table is empty."""
        for layer in {e.layer for e in entries}:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        before = {(e.layer, e.table_name): e for e in self.current_entries()}
        quoted = lambda path: path.replace("`", "``")

        def create(e: Entry) -> None:
            cols = ", ".join(f"`{c}`" for c in self._columns(e))
            run = f"(SELECT max_by(runs, run_id) FROM parquet.`{quoted(self.root)}/_commits`)['{e.layer}.{e.table_name}']"
            both = {x.path for x in (e, before.get((e.layer, e.table_name))) if x}
            parts = [f"SELECT {cols} FROM parquet.`{quoted(path)}` WHERE {run} = '{path}'"
                     for path in sorted(both) if "/run=" not in path]  # kept elsewhere, by a stream
            if len(parts) < len(both):
                parts.append(f"SELECT {cols} FROM parquet.`{quoted(self._folder(e.layer, e.table_name))}` WHERE run = {run}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database(e.layer)}.{e.table_name} AS {' UNION ALL '.join(parts)}")

        _run_concurrently([lambda e=e: create(e) for e in entries])

    def _folder(self, layer: str, name: str) -> str:
        return f"{self.root}/tables/{layer}/{name}"

    def _columns(self, e: Entry) -> list[str]:
        layer, table = e.layer, e.table_name
        if layer not in LAYERS:
            return read_entry(self.spark, e).columns
        if layer == "bronze":
            return columns(BRONZE[table])
        if layer == "silver":
            return columns(SILVER[table])
        if table in GOLD:
            return columns(GOLD[table])
        return list(REPORT_COLUMNS[table])

    # ---- reading ----------------------------------------------------------------------------
    def snapshot(self) -> Snapshot:
        """The tables of the latest commit, unchanged by later ones."""
        return Snapshot(self.spark, self.current_entries())

    def table(self, layer: str, name: str) -> DataFrame:
        """A committed table, read under its declared schema (the fact keeps its ``order_year``)."""
        return self.snapshot().table(layer, name)

    def silver(self) -> gd.Silver:
        return self.snapshot().silver()

    def star(self) -> gd.Star:
        return self.snapshot().star()

    def adopt(self, layer: str, name: str, path: str) -> None:
        """Publish the folder that a stream appends to as a table, unless it is published already. What
        the stream appends later needs no further commit."""
        if any((e.layer, e.table_name, e.path) == (layer, name, path) for e in self.current_entries()):
            return
        started = time.perf_counter()
        table = Entry(layer, name, "BASE TABLE", path, 0, 0.0)
        rows = read_entry(self.spark, table).count()
        self.publish(new_run_id(), [replace(table, row_count=rows, seconds=time.perf_counter() - started)])

    # ---- writing ----------------------------------------------------------------------------
    def _write(self, run_id: str, layer: str, name: str, df: DataFrame, table_type: str = "BASE TABLE",
               partition_by: Sequence[str] = ()) -> Entry:
        """Write one table to a fresh folder of the run, counting rows during the same pass."""
        path = f"{self._folder(layer, name)}/run={run_id}-{uuid.uuid4().hex[:8]}"
        observed = Observation(f"{layer}_{name}_{uuid.uuid4().hex[:8]}")
        started = time.perf_counter()
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        seconds = time.perf_counter() - started
        entry = Entry(layer, name, table_type, path, int(observed.get["rows"]), float(seconds))
        self._mark_done(run_id, entry)
        return entry

    def _write_all(self, run_id: str, specs: Sequence[tuple], done: dict) -> list[Entry]:
        """Write independent tables concurrently; ``specs`` holds (layer, name, build, table_type,
        partition_by). Tables already in ``done`` are reused. Returns entries in ``specs`` order."""

        def one(spec):
            layer, name, build, table_type, partition_by = spec
            if (layer, name) in done:
                return done[(layer, name)]
            return self._write(run_id, layer, name, build(), table_type, partition_by)

        return _run_concurrently([lambda spec=spec: one(spec) for spec in specs])

    def _mark_done(self, run_id: str, entry: Entry) -> None:
        row = [tuple(getattr(entry, f) for f in _ENTRY.fieldNames())]
        step = f"{entry.layer}.{entry.table_name}"
        self.spark.createDataFrame(row, _ENTRY).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/runs/{run_id}/_done/step={step}-{uuid.uuid4().hex[:8]}"
        )

    def _done_steps(self, run_id: str) -> dict[tuple[str, str], Entry]:
        done = self._read_or_none(f"{self.root}/runs/{run_id}/_done")
        if done is None or "layer" not in done.columns:
            return {}
        entries = {}
        for r in done.drop("step").collect():
            e = Entry(**{f: r[f] for f in _ENTRY.fieldNames()})
            entries[(e.layer, e.table_name)] = e
        return entries

    # ---- the loads --------------------------------------------------------------------------
    def _bronze_entries(self, run_id: str, source_dir: str, fmt: str, done: dict) -> list[Entry]:
        specs = [
            ("bronze", name, lambda n=name: guard_string_lengths(read_extract(self.spark, source_dir, n, fmt)), "BASE TABLE", ())
            for name in SOURCE_TABLES
        ]
        return self._write_all(run_id, specs, done)

    def load_bronze(self, source_dir: str, fmt: str = "parquet") -> DataFrame:
        """Load the six extracts as typed bronze tables and publish them together.

        Values are stored unchanged; a string over the length limit fails the load before anything is
        published, so readers keep the previous bronze tables.
        """
        run_id = new_run_id()
        entries = self._bronze_entries(run_id, source_dir, fmt, {})
        self.publish(run_id, entries)
        return self._audit(entries, with_seconds=False)

    def _silver_frames(
        self, bronze: dict[str, Callable[[], DataFrame]], as_of: dt.date, load_time: dt.datetime
    ) -> dict[str, Callable[[], DataFrame]]:
        """Builders of the six silver tables from builders of the bronze tables."""
        return {
            "crm_cust_info": lambda: sv.silver_customers(bronze["crm_cust_info"](), load_time),
            "crm_prd_info": lambda: sv.silver_products(bronze["crm_prd_info"](), load_time),
            "crm_sales_details": lambda: sv.silver_sales(bronze["crm_sales_details"](), load_time),
            "erp_cust_az12": lambda: sv.silver_demographics(bronze["erp_cust_az12"](), as_of, load_time),
            "erp_loc_a101": lambda: sv.silver_locations(bronze["erp_loc_a101"](), load_time),
            "erp_px_cat_g1v2": lambda: sv.silver_categories(bronze["erp_px_cat_g1v2"](), load_time),
        }

    def _silver_entries(self, run_id: str, bronze: dict[str, Callable[[], DataFrame]], tables: Sequence[str], as_of: dt.date,
                        load_time: dt.datetime, done: dict) -> list[Entry]:
        frames = self._silver_frames(bronze, as_of, load_time)
        return self._write_all(run_id, [("silver", name, frames[name], "BASE TABLE", ()) for name in tables], done)

    def load_silver(self, tables: Sequence[str] | None = None, as_of=None, load_time: dt.datetime | None = None) -> DataFrame:
        """Clean the committed bronze tables into silver, stamping one load time on every row.

        ``tables`` names a subset to reload; the other silver tables stay as they were. The new tables
        become visible together. Returns the audit: table, rows stored and seconds of each step.
        """
        as_of = config.resolve_as_of(self.spark, as_of)
        load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        tables = list(SOURCE_TABLES if tables is None else tables)
        unknown = set(tables) - set(SOURCE_TABLES)
        if unknown:
            raise ValueError(f"unknown silver tables: {sorted(unknown)}")
        committed = self.snapshot()
        bronze = {name: (lambda n=name: committed.table("bronze", n)) for name in SOURCE_TABLES}
        run_id = new_run_id()
        entries = self._silver_entries(run_id, bronze, tables, as_of, load_time, {})
        self.publish(run_id, entries)
        return self._audit(entries, with_seconds=True)

    def _gold_entries(self, run_id: str, silver: gd.Silver, as_of: dt.date, done: dict) -> list[Entry]:
        out: dict[str, Entry] = {}
        dims = self._write_all(
            run_id,
            [
                ("gold", "dim_customers", lambda: gd.dim_customers(silver.customers, silver.demographics, silver.locations),
                 "BASE TABLE", ()),
                ("gold", "dim_products", lambda: gd.dim_products(silver.products, silver.categories), "BASE TABLE", ()),
            ],
            done,
        )
        out["dim_customers"], out["dim_products"] = dims
        customers = read_entry(self.spark, out["dim_customers"])
        products = read_entry(self.spark, out["dim_products"])
        if ("gold", "fact_sales") in done:
            out["fact_sales"] = done[("gold", "fact_sales")]
        else:
            fact = gd.fact_sales(silver.sales, products, customers)
            fact = fact.withColumn("order_year", F.year("order_date")).sortWithinPartitions("order_year", "order_date")
            out["fact_sales"] = self._write(run_id, "gold", "fact_sales", fact, partition_by=["order_year"])
        fact = read_entry(self.spark, out["fact_sales"]).select(*columns(GOLD["fact_sales"]))
        out["report_customers"], out["report_products"] = self._write_all(
            run_id,
            [
                ("gold", "report_customers", lambda: reports.report_customers(fact, customers, as_of), "MATERIALIZED VIEW", ()),
                ("gold", "report_products", lambda: reports.report_products(fact, products, as_of), "MATERIALIZED VIEW", ()),
            ],
            done,
        )
        return [out[n] for n in GOLD_OBJECTS]

    def build_gold(self, as_of=None) -> DataFrame:
        """Build the star schema and both reports from the committed silver tables and publish all
        five objects in one commit, so a fact never meets dimensions of another run."""
        as_of = config.resolve_as_of(self.spark, as_of)
        run_id = new_run_id()
        entries = self._gold_entries(run_id, self.silver(), as_of, {})
        self.publish(run_id, entries)
        return self._audit(entries, with_seconds=False)

    def store_results(self, layer: str, results: dict[str, Callable[[], DataFrame]]) -> DataFrame:
        """Store each result as a table of ``layer``, replacing that of an earlier call, and return its name and rows.

        ``layer`` is one of the caller's, beside bronze, silver and gold. A result that cannot be computed keeps none of
        the others from being stored; its error is raised once they are published.
        """
        run_id, failed = new_run_id(), {}

        def one(name: str) -> Entry | None:
            try:
                return self._write(run_id, layer, name, results[name]())
            except Exception as error:
                failed[name] = error

        entries = [e for e in _run_concurrently([lambda n=name: one(n) for name in results]) if e]
        if entries:
            self.publish(run_id, entries)
        if failed:
            raise ExceptionGroup(f"could not be computed: {', '.join(failed)}", list(failed.values()))
        return self._audit(entries, with_seconds=False)

    # ---- end to end -------------------------------------------------------------------------

    def _extracts_mark(self, source_dir: str, fmt: str) -> int:
        """A number that changes with the names, sizes and modification times of the extracts' files."""
        paths = [extract_path(source_dir, name, fmt) for name in SOURCE_TABLES]
        files = self.spark.read.format("binaryFile").load(paths)
        return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]

    def _resume_or_start(self, source_dir: str, as_of: dt.date, fmt: str) -> tuple[str, dt.datetime, bool]:
        """The unfinished refresh of the same, unchanged extracts and date, if any; else a new run. The
        flag tells whether the run is resumed."""
        extracts = self._extracts_mark(source_dir, fmt)
        pending = self._read_or_none(f"{self.root}/_pending", self._PENDING)
        committed = self._read_or_none(f"{self.root}/_commits")
        if pending is not None and "run_id" in pending.columns:
            candidates = pending.where((F.col("source_dir") == source_dir) & (F.col("as_of") == F.lit(as_of)) & (F.col("extracts") == extracts))
            if committed is not None and "run_id" in committed.columns:
                run = F.regexp_extract("path", "/run=(.*)-[^-]*$", 1)
                finished = committed.where("layer = 'gold'").select(run.alias("run_id")).distinct()
                candidates = candidates.join(finished, "run_id", "left_anti")
            last = candidates.orderBy(F.col("run_id").desc()).first()
            if last is not None:
                return last["run_id"], last["load_time"], True
        run_id = new_run_id()
        load_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self.spark.createDataFrame([(source_dir, as_of, load_time, extracts)], self._PENDING).coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{self.root}/_pending/run_id={run_id}")
        return run_id, load_time, False

    def refresh(self, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
        """Bronze, silver and gold from the extracts in ``source_dir``, published in one commit.

        Until the commit, readers see the previous complete refresh in every layer. Started again
        after a stop, the refresh resumes the unfinished run of the same date if no extract changed: tables
        completed before the stop are reused and the others are written afresh, so no row is lost or
        doubled.
        """
        as_of = config.resolve_as_of(self.spark, as_of)
        run_id, load_time, resumed = self._resume_or_start(source_dir, as_of, fmt)
        done = self._done_steps(run_id) if resumed else {}
        bronze_entries = self._bronze_entries(run_id, source_dir, fmt, done)
        bronze = {e.table_name: (lambda e=e: read_entry(self.spark, e)) for e in bronze_entries}
        silver_entries = self._silver_entries(run_id, bronze, SOURCE_TABLES, as_of, load_time, done)
        by_name = {e.table_name: read_entry(self.spark, e) for e in silver_entries}
        silver = silver_tables(by_name.__getitem__)
        gold_entries = self._gold_entries(run_id, silver, as_of, done)
        entries = bronze_entries + silver_entries + gold_entries
        self.publish(new_run_id(), entries)  # later than any load committed since the run began
        return self.spark.createDataFrame(
            [(e.layer, e.table_name, e.row_count) for e in entries], "layer string, table_name string, row_count bigint"
        )

    # ---- inspection -------------------------------------------------------------------------
    def profile_tables(self) -> DataFrame:
        """Every committed table and view of the three layers: layer, name, kind and stored row count."""
        stored = [e for e in self.current_entries() if e.layer in LAYERS]
        rows = [
            (e.layer, e.table_name, e.table_type, e.row_count)
            for e in sorted(stored, key=lambda e: (LAYERS.index(e.layer), e.table_name))
        ]
        return self.spark.createDataFrame(
            rows, "table_schema string, table_name string, table_type string, row_count bigint"
        )

    def _audit(self, entries: Sequence[Entry], with_seconds: bool) -> DataFrame:
        if with_seconds:
            return self.spark.createDataFrame(
                [(e.table_name, e.row_count, e.seconds) for e in entries], "table_name string, row_count bigint, seconds double"
            )
        return self.spark.createDataFrame([(e.table_name, e.row_count) for e in entries], "table_name string, row_count bigint")


REPORT_COLUMNS = {
    "report_customers": (
        "customer_key", "customer_number", "customer_name", "age", "age_group", "customer_segment", "last_order_date",
        "recency", "total_orders", "total_sales", "total_quantity", "total_products", "lifespan", "avg_order_value",
        "avg_monthly_spend",
    ),
    "report_products": (
        "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date", "recency_in_months",
        "product_segment", "lifespan", "total_orders", "total_sales", "total_quantity", "total_customers",
        "avg_selling_price", "avg_order_revenue", "avg_monthly_revenue",
    ),
}
