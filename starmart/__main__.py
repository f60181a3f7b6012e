"""Command line: run warehouse loads or print a named job's result.

    python -m starmart refresh  --source DIR [--warehouse DIR] [--as-of YYYY-MM-DD]
    python -m starmart bronze   --source DIR [--warehouse DIR]
    python -m starmart silver   --source DIR [--warehouse DIR] [--tables a,b] [--as-of ...]
    python -m starmart gold     --source DIR [--warehouse DIR] [--as-of ...]
    python -m starmart show JOB (--source DIR | --warehouse DIR) [--as-of ...] [--rows N]

Without --warehouse the warehouse lives under the session's ``spark.sql.warehouse.dir``. The Spark
master and other settings come from ``spark-submit`` or the environment, as usual. Without --as-of the
reporting date is the session's ``spark.starmart.asOf``, else the current day.
"""

from __future__ import annotations

import argparse

from . import config, jobs
from .plans.warehouse import Warehouse
from .session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    parser.add_argument("command", choices=["refresh", "bronze", "silver", "gold", "show"])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--source", help="folder holding the six raw extracts")
    parser.add_argument("--warehouse", help="warehouse root folder shared by all executors")
    parser.add_argument("--as-of", help="reporting date standing for today")
    parser.add_argument("--tables", help="comma-separated silver tables to reload")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    if not args.source and not (args.command == "show" and args.warehouse):
        parser.error("--source is required (show also accepts --warehouse alone)")
    spark = build_session()
    as_of = config.resolve_as_of(spark, args.as_of)
    if args.command == "show":
        if not args.job or not hasattr(jobs, args.job):
            parser.error("show needs the name of a job in starmart.jobs")
        fn = getattr(jobs, args.job)
        kwargs = {"as_of": as_of} if "as_of" in fn.__code__.co_varnames else {}
        source = args.source or Warehouse(spark, args.warehouse)
        if args.source and args.format != "parquet":
            source = jobs.SourceModel(spark, args.source, as_of, fmt=args.format)
        fn(spark, source, **kwargs).show(args.rows, truncate=False)
        return
    wh = jobs.open_warehouse(spark, args.source, args.warehouse)
    if args.command == "refresh":
        result = wh.refresh(args.source, as_of, args.format)
    elif args.command == "bronze":
        result = wh.load_bronze(args.source, args.format)
    elif args.command == "silver":
        tables = args.tables.split(",") if args.tables else None
        result = wh.load_silver(tables, as_of)
    else:
        result = wh.build_gold(as_of)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
