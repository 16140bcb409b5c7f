"""Command line: run one job over a folder of raw tables and print or publish its result.

    python -m bazaarflow kpi_daily /data/raw --show 20
    python -m bazaarflow refresh_sales_mart /data/raw --conf spark.checkpoint.dir=/shared/bazaarflow
    python -m bazaarflow sku_revenue /data/raw --parquet /shared/reports/sku_revenue
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import analysis, jobs
from .session import build_session
from .sources.warehouse import write_csv, write_parquet


def job_names() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job under its name."""
    return {
        n: f for module in (jobs, analysis) for n, f in sorted(vars(module).items())
        if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == module.__name__
        and [p for p, v in inspect.signature(f).parameters.items() if v.default is v.empty][1:] in (["base_dir"], ["folder"])
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bazaarflow", description="Run a sales-warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <name>.parquet for each raw table")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not publishing")
    parser.add_argument("--csv", help="write the result as CSV to this folder")
    parser.add_argument("--parquet", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    settings = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(master=args.master, settings=settings)
    result = job_names()[args.job](spark, args.tables)
    if args.csv:
        write_csv(result, args.csv)
    if args.parquet:
        write_parquet(result, args.parquet)
    if not (args.csv or args.parquet):
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
