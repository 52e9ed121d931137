"""Command line: ``python -m sheaf`` or ``spark-submit sheaf/__main__.py``.

    refresh SOURCE_DIR WAREHOUSE_DIR [--database NAME]
        Run the yearly refresh and print the quality report; exits non-zero
        when a gate stops the run (nothing is published then).
    refresh-files WAREHOUSE_DIR --temperature DIR --flags DIR --crop DIR --series DIR [--database NAME]
        The same, on folders of CSV files (the first three) and JSON Lines files.
    run JOB SOURCE_DIR [--output DIR]
        Run one job of ``sheaf.plans.jobs`` and print its rows, or write them
        as Parquet to DIR.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sheaf.operators.quality import QualityGateError
from sheaf.plans import jobs
from sheaf.plans.refresh import file_inputs, refresh_star_schema
from sheaf.tables.warehouse import Warehouse

SOURCES = ("temperature", "flags", "crop", "series")


def _job_names() -> list[str]:
    return sorted(
        name for name, value in vars(jobs).items()
        if callable(value) and not name.startswith("_") and value.__module__ == jobs.__name__
        and name not in ("raw_inputs", "shared_warehouse", "append_crop_batch", "stage_crop_csv")
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sheaf", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="run the yearly refresh")
    refresh.add_argument("source_dir")
    from_files = commands.add_parser("refresh-files", help="run the yearly refresh on source files")
    for source in SOURCES:
        from_files.add_argument(f"--{source}", required=True)
    for command in (refresh, from_files):
        command.add_argument("warehouse_dir")
        command.add_argument("--database")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=_job_names())
    run.add_argument("source_dir")
    run.add_argument("--output")
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName(f"sheaf-{args.command}").getOrCreate()
    if args.command != "run":
        warehouse = Warehouse(spark, args.warehouse_dir)
        if args.command == "refresh":
            raw = jobs.raw_inputs(spark, args.source_dir)
        else:
            raw = file_inputs(spark, **{source: getattr(args, source) for source in SOURCES})
        try:
            report = refresh_star_schema(spark, warehouse, raw, database=args.database)
        except QualityGateError as err:
            print(err, file=sys.stderr)
            for row in err.report:
                print(row.asDict(), file=sys.stderr)
            return 1
        report.show(100, truncate=False)
        return 0
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
