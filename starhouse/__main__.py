"""Run one named job from the command line.

    python -m starhouse --list
    python -m starhouse sales_by_month /data/exports --output /reports/sales_by_month
    spark-submit --py-files starhouse.zip starhouse/__main__.py sales_by_month /data/exports

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing that folder).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starhouse import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starhouse", description="Run a warehouse job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder with the raw Parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.source_dir:
        parser.error("source_dir is required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"starhouse-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
