"""Run one job from the command line and write its result as Parquet.

    python -m courierlog partner_monthly_stats /data/delivery /warehouse/partner_statistics
    python -m courierlog --list

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings (master, memory, ``spark.checkpoint.dir``) apply as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from courierlog import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courierlog", description="Run a courierlog job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. partner_monthly_stats")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet, replaced)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--partition-by", default="", help="comma-separated output partition columns")
    parser.add_argument("--work-dir", help="folder in which a refresh or streaming job keeps its tables between runs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"courierlog-{args.job}").getOrCreate()
    kept = {"work_dir": args.work_dir} if args.work_dir else {}
    writer = getattr(jobs, args.job)(spark, args.data_dir, **kept).write.mode("overwrite")
    cols = [c for c in args.partition_by.split(",") if c]
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
