"""Run one job from the command line.

    spark-submit --py-files contactlake.zip -m contactlake stages.daily_refresh /data/2026-01-01
    python -m contactlake service_kpis.top_channels /data/2026-01-01 --show 20
    python -m contactlake service_kpis.kpi_summary /data/2026-01-01 --out /reports/kpis

The job is named by its module under ``contactlake.plans`` (or
``contactlake.streaming``) and function; it receives the session and the input
folder. The result is shown, or written as Parquet when ``--out`` is given.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, func = name.rpartition(".")
    for package in ("contactlake.plans", "contactlake.streaming"):
        try:
            return getattr(importlib.import_module(f"{package}.{module}"), func)
        except (ModuleNotFoundError, AttributeError):
            continue
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contactlake", description="Run one contactlake job.")
    parser.add_argument("job", help="module.function, e.g. stages.daily_refresh")
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"contactlake {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
