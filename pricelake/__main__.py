"""Command line: ``python -m pricelake <job> <data_dir> [options]`` (also under spark-submit).

Runs one folder-level job on the session ``getOrCreate`` returns and prints a
short summary. Scheduled runs use ``daily-refresh``, which exits non-zero when
validation or a raising feed's load failed, after every step has run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricelake")
    parser.add_argument("job", choices=["daily-refresh", "silver-refresh", "gold-refresh", "quality-gate", "bronze-load"])
    parser.add_argument("data_dir")
    parser.add_argument("--run-at", help="run instant, ISO 8601 (default: next midnight after the latest bronze load)")
    parser.add_argument("--lake-dir", help="folder for written layers (default: under spark.checkpoint.dir)")
    parser.add_argument("--report-only", action="store_true", help="do not fail the run on validation or load failures")
    args = parser.parse_args(argv)

    from pricelake.jobs import bronze, daily, gold, quality, silver

    spark = SparkSession.builder.appName(f"pricelake-{args.job}").getOrCreate()
    on_failure = "report" if args.report_only else "raise"
    try:
        if args.job == "daily-refresh":
            out = daily.daily_refresh(spark, args.data_dir, args.run_at, args.lake_dir, on_failure)
        elif args.job == "silver-refresh":
            out = silver.silver_refresh(spark, args.data_dir, args.lake_dir)
        elif args.job == "gold-refresh":
            out = gold.gold_refresh(spark, args.data_dir, args.run_at, args.lake_dir)
        elif args.job == "quality-gate":
            out = quality.quality_gate(spark, args.data_dir, on_failure)
        else:
            out = bronze.bronze_load(spark, args.data_dir, args.run_at, args.lake_dir, on_failure)
        print(f"{args.job}: {out.count()} rows")
        return 0
    except (daily.RunFailed, bronze.LoadFailed, quality.q.QualityGateFailed) as exc:
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
