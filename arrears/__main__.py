"""Command line: run one job and write (or show) its result.

    spark-submit --py-files arrears.zip --conf spark.checkpoint.dir=hdfs:///shared/arrears \\
        arrears/__main__.py build_warehouse /data/feeds/2027-01 --target hdfs:///warehouse/arrears
    python -m arrears cumulative_balance_curve /data/feeds/2027-01 --show
    python -m arrears top_debtors_by_balance /data/feeds/2027-01 --output /reports/top --format json
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from arrears import jobs


def available_jobs() -> dict:
    return {
        name: fn for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "feed_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="arrears", description="Run one arrears job over a folder of feeds.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("feed_dir", help="folder holding <feed>.parquet for the seven feeds")
    parser.add_argument("--target", help="folder for written tables (jobs that write)")
    parser.add_argument("--params", default="{}", help="job parameters as a JSON object")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", action="store_true", help="print up to 50 result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"arrears-{args.job}").getOrCreate()
    fn = registry[args.job]
    params = json.loads(args.params)
    if args.target:
        params["target"] = args.target
    result = fn(spark, args.feed_dir, **params)
    if args.output:
        result.write.mode("errorifexists").format(args.format).option("header", True).save(args.output)
    if args.show or not args.output:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
