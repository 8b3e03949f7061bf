"""Run one job from the command line and write its result.

    python -m tidewater views.vessel_trail /data/fleet /data/out/trail [--format parquet] [--param imo=9314575]

The job is ``tidewater.plans.<module>.<function>``; it reads the tables of the
input folder and its result is written to the output path, which must not
exist yet. The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, ``spark.checkpoint.dir``, memory) apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json

from pyspark.sql import SparkSession


def find_job(name: str):
    """The plan function named ``module.function`` in ``tidewater.plans``."""
    module_name, _, function_name = name.partition(".")
    if not function_name:
        raise SystemExit(f"job must be given as module.function, got {name!r}")
    module = importlib.import_module(f"tidewater.plans.{module_name}")
    job = getattr(module, function_name, None)
    params = list(inspect.signature(job).parameters) if inspect.isfunction(job) else []
    if function_name.startswith("_") or params[:2] != ["spark", "folder"]:
        raise SystemExit(f"{name!r} is not a job of (spark, folder)")
    return job


def parse_params(items: list[str]) -> dict:
    """``key=value`` pairs; values are read as JSON when they parse, else kept as text."""
    params = {}
    for item in items:
        key, _, value = item.partition("=")
        try:
            params[key] = json.loads(value)
        except json.JSONDecodeError:
            params[key] = value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function of tidewater.plans, e.g. silver.bronze_silver_enrich")
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="path to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--param", action="append", default=[], help="extra job parameter key=value")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = (
        SparkSession.builder.appName(f"tidewater {args.job}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    result = job(spark, args.folder, **parse_params(args.param))
    result.write.format(args.format).mode("errorifexists").save(args.output)


if __name__ == "__main__":
    main()
