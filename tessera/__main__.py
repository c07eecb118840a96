"""Run one job over a folder of tables and write its result.

    python -m tessera plans.features.historical_feature_retrieval <tables folder> <output> [--format parquet]

The job is named by its module path under ``tessera``; it runs on the active Spark session (created
with the deployment's defaults), and its result is written to ``output``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    """The job function ``tessera.<module>.<function>`` for ``<module>.<function>``."""
    module, _, function = name.rpartition(".")
    if not module.startswith(("plans.", "streaming.")):
        raise SystemExit(f"{name}: jobs live in tessera.plans or tessera.streaming")
    job = getattr(importlib.import_module(f"tessera.{module}"), function, None)
    if job is None or not callable(job):
        raise SystemExit(f"{name}: no such job")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path of the job, e.g. plans.sales.category_report")
    parser.add_argument("tables", help="folder holding one Parquet file per table")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--run", help="for scoring jobs: the existing run whose saved model to use, instead of training")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    options = {"run": args.run} if args.run else {}
    job(spark, args.tables, **options).write.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
