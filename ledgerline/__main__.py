"""Run one job from the command line.

    spark-submit --py-files ledgerline.zip ledgerline/__main__.py <job> <raw-folder> [--output PATH]
    python -m ledgerline <job> <raw-folder> [--output PATH]

``<job>`` is the name of any ``run_<job>`` function in the plan or streaming
modules, for example ``full_refresh``, ``clean_layer``, ``overdraft_spells``
or ``loan_risk_model_evaluation``.  The result is written as Parquet to
``--output`` when given, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = (
    "ledgerline.plans.clean", "ledgerline.plans.star", "ledgerline.plans.quality",
    "ledgerline.plans.transactions", "ledgerline.plans.monitoring", "ledgerline.plans.reports", "ledgerline.plans.features",
    "ledgerline.plans.model", "ledgerline.plans.segments", "ledgerline.plans.statements", "ledgerline.plans.households", "ledgerline.plans.ingest",
    "ledgerline.streaming.transactions",
)


def find_job(name: str):
    for module_name in MODULES:
        job = getattr(importlib.import_module(module_name), f"run_{name}", None)
        if job is not None:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("raw_folder")
    parser.add_argument("--output")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = job(spark, args.raw_folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
