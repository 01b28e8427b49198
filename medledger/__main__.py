"""Command line: run the warehouse or any single job.

    python -m medledger list
    python -m medledger warehouse DATA_DIR ROOT [--run-id ID]
    python -m medledger next-batch DATA_DIR ROOT
    python -m medledger job NAME DATA_DIR OUT [--format parquet|csv|json]

A stopped ``warehouse`` run resumes when it is started again with the same run ID.
``job`` writes the result of one job to OUT (replacing it). The Spark
session comes from the environment (``spark-submit`` or local defaults).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys

JOB_MODULES = ["patients", "transactions", "claims", "history", "warehouse", "reports", "approximate",
               "matching", "models", "incremental", "payments", "care", "submission", "statements"]


def jobs() -> dict:
    """Every job function of the plans modules: public functions taking (spark, data_dir)."""
    out = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(f"medledger.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or fname.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                out.setdefault(fname, fn)
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="medledger", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    for cmd in ("warehouse", "next-batch"):
        p = sub.add_parser(cmd)
        p.add_argument("data_dir")
        p.add_argument("root")
        if cmd == "warehouse":
            p.add_argument("--run-id", help="name of this run; the name of a stopped run resumes it")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("data_dir")
    p.add_argument("out")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(sorted(jobs())))
        return 0
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"medledger-{args.cmd}").getOrCreate()
    from medledger.plans import warehouse
    if args.cmd == "warehouse":
        warehouse.warehouse_full_run(spark, args.data_dir, args.root, args.run_id).show(truncate=False)
    elif args.cmd == "next-batch":
        warehouse.warehouse_next_batch_run(spark, args.data_dir, args.root)
    else:
        registry = jobs()
        if args.name not in registry:
            parser.error(f"unknown job {args.name}; see 'list'")
        df = registry[args.name](spark, args.data_dir)
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
