"""Command line: run the full refresh, or one job, over a folder of raw exports.

    python -m tillwise refresh --input /data/exports --output /shared/run-2025-06 [--on-violation fail]
    python -m tillwise job revenue_by_store --input /data/exports [--show 20]
"""

from __future__ import annotations

import argparse
import logging
import sys

from tillwise.plans import auditing, capture_gap, deciding, modelling, publishing, reporting, serving
from tillwise.session import build_session, remove_run_dirs

JOB_MODULES = (auditing, modelling, reporting, publishing, capture_gap, deciding, serving)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillwise")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--work", default=None, help="folder for intermediate data that all executors share (spark.checkpoint.dir)")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw exports to clean exports, staging, model, checks and reports")
    refresh.add_argument("--input", required=True)
    refresh.add_argument("--output", required=True)
    refresh.add_argument("--on-violation", choices=publishing.ON_VIOLATION, default="quarantine")
    refresh.add_argument("--database", default=None, help="also show the staging and model tables by name in this database")
    job = sub.add_parser("job", help="run one job and show its result")
    job.add_argument("name")
    job.add_argument("--input", required=True)
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master, **({"spark.checkpoint.dir": args.work} if args.work else {}))
    if args.command == "refresh":
        try:
            result = publishing.full_refresh(spark, args.input, args.output, args.on_violation)
        except publishing.ModelBuildError as err:
            for rule, rows in err.summary:
                print(f"blocked: {rule} ({rows} rows)")
            return 2
        if args.database:
            serving.serve_tables(spark, args.database, result.outputs, f"{args.output}/tables")
        for name, rows in result.counts:
            print(f"{name}\t{rows}")
        remove_run_dirs(spark)
        return 0
    find_job(args.name)(spark, args.input).show(args.show, truncate=False)
    remove_run_dirs(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
