"""Command line: run one job over a folder of landed tables.

    python -m reelmart list
    python -m reelmart run JOB --tables DIR --output PATH [--local WORK_DIR]
    python -m reelmart refresh --tables DIR --output DIR [--local WORK_DIR]

``run`` writes the job's result as Parquet at PATH (replacing it). Under
spark-submit the session comes from the cluster and must name a shared
``spark.checkpoint.dir``; ``--local`` starts a local session instead, with
WORK_DIR as its checkpoint folder.
"""

from __future__ import annotations

import argparse
import sys


def _session(local_work: str | None):
    from pyspark.sql import SparkSession
    from reelmart.session import apply_recommended_conf, local_session
    if local_work:
        return local_session(local_work)
    spark = SparkSession.builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    refresh = sub.add_parser("refresh", help="rebuild trusted tables and publish the marts")
    for p in (run, refresh):
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
        p.add_argument("--output", required=True)
        p.add_argument("--local", metavar="WORK_DIR", help="run on a local session using WORK_DIR")
    args = parser.parse_args(argv)

    from reelmart.plans.catalog import JOBS
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = _session(args.local)
    if args.command == "refresh":
        from reelmart.plans.refresh import run_refresh
        for name, rows in run_refresh(spark, args.tables, args.output).items():
            print(f"{name}\t{rows}")
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
