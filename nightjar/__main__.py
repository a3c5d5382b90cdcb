"""Command line: run the whole night, or one job, over a tables folder.

    spark-submit --master ... -m nightjar night  --tables s3://bucket/app/2027-01-01 --out s3://bucket/app/next
    python -m nightjar job counter_drift_users --tables /data/app --out /data/reports/drift

``night`` writes every rewritten table under ``--out``; ``job`` runs one job of ``plans.jobs``
(``run_<name>``) or of the streaming modules and writes its result as Parquet under ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from nightjar.plans import jobs
from nightjar.plans.clock import RUN_DATE_KEY, RUN_TS_KEY
from nightjar.sources.sinks import write_next_state
from nightjar.streaming import counters as stream_counters
from nightjar.streaming import feed as stream_feed


def _job(name: str):
    for module in (jobs, stream_counters, stream_feed):
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nightjar")
    sub = parser.add_subparsers(dest="command", required=True)
    night = sub.add_parser("night", help="refresh every table the nightly schedule rewrites")
    night.add_argument("--tables", required=True)
    night.add_argument("--out", required=True)
    night.add_argument("--run-date")
    night.add_argument("--run-ts")
    one = sub.add_parser("job", help="run one job and write its result")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--run-date")
    one.add_argument("--run-ts")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"nightjar-{args.command}").getOrCreate()
    if args.command == "night":
        tables = jobs.run_nightly_refresh(spark, args.tables, args.out, args.run_date, args.run_ts)
        for name, df in tables.items():
            print(f"{name}: {df.count()} rows")
    else:
        for key, value in ((RUN_DATE_KEY, args.run_date), (RUN_TS_KEY, args.run_ts)):
            if value:
                spark.conf.set(key, value)
        job = _job(args.name)
        if "out_dir" in inspect.signature(job).parameters:
            job(spark, args.tables, out_dir=args.out)
        else:
            write_next_state(job(spark, args.tables), args.out)
        print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
