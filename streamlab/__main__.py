"""Run a batch job from the command line.

    python -m streamlab list
    python -m streamlab run JOB --data DATA_DIR --out OUT_DIR [--master local[8]] [--conf key=value ...]

The result is written as Parquet to ``OUT_DIR``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from streamlab.jobs import JOBS
from streamlab.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamlab")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="new folder for the Parquet result")
    run.add_argument("--master", default=None)
    run.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:26s} {doc[0] if doc else ''}")
        return 0
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"streamlab-{args.job}", conf)
    try:
        JOBS[args.job](spark, args.data).write.mode("errorifexists").parquet(args.out)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
