"""Run one job from the command line.

    python -m fundlens list
    python -m fundlens top_changes /data/tables
    python -m fundlens ingest_holdings /data/tables --output /data/out/appended

``tables`` is a folder holding one ``<table>.parquet`` dataset per stored
table.  Without ``--output`` the first rows are printed; with it the result
is written as a new Parquet folder (an existing folder is never replaced).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fundlens.plans import analytics, history, ingest, loads, master, registry, replay, report, sectors, series, staging
from fundlens.session import get_session
from fundlens.streaming import refresh

_MODULES = [report, analytics, sectors, series, staging, ingest, replay, loads, history, master, registry, refresh]


def available_jobs() -> dict:
    """Every ``<name>_job(spark, tables_dir)`` function, by name."""
    jobs = {}
    for module in _MODULES:
        for attr, fn in vars(module).items():
            if attr.endswith("_job") and callable(fn) and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fundlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder of stored tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--store", help="folder that keeps what loading jobs write, for later runs")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job or missing tables folder; try: {sys.argv[0]} list")
    spark = get_session(master=args.master)
    job = jobs[args.job]
    if args.store and "store_root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes to no store")
    result = job(spark, args.tables, **({"store_root": args.store} if args.store else {}))
    if args.output:
        result.write.mode("error").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
