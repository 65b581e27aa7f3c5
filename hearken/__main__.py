"""Command line: ``python -m hearken JOB --sources DIR [--warehouse DIR]``.

Runs one job over a folder of source tables and prints its result (or, with
``--rows 0``, only the row count).  ``python -m hearken --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hearken.plans import jobs
from hearken.session import build_session
from hearken.sources.warehouse import WAREHOUSE_CONF
from hearken.streaming import runs


def available() -> dict:
    found = {}
    for module in (jobs, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hearken", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--sources", help="folder holding <table>.parquet for the seven sources")
    parser.add_argument("--warehouse", help="warehouse root (else spark.sql.warehouse.dir)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit on a cluster")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (0: count only)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        width = max(map(len, table))
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:<{width}}  {doc}".rstrip())
        return 0
    if args.job not in table or not args.sources:
        parser.error("give a job from --list and --sources")
    spark = build_session(args.master)
    if args.warehouse:
        spark.conf.set(WAREHOUSE_CONF, args.warehouse)
    df = table[args.job](spark, args.sources)
    if args.rows:
        df.show(args.rows, truncate=False)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
