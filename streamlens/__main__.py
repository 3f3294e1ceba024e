"""Command line: list the jobs or run one over a folder of stored tables.

    python -m streamlens list
    python -m streamlens run top_ips_per_window /data/tables /data/out/top_ips
    python -m streamlens run ip_traffic /data/tables -   # print the first rows

A job ``NAME`` is the function ``run_NAME(spark, folder)`` of a module in
``streamlens.plans``; its result is written as Parquet to the output path.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys
from collections.abc import Callable

import streamlens.plans
from streamlens.session import build_session


def jobs() -> dict[str, Callable]:
    found = {}
    for info in pkgutil.iter_modules(streamlens.plans.__path__):
        module = importlib.import_module(f"streamlens.plans.{info.name}")
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found.setdefault(attr[len("run_"):], getattr(module, attr))
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("out", help="Parquet output path, or - to print the first rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.folder)
    if args.out == "-":
        result.show(20, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
