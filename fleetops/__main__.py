"""Run a ready-made job over a folder of tables and store its result.

    python -m fleetops --list
    python -m fleetops retention.backup_retention_plan /data/ops /data/out/plan

The job's result is written as Parquet to the output folder (which must not
exist yet).  The master defaults to ``local[*]``; on a cluster, submit this
module with ``spark-submit`` and the cluster's session is used as it is.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import SparkSession

import fleetops.plans
from fleetops.session import build_session, configure_session


def jobs() -> dict[str, object]:
    """Every ``plans.<module>.<function>(spark, tables)`` job, by dotted name."""
    found = {}
    for info in pkgutil.iter_modules(fleetops.plans.__path__):
        module = importlib.import_module(f"fleetops.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetops", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. retention.backup_retention_plan")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master for a local run")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required (or --list)")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    active = SparkSession.getActiveSession()
    spark = configure_session(active) if active and not args.master else \
        build_session(args.master or "local[*]")
    result = registry[args.job](spark, args.tables)
    result.write.mode("errorifexists").parquet(args.output)
    print(f"{args.job}: wrote {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
