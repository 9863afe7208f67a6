"""Run any named job from the command line.

``python -m trestle --list`` lists the jobs; ``python -m trestle JOB TABLE_DIR [OUTPUT]``
runs one over a folder of ``<table>.parquet`` tables and writes its rows as parquet to
OUTPUT (replacing it), or shows the first rows when no OUTPUT is given. ``--out`` names the
folder for a job's own files: reports, quarantine, model or the table that an upsert keeps.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trestle.plans import intrusion, landing, movies, streams, telemetry

MODULES = [movies, landing, telemetry, intrusion, streams]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``job(spark, table_dir)`` function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = [p for p in inspect.signature(fn).parameters if p != "out"]
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == [
                "spark",
                "table_dir",
            ]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m trestle", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("table_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--out", help="folder for the job's own files, used again by a rerun")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in registry or not args.table_dir:
        parser.error(f"unknown job or missing table folder: {args.job}")
    spark = SparkSession.builder.appName(f"trestle-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.table_dir, **({"out": args.out} if args.out else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
