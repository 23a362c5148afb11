"""Run one report, or the whole pipeline, from the command line.

    python -m rillet REPORT FOLDER [--out PATH] [--show N] [--master URL]

``FOLDER`` holds the input tables as ``<name>.parquet``.  With ``--out`` the
report's rows are written as Parquet to a new folder; otherwise the first
rows are printed.  ``python -m rillet --list`` names every report.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from rillet.plans import catalogue, charts, land, load, pipeline, produce, recordings, sketches, staging_feed
from rillet.session import build_session
from rillet.streaming import activity, paced, pages, queries

MODULES = [produce, land, load, catalogue, charts, recordings, staging_feed, sketches, queries, pages, paced, activity,
           pipeline]


def _is_report(module, name: str) -> bool:
    fn = getattr(module, name)
    if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
        return False
    returns = fn.__annotations__.get("return")
    return list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"] and returns in ("DataFrame", DataFrame)


REPORTS = {name: getattr(module, name) for module in MODULES for name in dir(module) if _is_report(module, name)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rillet", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the rows as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="print the report names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(REPORTS)))
        return 0
    if args.report not in REPORTS or not args.folder:
        parser.error(f"choose a report (see --list) and a folder; got {args.report!r}")
    spark = build_session(args.master)
    rows = REPORTS[args.report](spark, args.folder)
    if args.out:
        rows.write.mode("errorifexists").parquet(args.out)
    else:
        rows.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
