"""Run one report or job over a folder of landing tables and write it as Parquet.

    python -m cratedig --list
    python -m cratedig track_features /data/landing /data/out/track_features

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark import SparkConf
from pyspark.sql import SparkSession

from cratedig.plans import crawl_reports, enrichment, incremental, jobs, landing, reports, upserts
from cratedig.streaming import landing as streams

MODULES = [reports, crawl_reports, enrichment, jobs, landing, upserts, incremental, streams]


def available() -> dict:
    """Every public function of the job modules that takes (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found.setdefault(name, fn)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cratedig", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report or job name")
    parser.add_argument("folder", nargs="?", help="folder holding the landing tables")
    parser.add_argument("output", nargs="?", help="Parquet folder to write (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the reports and jobs")
    args = parser.parse_args(argv)
    jobs_by_name = available()
    if args.list or not args.report:
        print("\n".join(jobs_by_name))
        return
    if args.report not in jobs_by_name or not args.folder or not args.output:
        parser.error("give a report name (see --list), a folder and an output folder")
    builder = SparkSession.builder.appName(f"cratedig {args.report}")
    if not SparkConf().contains("spark.ui.enabled"):
        # A batch run needs no web UI unless the submitter asks for one.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    jobs_by_name[args.report](spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
