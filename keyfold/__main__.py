"""Run one job over a data folder from the command line.

    python -m keyfold kv_sum_by_key /data/feed --show 20
    spark-submit --py-files keyfold.zip keyfold/__main__.py suite_report /data/feed --out /data/answers

Without --out the first rows are printed; with --out the result is written as
Parquet (overwrite by default). `--list` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyfold.plans import feed, grid, ingest, lines, numbers, pairs, streams, suite, words
from keyfold.sinks.results import write_result


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job of the form job(spark, data_dir, ...) in keyfold.plans, by name."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in (numbers, suite, grid, pairs, feed, words, lines, ingest, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result to this folder as Parquet")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = SparkSession.builder.appName(f"keyfold {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        write_result(result, args.out, args.mode)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
