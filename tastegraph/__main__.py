"""Command line: run one job over a data folder and write its result.

    python -m tastegraph JOB DATA_DIR OUTPUT_DIR [--csv]
    spark-submit --py-files tastegraph.zip tastegraph/__main__.py JOB DATA_DIR OUTPUT_DIR [--csv]

The session comes from the launcher's configuration (``getOrCreate``), so
master, memory and ``spark.checkpoint.dir`` are set the usual way.  The
result is written as parquet, or with ``--csv`` as header-less CSV sorted
by its leading id columns.  ``python -m tastegraph --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tastegraph.plans.catalog import JOBS
from tastegraph.sources.sinks import write_sorted_csv

_SORT_KEYS = ["user_id", "product_id", "product_a", "product_b", "neighbor_id", "line_id", "method", "bucket"]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tastegraph", description="Run a tastegraph job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with the rating tables")
    parser.add_argument("output_dir", nargs="?", help="where to write the result")
    parser.add_argument("--csv", action="store_true", help="write sorted header-less CSV instead of parquet")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.output_dir):
        parser.error("job, data_dir and output_dir are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    builder = SparkSession.builder.appName(f"tastegraph-{args.job}")
    if not SparkConf().contains("spark.ui.enabled"):
        # A batch run needs no web UI unless the launcher asks for one.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.csv:
        keys = [c for c in _SORT_KEYS if c in result.columns] or result.columns[:1]
        write_sorted_csv(result, args.output_dir, keys)
    else:
        result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
