"""Run one job from the command line.

    python -m tidemark jobs.click_windows.window_top_urls /data/clickstream --out /data/out/top_urls
    python -m tidemark jobs.running.rolling_max /data/clickstream --show 20

The first argument names a function ``(spark, data_dir) -> DataFrame`` inside
the package by its dotted path.  The result is written as Parquet to
``--out`` or printed with ``--show``.  On a cluster, start it through
``spark-submit`` so that the session picks up the cluster's settings.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tidemark.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted path of the job inside tidemark, e.g. jobs.running.rolling_max")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidemark.{module_name}"), func_name)
    spark = configure(SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate())
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
