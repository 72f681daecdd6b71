"""Run one job from the command line.

    python -m planktide --list
    python -m planktide phyto_all_surveys /data/plankton --out /data/out/phyto_all
    python -m planktide top_taxa_per_survey /data/plankton --show 20

A job reads the raw tables in the given folder. ``--out`` writes the result as
Parquet (replacing what is there); ``--show`` prints its first rows. The session
comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every runnable job by name: public functions of the job modules taking (spark, root)."""
    from planktide.jobs import analytics, comparisons, environment, exports, places, quality, refresh, surveys
    from planktide.streaming import jobs as streams

    found = {}
    for module in (surveys, places, quality, analytics, comparisons, environment, exports, refresh, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.endswith("_frame"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="planktide", description="Run a plankton survey job on Spark.")
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("root", nargs="?", help="folder holding the raw tables as <table>.parquet")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    p.add_argument("--out", help="write the result as Parquet to this path")
    p.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    args = p.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.root or args.job not in available:
        p.error("give a job name from --list and the folder of raw tables")
    spark = SparkSession.builder.appName(f"planktide-{args.job}").getOrCreate()
    df = available[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
