"""Command-line runner: ``python -m playlytics JOB --input DIR [--output DIR]``.

Runs one job of :mod:`playlytics.jobs` on a delivery folder holding the
``users``, ``sessions``, ``iaps`` and ``spendevents`` tables and writes its
result as Parquet (or CSV) to ``--output``; without ``--output`` it prints
the first rows.  ``python -m playlytics --list`` names every job.  Submit it
with ``spark-submit`` on a cluster; the session settings come from
:mod:`playlytics.session`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from playlytics import jobs
from playlytics.session import build_session


def job_functions() -> dict[str, object]:
    """Public functions of :mod:`playlytics.jobs` taking ``(spark, root)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = job_functions()
    parser = argparse.ArgumentParser(prog="python -m playlytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--input", help="delivery folder with the four raw tables")
    parser.add_argument("--input-format", default="parquet", choices=["parquet", "csv"], help="format of the raw tables")
    parser.add_argument("--output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if not args.job or args.job not in available or not args.input:
        parser.error("give a job from --list and --input")

    spark = build_session(f"playlytics-{args.job}", args.master, args.shuffle_partitions)
    spark.conf.set(jobs.INPUT_FORMAT, args.input_format)
    result = available[args.job](spark, args.input)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").option("escape", '"').csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
