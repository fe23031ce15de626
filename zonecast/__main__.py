"""Run one zonecast job from the command line.

    python -m zonecast JOB DATA_DIR [--output PATH] [--show N] [--master URL]

JOB is any job name (``python -m zonecast --list`` prints them), DATA_DIR the folder with
the input tables. The result is written as Parquet to a new ``--output`` folder, or its
first ``--show`` rows are printed. On a cluster, submit this module with
``spark-submit`` and leave ``--master`` out.
"""

from __future__ import annotations

import argparse
import inspect

from zonecast.plans import bookings, exports, forecast, models, requests, streams, trips

_MODULES = (trips, bookings, exports, requests, streams, models, forecast)


def jobs() -> dict:
    """Every job function: public plan functions whose first parameters are
    ``(spark, data_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="zonecast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="new folder for the result as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            doc = inspect.getdoc(fn) or ""
            print(f"{name:34s} {doc.splitlines()[0] if doc else ''}")
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    if args.master:
        from zonecast.session import build_session

        spark = build_session(master=args.master, app=f"zonecast-{args.job}")
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"zonecast-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
