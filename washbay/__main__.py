"""Run a ready-made job from the command line.

    python -m washbay list
    python -m washbay run <job> <tables folder> [--out <folder>] [--show N]

``<job>`` is a function name from ``washbay.jobs`` (for example ``catalogue_imputation``
or ``typed_feed``). The result is written as parquet to ``--out`` when given, else the
first ``--show`` rows are printed. The session comes from ``spark-submit`` or the
environment's defaults.
"""

from __future__ import annotations

import argparse
import inspect

from washbay.jobs import catalogue, feed, plans, ratings, streams

MODULES = (catalogue, ratings, feed, plans, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="washbay")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    known = jobs()
    if args.command == "list":
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see 'python -m washbay list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"washbay {args.job}").getOrCreate()
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
