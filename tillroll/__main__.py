"""Run one job: ``python -m tillroll JOB ARG... [--show N] [--master URL]``.

JOB is a function in :mod:`tillroll.plans` (or one of the file jobs listed in the
README) and ARG its locations: a data folder for most jobs, input and output
locations for the landed-file jobs. Other parameters are given by name, as in
``generate_sales DATA_DIR n=1000 seed=7 output=/data/new``. The result is printed; jobs that write
tables put them where their arguments say, or under the session's checkpoint
folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans import books, checks, customers, incremental, ingest, jobs, orders, replay, reports, streams, windows
from tillroll.session import build_session
from tillroll.sources import csv

PLAN_MODULES = [reports, customers, books, ingest, jobs, windows, streams, checks, incremental, orders, replay]
FILE_JOBS = {"infer_csv_schema": csv.infer_csv_schema}


def find_job(name: str):
    if name in FILE_JOBS:
        return FILE_JOBS[name]
    for module in PLAN_MODULES:
        for candidate in (f"{name}_query", name):
            fn = getattr(module, candidate, None)
            if callable(fn) and not candidate.startswith("_"):
                return fn
    return None


def split_arguments(fn: Callable, args: list[str]) -> tuple[list[str], dict[str, object]]:
    """Locations, and the parameters of ``fn`` that are given as ``name=value``.

    A number is read as one where ``fn`` does not ask for text.
    """
    places, named = [], {}
    parameters = inspect.signature(fn).parameters
    for arg in args:
        name, equals, value = arg.partition("=")
        if not equals or name not in parameters:
            places.append(arg)
        elif "str" in str(parameters[name].annotation):
            named[name] = value
        else:
            named[name] = float(value) if "float" in str(parameters[name].annotation) else int(value)
    return places, named


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("job")
    parser.add_argument("args", nargs="+")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    opts = parser.parse_args(argv)
    fn = find_job(opts.job)
    if fn is None:
        print(f"unknown job: {opts.job}", file=sys.stderr)
        return 2
    spark = build_session(master=opts.master)
    places, named = split_arguments(fn, opts.args)
    result = fn(spark, *places, **named)
    view = result if isinstance(result, DataFrame) else result.view
    view.show(opts.show, truncate=False)
    counters = getattr(result, "counters", None)
    if counters:
        print(counters)
    return 0


if __name__ == "__main__":
    sys.exit(main())
