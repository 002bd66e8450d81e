"""Command line: run a job or SQL over the lake built from a folder of landed tables.

    python -m farelake jobs
    python -m farelake run revenue_by_year /data/landed [--rows 20]
    python -m farelake run top_pickup_zones /data/landed --set year=2023 --set month=7 --set k=5
    python -m farelake sql /data/landed "SELECT year, count(*) FROM valid_trips GROUP BY year"
    python -m farelake load-root /data/storage

The session comes from ``spark-submit`` or the local defaults; its
``spark.checkpoint.dir`` must name the shared working folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from farelake import jobs
from farelake.operators.bounded import json_records
from farelake.plans import load, views


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", "'DataFrame'")
        and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:])
    )


def _choice(text: str) -> tuple[str, object]:
    """A parameter of a job from ``name=value``: a number, numbers separated by commas, or text."""
    name, _, value = text.partition("=")
    numbers = value.split(",")
    if not all(n.isdecimal() for n in numbers):
        return name, value
    return name, tuple(map(int, numbers)) if len(numbers) > 1 or name == "years" else int(value)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job and print its rows")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--json", action="store_true", help="print rows as JSON records")
    run.add_argument("--set", type=_choice, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as month=7")
    sql = sub.add_parser("sql", help="run SQL over the trips, valid_trips and zones views")
    sql.add_argument("data_dir")
    sql.add_argument("text")
    root = sub.add_parser("load-root", help="load raw/ landed files of a storage root into its lake/")
    root.add_argument("storage_root")
    root.add_argument("--rebuild", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(_job_names()))
        return 0
    spark = SparkSession.builder.appName("farelake").getOrCreate()
    if args.command == "run":
        if args.name not in _job_names():
            parser.error(f"unknown job {args.name!r}; see `python -m farelake jobs`")
        job, choices = getattr(jobs, args.name), dict(args.set)
        if unknown := choices.keys() - list(inspect.signature(job).parameters)[2:]:
            parser.error(f"{args.name} has no parameter {', '.join(sorted(unknown))}")
        df = job(spark, args.data_dir, **choices)
        if args.json:
            for r in json_records(df).limit(args.rows).collect():
                print(r.record)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "sql":
        views.register_views(spark, jobs.lake_root(spark, args.data_dir))
        views.adhoc_sql(spark, args.text).show(truncate=False)
    else:
        load.load_storage_root(spark, args.storage_root, rebuild=args.rebuild).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
