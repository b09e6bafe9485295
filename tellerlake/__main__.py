"""Run one query from the command line and write its result.

    python -m tellerlake QUERY RAW_DIR [--out PATH] [--format parquet|csv] [--show N]

QUERY is any function name in ``tellerlake.queries`` (``--list`` prints
them).  With ``--out`` the result is written to a new folder at PATH;
otherwise the first rows are shown.  Session settings come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tellerlake import queries


def query_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if f.__module__ == queries.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tellerlake", description="Run a warehouse query over raw extracts.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("raw_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name in query_names():
            doc = (getattr(queries, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.query not in query_names() or not args.raw_dir:
        parser.error(f"unknown query {args.query!r} or missing RAW_DIR; use --list")
    spark = SparkSession.builder.appName(f"tellerlake-{args.query}").getOrCreate()
    df = getattr(queries, args.query)(spark, args.raw_dir)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
