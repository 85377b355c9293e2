"""Command line: run a job or query and write its result as Parquet.

    python -m courtside build  ROOT                  # stage, marts, checks, history
    python -m courtside load   LANDING OUT           # CSV landing folder -> raw tables
    python -m courtside scrape PAGES TABLE [--mode M] # saved pages -> live table
    python -m courtside query  NAME ROOT OUT         # any query of (spark, root)
    python -m courtside list                         # the available query names

The session comes from the environment (spark-submit settings); it must name a
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from courtside.jobs import analytics, curated, graph, history, increments, ingest, live, models, refresh, transform
from courtside.sources.sinks import VersionedTable
from courtside.streaming import queries as streams

_MODULES = [transform, analytics, curated, refresh, history, increments, ingest, live, graph, models, streams]


def _query(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def _names() -> list[str]:
    names = set()
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                defaults = len(getattr(fn, "__defaults__", None) or ())
                if (code is not None and code.co_varnames[:2] == ("spark", "root")
                        and code.co_argcount - defaults <= 2):
                    names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtside")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build")
    b.add_argument("root")
    ld = sub.add_parser("load")
    ld.add_argument("landing")
    ld.add_argument("out")
    sc = sub.add_parser("scrape")
    sc.add_argument("pages")
    sc.add_argument("table")
    sc.add_argument("--mode", default="latest", choices=["latest", "by_day", "append"])
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("root")
    q.add_argument("out")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_names()))
        return 0
    from courtside.session import build_session
    spark = build_session()
    if args.command == "build":
        transform.build_marts_and_checks(spark, args.root).show(truncate=False)
        report = VersionedTable(spark, transform.JobContext(spark, args.root).path("quality_report")).read()
        failed = report.where("not passed")
        if not failed.isEmpty():
            failed.show(truncate=False)
            return 1
    elif args.command == "load":
        ingest.load_folder(spark, args.landing, args.out).show(truncate=False)
    elif args.command == "scrape":
        pages = spark.read.parquet(args.pages)
        print(live.apply_fetch(spark, pages, args.table, args.mode).count(), "rows in the live table")
    else:
        _query(args.name)(spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
