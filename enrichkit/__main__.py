"""Run one job over a folder of landed tables and write its result.

    python -m enrichkit enrich_impressions /data/landing --out /data/out/enriched --format parquet
    python -m enrichkit word_count_table /data/landing --table analytics.word_counts
    python -m enrichkit --list

With --quarantine or --taps a load also writes its rejected lines or its stages:

    python -m enrichkit load_countries /data/landing --table dims.countries --quarantine /data/out/bad
"""

from __future__ import annotations

import argparse
import inspect
import sys

from enrichkit import loads, queries
from enrichkit.session import build_session


def jobs(module=queries) -> dict:
    """Every job of a module by name."""
    return {name: fn for name, fn in inspect.getmembers(module, inspect.isfunction)
            if fn.__module__ == module.__name__ and not name.startswith("_")
            and "base_dir" in inspect.signature(fn).parameters}


def load_options(job: str, args: argparse.Namespace) -> dict[str, str]:
    """The given outputs by the names that the load ``job`` has for them."""
    given = {"path": args.out, "table": args.table, "quarantine": args.quarantine, "taps": args.taps}
    given = {name: value for name, value in given.items() if value}
    inspect.signature(jobs(loads)[job]).bind(None, args.base_dir, **given)
    return given


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and write its result."""
    parser = argparse.ArgumentParser(prog="enrichkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("--out", help="new output folder")
    parser.add_argument("--format", choices=["parquet", "json", "csv", "text"],
                        help="of the output folder (default parquet; a load has its own)")
    parser.add_argument("--table", help="append to this catalog table instead of writing files")
    parser.add_argument("--quarantine", help="new folder for rejected lines")
    parser.add_argument("--taps", help="new folder for the rows of every stage")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.base_dir:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a base folder")
    if not args.out and not args.table:
        parser.error("give --out or --table")
    options = None
    if args.quarantine or args.taps:
        if args.job not in jobs(loads) or args.format:
            parser.error(f"--quarantine and --taps go with {', '.join(jobs(loads))}, without --format")
        try:
            options = load_options(args.job, args)
        except TypeError as error:
            parser.error(f"{args.job}: {error}")
    spark = build_session(app_name=f"enrichkit-{args.job}", master=args.master)
    if options:
        jobs(loads)[args.job](spark, args.base_dir, **options)
        return 0
    result = available[args.job](spark, args.base_dir)
    if args.table:
        result.write.mode("append").saveAsTable(args.table)
    elif args.format == "text":
        result.select(result.columns[0]).write.text(args.out)
    elif args.format == "csv":
        result.write.option("header", "false").option("escape", '"').csv(args.out)
    else:
        result.write.format(args.format or "parquet").save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
