"""Command line: ``python -m eventide list`` and ``python -m eventide run NAME --tables DIR --out PATH``."""

from __future__ import annotations

import argparse

from eventide.jobs import SPLIT_BY_STATUS, all_jobs
from eventide.session import get_session
from eventide.sources.sinks import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis and write its result")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder of the input Parquet tables")
    run.add_argument("--out", required=True, help="output table location")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.command == "list":
        for name in jobs:
            print(name)
        return
    spark = get_session(master=args.master)
    result = jobs[args.name](spark, args.tables)
    split = ["status"] if args.name in SPLIT_BY_STATUS else None
    write_table(result, args.out, partition_by=split, fmt=args.format)


if __name__ == "__main__":
    main()
