"""Command line: write every report of a run.

    python -m calltally --master "local[8]" --data /data/wallets --out /reports/2025-07-01

On a cluster, ship the package with ``--py-files`` and submit this file
without ``--master``. The data folder holds one ``<table>.parquet`` per input
table.
"""

from __future__ import annotations

import argparse

from calltally import DEFAULT_AS_OF
from calltally.plans.reports import write_all
from calltally.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="calltally", description="Write the wallet contract-usage reports.")
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder the reports are written to (overwritten)")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF, help="reporting instant of the recent-window reports")
    parser.add_argument("--days", type=int, default=30, help="length of the recent window in days")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    for path in write_all(spark, args.data, args.out, args.as_of, args.days):
        print(path)


if __name__ == "__main__":
    main()
