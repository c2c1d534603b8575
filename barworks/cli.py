"""Command line for the scheduled jobs, for use with ``spark-submit``.

    spark-submit --py-files barworks.zip barworks/cli.py daily-run --root s3://bucket/prices \\
        --archive s3://bucket/archive_lines --payloads s3://bucket/quote_payloads \\
        --as-of "2024-07-01 00:00:00"

Inputs are Parquet datasets (archive lines with ``seq``, ``src_file``,
``symbol`` and the raw text columns; landed quote payloads), or a folder of
headered CSV files for ``--archive-csv``.  The session's checkpoint folder
(``spark.checkpoint.dir``) holds staged tables and must be reachable from every
executor.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from barworks.plans.archive import load_archive
from barworks.plans.daily_run import run_daily
from barworks.plans.gold import rebuild_gold
from barworks.plans.quality import prune_bronze
from barworks.plans.quotes import load_quotes
from barworks.plans.silver import refresh_silver
from barworks.sources.archive import read_archive_csv
from barworks.sources.layers import Layers


def _archive(spark: SparkSession, args: argparse.Namespace):
    if args.archive_csv:
        return read_archive_csv(spark, args.archive_csv)
    return spark.read.parquet(args.archive)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barworks")
    parser.add_argument("job", choices=["daily-run", "archive-load", "live-load", "silver", "gold", "prune"])
    parser.add_argument("--root", required=True, help="folder holding the bronze, silver and gold tables")
    parser.add_argument("--archive", help="Parquet dataset of raw archive lines")
    parser.add_argument("--archive-csv", help="glob of headered archive CSV files, one folder per symbol")
    parser.add_argument("--payloads", help="Parquet dataset of landed quote payloads")
    parser.add_argument("--as-of", help="zone-less UTC time for retention, e.g. '2024-07-01 00:00:00'")
    parser.add_argument("--tail", type=int, default=100_000, help="bars kept per symbol by the archive load; 0 keeps all")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"barworks-{args.job}").getOrCreate()
    layers = Layers(spark, args.root)
    layers.ensure()
    tail = args.tail or None
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else None
    if args.job == "daily-run":
        run_daily(layers, _archive(spark, args), spark.read.parquet(args.payloads), as_of, n=tail, enforce_gate=True).show()
    elif args.job == "archive-load":
        load_archive(layers, _archive(spark, args), n=tail)
    elif args.job == "live-load":
        load_quotes(layers, spark.read.parquet(args.payloads))
    elif args.job == "silver":
        refresh_silver(layers)
    elif args.job == "gold":
        rebuild_gold(layers)
    elif args.job == "prune":
        prune_bronze(layers, as_of)


if __name__ == "__main__":
    main()
