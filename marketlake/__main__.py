"""Command-line entry for spark-submit: the scheduled jobs over a lake.

    spark-submit --py-files marketlake.zip marketlake/__main__.py daily-run --tables T --lake ROOT [--run-date D]
    spark-submit --py-files marketlake.zip marketlake/__main__.py backfill  --landed BRONZE --lake ROOT --first D --last D
    spark-submit --py-files marketlake.zip marketlake/__main__.py refine    --landed BRONZE --lake ROOT [--run-date D]
    spark-submit --py-files marketlake.zip marketlake/__main__.py build     --lake ROOT [--as-of D]

`--tables` is a folder with vendor_bars, symbols and market_days Parquet tables;
`--lake` is the root under which bronze/, silver/, gold/ and serving/ live (any
Hadoop file-system URI). Dates are YYYY-MM-DD; the run date defaults to yesterday
in UTC. The session comes from spark-submit; nothing here sets cluster options.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from marketlake.plans import build, refine, runs
from marketlake.sources import bronze, tables
from marketlake.sources.lake import Lake


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen job on the active session, return 0."""
    parser = argparse.ArgumentParser(prog="marketlake")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-run")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--lake", required=True)
    daily.add_argument("--run-date", type=_date)
    fill = sub.add_parser("backfill")
    fill.add_argument("--landed", help="Bronze root (default: the lake's bronze/)")
    fill.add_argument("--lake", required=True)
    fill.add_argument("--first", type=_date, required=True)
    fill.add_argument("--last", type=_date, required=True)
    fill.add_argument("--chunk", choices=["year"], default="year")
    ref = sub.add_parser("refine")
    ref.add_argument("--landed")
    ref.add_argument("--lake", required=True)
    ref.add_argument("--run-date", type=_date)
    gold = sub.add_parser("build")
    gold.add_argument("--lake", required=True)
    gold.add_argument("--as-of", type=_date)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketlake-{args.command}").getOrCreate()
    lake = Lake.under(args.lake)
    if args.command == "daily-run":
        out = runs.daily_run(spark, tables.vendor_bars(spark, args.tables), tables.symbols(spark, args.tables),
                             tables.market_days(spark, args.tables), lake, args.run_date)
        print(out["cleaning"])
    elif args.command == "backfill":
        landed = bronze.read_bronze(spark, args.landed or lake.bronze)
        runs.backfill(spark, landed, lake, args.first, args.last, chunk=args.chunk)
    elif args.command == "refine":
        day = args.run_date or runs.yesterday_utc()
        print(refine.refine(spark, bronze.read_bronze(spark, args.landed or lake.bronze, days=[day]),
                            lake.silver))
    elif args.command == "build":
        build.build_gold(spark, lake.silver, lake.gold, as_of=args.as_of, serving_root=lake.serving)
    return 0


if __name__ == "__main__":
    sys.exit(main())
