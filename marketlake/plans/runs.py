"""Scheduled runs and backfills over a lake.

A daily run lands one run date, refines it into Silver and rebuilds Gold, all on the
same explicit date. A backfill refines a whole range of run dates as set-based jobs
(in chunks of run dates, so a failure costs one chunk) and then builds Gold once.
Each finished chunk leaves a marker; restarting with the same arguments skips the
finished chunks and redoes the rest. Because Silver merges winners, redoing a chunk
that had partly written its output gives the same result as writing it once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import build, refine
from marketlake.plans.land import land
from marketlake.sources import bronze
from marketlake.sources import lake as lake_io
from marketlake.sources.lake import Lake


def yesterday_utc() -> dt.date:
    """The default run date: yesterday in UTC."""
    return (dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=1)).date()


def daily_run(spark: SparkSession, vendor_rows: DataFrame, symbols: DataFrame, calendar: DataFrame,
              lake: Lake, run_date: dt.date | None = None, ingest_ts: str | None = None,
              extra_landed: DataFrame | None = None) -> dict:
    """Land, refine and build for one run date (default: yesterday in UTC).

    `extra_landed` are text rows already in the landing zone for this run date
    (other sources); they are landed alongside the vendor's rows. When Gold already
    exists, only the tickers whose bars changed are recomputed (from their earliest
    change), which gives the same table as a full rebuild; otherwise Gold is built
    from Silver up to the run date. Bars dated later wait in the log of changes for a run
    that reaches them, as do those of a run that stopped before Gold was written. The
    serving table is then replaced. Returns the
    landing tally, the cleaning counts and the stored Gold.
    """
    run_date = run_date or yesterday_utc()
    ingest_ts = ingest_ts or f"{run_date:%Y-%m-%d}T18:00:00"
    if extra_landed is not None:
        bronze.write_bronze(extra_landed, lake.bronze)
    tally = land(spark, vendor_rows, symbols, calendar, lake.bronze,
                 run_date, run_date + dt.timedelta(days=1), ingest_ts)
    landed = bronze.read_bronze(spark, lake.bronze, days=[run_date])
    cleaned = refine.refine(spark, landed, lake.silver, track_changes=True)
    if not lake_io.exists(spark, lake.gold):
        build.build_gold(spark, lake.silver, lake.gold, as_of=run_date)
    build.catch_up(spark, lake.silver, lake.gold, until=run_date)
    gold = lake_io.read_gold(spark, lake.gold)
    build.publish(spark, gold, lake.serving)
    return {"landing": tally, "cleaning": cleaned, "gold": gold}


def run_range(spark: SparkSession, vendor_rows: DataFrame, symbols: DataFrame, calendar: DataFrame,
              lake: Lake, start: dt.date, end: dt.date, ingest_ts: str) -> dict:
    """Land the vendor's bars for [start, end), refine those run days and rebuild Gold,
    as three set-based jobs on one shared date range (no loop over days)."""
    tally = land(spark, vendor_rows, symbols, calendar, lake.bronze, start, end, ingest_ts)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days)]
    landed = bronze.read_bronze(spark, lake.bronze, days=days)
    cleaned = refine.refine(spark, landed, lake.silver)
    gold = build.build_gold(spark, lake.silver, lake.gold, serving_root=lake.serving)
    return {"landing": tally, "cleaning": cleaned, "gold": gold}


def _chunks(first: dt.date, last: dt.date, chunk: str | None) -> list[tuple[dt.date, dt.date]]:
    if chunk is None:
        return [(first, last)]
    if chunk != "year":
        raise ValueError(f"unknown chunk size {chunk!r}")
    out = []
    lo = first
    while lo <= last:
        hi = min(dt.date(lo.year, 12, 31), last)
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


def _marker(lake: Lake, first: dt.date, last: dt.date, lo: dt.date, hi: dt.date) -> str:
    return f"{lake.silver.rstrip('/')}/_backfill/{first:%Y%m%d}-{last:%Y%m%d}/{lo:%Y%m%d}-{hi:%Y%m%d}"


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def _fingerprint(rows: DataFrame) -> str:
    """Number of rows and an order-free hash of them: a chunk with new rows is run again."""
    n, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{n}-{total or 0}"


def backfill(spark: SparkSession, landed: DataFrame, lake: Lake, first: dt.date, last: dt.date,
             chunk: str | None = None,
             on_chunk_done: Callable[[dt.date, dt.date], None] | None = None) -> DataFrame:
    """Refine every run date in [first, last] into Silver and rebuild Gold; safe to
    repeat and to restart after a failure. Returns the stored Gold.

    `landed` are the landed text rows (for example `bronze.read_bronze(...)`); rows
    are selected by run date, so late bars landed inside the range count even when
    their bar date is earlier.
    """
    for lo, hi in _chunks(first, last, chunk):
        rows = refine.for_run_dates(landed, first=lo, last=hi)
        marker = f"{_marker(lake, first, last, lo, hi)}-{_fingerprint(rows)}"
        if lake_io.exists(spark, marker):
            continue
        refine.refine(spark, rows, lake.silver)
        _touch(spark, marker)
        if on_chunk_done is not None:
            on_chunk_done(lo, hi)
    return build.build_gold(spark, lake.silver, lake.gold, serving_root=lake.serving)
