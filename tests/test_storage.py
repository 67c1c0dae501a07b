"""Storage round trips, reruns and incremental refreshes on small hand-built data."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from marketlake.operators import kpis, quality
from marketlake.plans import refine, runs
from marketlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_COLUMNS
from marketlake.sources import lake as lake_io
from tests.helpers import rows_of, same_bag


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="marketlake-test-")


def landed_rows(spark, rows):
    full = []
    for r in rows:
        base = dict(date="2024-01-15", open="1", high="2", low="0.5", close="1.5", adj_close=None,
                    volume="100", ticker="AAA", ingest_ts="2024-01-15T18:00:00", year="2024",
                    month="01", day="15")
        base.update(r)
        full.append(tuple(base[c] for c in BRONZE_COLUMNS))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_silver_rerun_and_empty_days(spark):
    silver = fresh_dir() + "/silver"
    day1 = landed_rows(spark, [dict(date="2024-01-15"), dict(date="2024-01-16", day="16")])
    refine.refine(spark, day1, silver)
    before = rows_of(lake_io.read_silver(spark, silver))
    # Late correction landed two days later for the 15th, plus an all-rejected day.
    late = landed_rows(spark, [dict(date="2024-01-15", close="3", ingest_ts="2024-01-17T18:00:00",
                                    day="17")])
    refine.refine(spark, late, silver)
    after = {r["date"]: r["close"] for r in lake_io.read_silver(spark, silver).collect()}
    assert after == {dt.date(2024, 1, 15): 3.0, dt.date(2024, 1, 16): 1.5}
    rejected = landed_rows(spark, [dict(date="2024-01-16", close="0", day="18",
                                        ingest_ts="2024-01-18T18:00:00")])
    report = refine.refine(spark, rejected, silver)
    assert report.skipped and report.rows_in == 1 and report.rows_out == 0
    empty = refine.refine(spark, day1.limit(0), silver)
    assert empty.skipped and empty.rows_in == 0
    again = refine.refine(spark, late, silver)
    assert not again.skipped
    final = {r["date"]: r["close"] for r in lake_io.read_silver(spark, silver).collect()}
    assert final == after and len(before) == 2


def _bars(spark, n, ticker, start=dt.date(2023, 1, 2), run_day=None, close_of=lambda i: 100 + i):
    rows = []
    for i in range(n):
        d = start + dt.timedelta(days=i)
        run = run_day or d
        rows.append(dict(date=f"{d:%Y-%m-%d}", close=str(close_of(i)), volume=str(1000 + 37 * i),
                         ticker=ticker, ingest_ts=f"{run:%Y-%m-%d}T18:00:00",
                         year=f"{run:%Y}", month=f"{run:%m}", day=f"{run:%d}"))
    return rows


def test_backfill_restart_equals_uninterrupted(spark):
    rows = landed_rows(spark, _bars(spark, 120, "AAA", start=dt.date(2019, 11, 1))
                       + _bars(spark, 80, "BBB", start=dt.date(2020, 6, 1)))
    first, last = dt.date(2019, 1, 1), dt.date(2020, 12, 31)
    clean = lake_io.Lake.under(fresh_dir())
    want = rows_of(runs.backfill(spark, rows, clean, first, last, chunk="year"))

    class Stop(Exception):
        pass

    def stop(lo, hi):
        raise Stop()

    lake = lake_io.Lake.under(fresh_dir())
    try:
        runs.backfill(spark, rows, lake, first, last, chunk="year", on_chunk_done=stop)
    except Stop:
        pass
    got = rows_of(runs.backfill(spark, rows, lake, first, last, chunk="year"))
    assert same_bag(got, want)
    again = rows_of(runs.backfill(spark, rows, lake, first, last, chunk="year"))
    assert same_bag(again, want)


def test_gold_round_trip_keeps_ticker_text(spark):
    root = fresh_dir() + "/gold"
    rows = landed_rows(spark, [dict(ticker="007"), dict(ticker="BRK.B"), dict(ticker="1e3")])
    gold = kpis.compute_kpis(quality.clean_bars(rows))
    lake_io.write_gold(gold, root)
    back = lake_io.read_gold(spark, root)
    assert back.columns == GOLD_COLUMNS
    assert {r["ticker"] for r in back.collect()} == {"007", "BRK.B", "1e3"}


def test_repeated_backfill_takes_in_new_rows(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    lake = lake_io.Lake.under(fresh_dir())
    runs.backfill(spark, landed_rows(spark, [dict()]), lake, first, last, chunk="year")
    more = landed_rows(spark, [dict(), dict(ticker="BBB")])
    assert runs.backfill(spark, more, lake, first, last, chunk="year").count() == 2
