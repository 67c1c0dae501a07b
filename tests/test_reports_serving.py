"""Reports, serving merges and vendor handling on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlake.operators import kpis, quality, reports, serving
from marketlake.schemas import GOLD_SCHEMA, SERVING_COLUMNS, SERVING_SCHEMA
from tests.test_cleaning import landed

D = dt.date(2024, 1, 15)


def test_dq_report_counts_keys_within_run_date(spark):
    df = landed(spark, [dict(), dict(), dict(close="0"), dict(day="16"), dict(ticker="BBB")])
    got = {r["run_date"]: r for r in reports.dq_report(df).collect()}
    first = got[dt.date(2024, 1, 15)]
    assert (first["rows_in"], first["rows_valid"], first["rows_out"], first["rows_dropped"]) == (4, 3, 2, 2)
    assert got[dt.date(2024, 1, 16)]["rows_out"] == 1


def test_duplicate_report(spark):
    typed = quality.cast_bars(landed(spark, [
        dict(), dict(), dict(close="2", ingest_ts="2024-01-16T18:00:00"),
        dict(ticker="BBB", close="0"), dict(ticker="BBB", close="-1"),
        dict(ticker="CCC"),
    ]))
    got = {r["ticker"]: r for r in reports.duplicate_report(typed).collect()}
    assert set(got) == {"AAA", "BBB"}
    a = got["AAA"]
    assert (a["copies"], a["valid_copies"], a["versions"], a["winner_close"]) == (3, 3, 2, 2.0)
    assert a["winner_ingest_ts"] == "2024-01-16T18:00:00"
    b = got["BBB"]
    assert (b["copies"], b["valid_copies"], b["versions"], b["winner_close"]) == (2, 0, 0, None)


def test_late_bar_report(spark):
    df = landed(spark, [dict(date="2024-01-10"), dict(date="2024-01-01", ticker="BBB"),
                        dict(date="2024-01-01", ticker="BBB"), dict(date="2024-01-05", close="0"),
                        dict(date="2024-01-15")])
    (r,) = reports.late_bar_report(df).collect()
    assert (r["late_rows"], r["tickers"], r["max_days_late"], r["earliest_bar_date"]) == \
        (3, 2, 14, dt.date(2024, 1, 1))


def test_missing_bars_skip_closed_days(spark):
    cal = spark.createDataFrame(
        [(D + dt.timedelta(days=i), "closed" if i in (2, 3) else "full") for i in range(8)],
        "day date, session string")
    silver = kpis_silver(spark, [0, 2, 5, 7])
    got = sorted(r["date"] for r in reports.missing_bars(silver, cal).collect())
    assert got == [D + dt.timedelta(days=1), D + dt.timedelta(days=4), D + dt.timedelta(days=6)]


def kpis_silver(spark, offsets, ticker="AAA"):
    from marketlake.schemas import SILVER_SCHEMA
    return spark.createDataFrame([(D + dt.timedelta(days=o), ticker, None, None, None, 1.0, 1, "t")
                                  for o in offsets], SILVER_SCHEMA)


def _gold(spark, rows):
    full = []
    for r in rows:
        base = dict(date=D, ticker="AAA", open=None, high=None, low=None, close=1.0, volume=10,
                    daily_return_pct=None, monthly_return_pct=None, ma_50=None, ma_200=None,
                    ma_signal="neutral", avg_volume_30d=5, volume_spike=False, high_low_range_pct=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in GOLD_SCHEMA.fields))
    return spark.createDataFrame(full, GOLD_SCHEMA)


def test_serving_conformance_and_constraints(spark):
    gold = _gold(spark, [
        dict(close=150.25005, daily_return_pct=12345.6789),
        dict(ticker="LONGTICKER11", close=2.0),
        dict(ticker="BIG", close=1e7, high_low_range_pct=float("nan")),
    ])
    rows = {r["ticker"]: r for r in serving.to_serving(gold).collect()}
    assert rows["AAA"]["close"] == Decimal("150.2501")
    assert rows["AAA"]["daily_return_pct"] is None
    assert rows["BIG"]["close"] is None
    report = {r["rule"]: r["violations"] for r in serving.constraint_report(gold).collect()}
    assert report == {"duplicate_key": 0, "null_date": 0, "null_ticker": 0, "null_close": 1,
                      "ticker_too_long": 1, "decimal_overflow": 2}
    kept = [r["ticker"] for r in serving.serving_rows(gold).collect()]
    assert kept == ["AAA"]


def _serving(spark, rows):
    full = [tuple(r.get(c) for c in SERVING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, SERVING_SCHEMA)


def test_insert_missing_twice_keeps_three_rows(spark):
    sample = _serving(spark, [
        dict(date=D, ticker="XLK", close=Decimal("150.25"), daily_return_pct=Decimal("0.5"), ma_signal="bullish"),
        dict(date=D, ticker="XLF", close=Decimal("85.75"), daily_return_pct=Decimal("-0.3"), ma_signal="bearish"),
        dict(date=D, ticker="XLE", close=Decimal("65.50"), daily_return_pct=Decimal("1.2"), ma_signal="bullish"),
    ])
    empty = sample.limit(0)
    once = serving.insert_missing(empty, sample)
    twice = serving.insert_missing(once, sample)
    assert twice.count() == 3


def test_upsert_and_reconcile(spark):
    target = _serving(spark, [dict(date=D, ticker="A", close=Decimal("1")),
                              dict(date=D, ticker="B", close=Decimal("2"), ma_signal="bullish")])
    fresh = _serving(spark, [dict(date=D, ticker="B", close=Decimal("2.0000")),
                             dict(date=D, ticker="C", close=Decimal("3"))])
    up = {r["ticker"]: r for r in serving.upsert(target, fresh).collect()}
    assert set(up) == {"A", "B", "C"} and up["B"]["ma_signal"] is None
    rec = {r["ticker"]: (r["status"], r["differing"]) for r in serving.reconcile(target, fresh).collect()}
    assert rec == {"A": ("extra", 0), "B": ("stale", 1), "C": ("missing", 0)}
    same = {r["status"] for r in serving.reconcile(fresh, fresh).collect()}
    assert same == {"current"}


def test_cleaning_is_idempotent_and_order_free(spark, odd_dir):
    from marketlake.sources import tables
    feed = tables.bar_feed(spark, odd_dir)
    once = quality.clean_bars(feed)
    shuffled = quality.clean_bars(feed.repartition(5, "ingest_ts").sortWithinPartitions("close"))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    gold_a = kpis.compute_kpis(once)
    gold_b = kpis.compute_kpis(shuffled.repartition(3))
    assert gold_a.exceptAll(gold_b).count() == 0


def test_quality_report_totals(spark):
    df = landed(spark, [dict(), dict(), dict(close="0"), dict(day="16"), dict(ticker="BBB")])
    (r,) = reports.quality_report(df).collect()
    assert (r["rows_in"], r["rows_valid"], r["rows_out"], r["rows_dropped"]) == (5, 4, 2, 3)


def test_missing_bars_with_history_outside_the_calendar(spark):
    cal = spark.createDataFrame(
        [(D + dt.timedelta(days=i), "full") for i in range(5)], "day date, session string")
    silver = kpis_silver(spark, [-3, 2, 9])
    got = sorted(r["date"] for r in reports.missing_bars(silver, cal).collect())
    assert got == [D, D + dt.timedelta(days=1), D + dt.timedelta(days=3), D + dt.timedelta(days=4)]


def test_missing_bars_after_a_bar_on_a_day_the_calendar_lacks(spark):
    cal = spark.createDataFrame(
        [(D + dt.timedelta(days=i), "full") for i in (0, 2, 3, 4)], "day date, session string")
    silver = kpis_silver(spark, [1, 4])
    got = sorted(r["date"] for r in reports.missing_bars(silver, cal).collect())
    assert got == [D + dt.timedelta(days=2), D + dt.timedelta(days=3)]
