"""Cleaning edge cases on small, hand-built landed rows."""

from __future__ import annotations

import datetime as dt

from marketlake.operators import quality
from marketlake.schemas import BRONZE_SCHEMA


def landed(spark, rows):
    full = []
    for r in rows:
        base = dict(date="2024-01-15", open="1", high="2", low="0.5", close="1.5", adj_close=None,
                    volume="100", ticker="AAA", ingest_ts="2024-01-15T18:00:00", year="2024",
                    month="01", day="15")
        base.update(r)
        full.append(tuple(base[f.name] for f in BRONZE_SCHEMA.fields))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_text_parsing(spark):
    df = landed(spark, [
        dict(date="2024-01-15 00:00:00-05:00", volume="12.7", close="Infinity"),
        dict(date="bad", volume="12.0", close="n/a", open="12d"),
        dict(date="2024-02-30", volume="-1", close="NaN", low=""),
        dict(date=None, volume="1e3", close=" 7.25 "),
    ])
    got = quality.cast_bars(df).collect()
    assert got[0]["date"] == dt.date(2024, 1, 15)
    assert got[0]["volume"] == 12 and got[0]["close"] == float("inf")
    assert got[1]["date"] is None and got[1]["volume"] == 12
    assert got[1]["close"] is None and got[1]["open"] is None
    assert got[2]["date"] is None and got[2]["volume"] == -1 and got[2]["low"] is None
    assert got[2]["close"] != got[2]["close"]
    assert got[3]["volume"] == 1000 and got[3]["close"] == 7.25


def test_validation_rules_and_reasons(spark):
    df = landed(spark, [
        dict(ticker=None), dict(close="NaN"), dict(close="-1"), dict(close="0"),
        dict(volume="-1"), dict(volume="0"), dict(close="Infinity"),
        dict(open=None, high="1", low="2"),
    ])
    kept = quality.valid_bars(quality.cast_bars(df)).collect()
    assert len(kept) == 3
    reasons = sorted(r["reason"] for r in quality.rejected_rows(df).collect())
    assert reasons == ["close_not_positive", "close_not_positive", "missing_field",
                       "missing_field", "volume_negative"]


def test_invalid_newer_copy_never_wins(spark):
    df = landed(spark, [
        dict(close="10", ingest_ts="2024-01-15T18:00:00"),
        dict(close="0", ingest_ts="2024-01-16T18:00:00"),
    ])
    out = quality.clean_bars(df).collect()
    assert len(out) == 1 and out[0]["close"] == 10.0


def test_winner_order(spark):
    df = landed(spark, [
        dict(close="10", ingest_ts="2024-01-15T18:00:00.5"),
        dict(close="11", ingest_ts="2024-01-15T18:00:00"),
        dict(close="12", ingest_ts=None),
        dict(close="9", ingest_ts="2024-01-15T18:00:00.500000", volume="101"),
        dict(ticker="BBB", close="5", ingest_ts=None),
        dict(ticker="BBB", close="6", ingest_ts=None),
        dict(ticker="bbb", close="7"),
    ])
    out = {r["ticker"]: r for r in quality.clean_bars(df).collect()}
    assert out["AAA"]["close"] == 10.0
    assert out["BBB"]["close"] == 6.0
    assert out["bbb"]["close"] == 7.0


def test_extra_columns_dropped(spark):
    df = landed(spark, [dict(adj_close="1.4")])
    assert quality.clean_bars(df).columns == ["date", "ticker", "open", "high", "low", "close",
                                              "volume", "ingest_ts"]
