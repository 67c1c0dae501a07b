"""Dashboard semantics: table-wide latest date, calendar periods and sort orders."""

from __future__ import annotations

import datetime as dt

from marketlake.operators import dashboards as dash
from marketlake.schemas import GOLD_SCHEMA

TODAY = dt.date(2024, 3, 31)


def gold(spark, rows):
    full = []
    for r in rows:
        base = dict(date=TODAY, ticker="AAA", open=None, high=None, low=None, close=1.0, volume=10,
                    daily_return_pct=None, monthly_return_pct=None, ma_50=1.0, ma_200=1.0,
                    ma_signal="neutral", avg_volume_30d=5, volume_spike=False, high_low_range_pct=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in GOLD_SCHEMA.fields))
    return spark.createDataFrame(full, GOLD_SCHEMA)


def test_latest_is_table_wide(spark):
    g = gold(spark, [dict(ticker="AAA"), dict(ticker="BBB", date=TODAY - dt.timedelta(days=1))])
    assert [r["ticker"] for r in dash.latest_prices(g).collect()] == ["AAA"]
    assert [r["ticker"] for r in dash.signal_summary(g).collect()] == ["AAA"]


def test_thirty_day_boundary(spark):
    g = gold(spark, [dict(date=TODAY - dt.timedelta(days=30), ticker="IN"),
                     dict(date=TODAY - dt.timedelta(days=31), ticker="OUT"),
                     dict(date=TODAY + dt.timedelta(days=3), ticker="LATER")])
    assert {r["ticker"] for r in dash.return_heatmap(g, TODAY).collect()} == {"IN", "LATER"}


def test_year_back_from_leap_day(spark):
    leap = dt.date(2024, 2, 29)
    g = gold(spark, [dict(date=dt.date(2023, 2, 28), ticker="IN"),
                     dict(date=dt.date(2023, 2, 27), ticker="OUT")])
    assert [r["ticker"] for r in dash.price_history(g, leap).collect()] == ["IN"]


def test_nulls_first_in_descending_sorts(spark):
    g = gold(spark, [dict(ticker="A", monthly_return_pct=5.0), dict(ticker="B", monthly_return_pct=None),
                     dict(ticker="C", monthly_return_pct=7.0)])
    assert [r["ticker"] for r in dash.monthly_ranking(g).collect()] == ["B", "C", "A"]
    s = gold(spark, [dict(ticker="A", volume=30, avg_volume_30d=10, volume_spike=True),
                     dict(ticker="B", volume=1, avg_volume_30d=0, volume_spike=True),
                     dict(ticker="C", volume=50, avg_volume_30d=10, volume_spike=True),
                     dict(ticker="D", volume=50, avg_volume_30d=10, volume_spike=True,
                          date=TODAY - dt.timedelta(days=1))])
    got = [(r["ticker"], r["volume_ratio"]) for r in dash.spike_alerts(s, TODAY).collect()]
    assert got == [("B", None), ("C", 5.0), ("A", 3.0), ("D", 5.0)]


def test_ticker_order_is_byte_order(spark):
    g = gold(spark, [dict(ticker="b"), dict(ticker="B"), dict(ticker="A.B"), dict(ticker="AA")])
    assert [r["ticker"] for r in dash.latest_prices(g).collect()] == ["A.B", "AA", "B", "b"]


def test_filtered_history_and_empty_list(spark):
    g = gold(spark, [dict(ticker="AAA"), dict(ticker="aaa")])
    assert [r["ticker"] for r in dash.price_history_filtered(g, ["AAA"], TODAY, TODAY).collect()] == ["AAA"]
    assert dash.price_history_filtered(g, [], TODAY, TODAY).count() == 0


def test_signal_splits_and_matrix(spark):
    g = gold(spark, [dict(ticker="A", ma_signal="bullish"), dict(ticker="B", ma_signal="bullish"),
                     dict(ticker="C", ma_signal="bearish"),
                     dict(ticker="C", ma_signal="neutral", date=TODAY - dt.timedelta(days=1))])
    split = {r["ma_signal"]: r["tickers"] for r in dash.signal_split(g).collect()}
    assert split == {"bullish": 2, "bearish": 1}
    hist = dash.signal_split_history(g).collect()
    assert sum(r["tickers"] for r in hist) == 4
    m = dash.return_matrix(g.withColumn("daily_return_pct", g["close"]), TODAY)
    assert m.columns == ["date", "A", "B", "C"] and m.count() == 2


def test_matrix_of_more_tickers_than_a_pivot_takes(spark):
    spark.conf.set("spark.sql.pivotMaxValues", 2)
    try:
        g = gold(spark, [dict(ticker=t, daily_return_pct=v) for t, v in (("B", 1.5), ("A", None), ("C", -2.0))]
                 + [dict(ticker="B", daily_return_pct=3.0, date=TODAY - dt.timedelta(days=1))])
        rows = [tuple(r) for r in dash.return_matrix(g, TODAY).collect()]
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")
    assert rows == [(TODAY - dt.timedelta(days=1), None, 3.0, None), (TODAY, None, 1.5, -2.0)]


def test_empty_period_gives_empty_results(spark):
    g = gold(spark, [dict(ticker="A"), dict(ticker="B")])
    later = TODAY + dt.timedelta(days=400)
    m = dash.return_matrix(g, later)
    assert m.columns == ["date"] and m.count() == 0
    assert dash.spike_alerts(g, later).count() == 0
    assert dash.price_history(g, later).count() == 0
