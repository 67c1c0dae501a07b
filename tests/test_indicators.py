"""Indicator values computed by hand for small series."""

from __future__ import annotations

import datetime as dt

from marketlake.operators import dashboards as dash
from marketlake.operators import kpis
from marketlake.schemas import SILVER_SCHEMA

START = dt.date(2020, 1, 1)


def series(spark, closes, volumes=None, highs=None, lows=None, ticker="AAA"):
    volumes = volumes or [100] * len(closes)
    highs = highs or [None] * len(closes)
    lows = lows or [None] * len(closes)
    rows = [(START + dt.timedelta(days=i), ticker, None, highs[i], lows[i], float(c)
             if c is not None else None, volumes[i], "t") for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def gold_rows(spark, **kw):
    return kpis.compute_kpis(series(spark, **kw)).orderBy("date").collect()


def test_three_closes(spark):
    g = gold_rows(spark, closes=[100, 110, 99])
    assert [r["daily_return_pct"] for r in g] == [None, 10.0, -10.0]
    assert [r["ma_50"] for r in g] == [100.0, 105.0, 103.0]
    assert [r["ma_200"] for r in g] == [100.0, 105.0, 103.0]
    assert {r["ma_signal"] for r in g} == {"neutral"}


def test_rising_series(spark):
    g = gold_rows(spark, closes=list(range(1, 202)))
    assert g[29]["monthly_return_pct"] is None and g[30]["monthly_return_pct"] == 3000.0
    assert g[49]["ma_signal"] == "neutral"
    assert (g[50]["ma_50"], g[50]["ma_200"], g[50]["ma_signal"]) == (26.5, 26.0, "bullish")
    assert (g[200]["ma_50"], g[200]["ma_200"]) == (176.5, 101.5)


def test_falling_series(spark):
    g = gold_rows(spark, closes=[202 - i for i in range(1, 202)])
    assert (g[50]["ma_50"], g[50]["ma_200"], g[50]["ma_signal"]) == (175.5, 176.0, "bearish")


def test_rounded_averages_compare(spark):
    g = gold_rows(spark, closes=[100.0] * 50 + [100.10])
    assert g[50]["ma_50"] == 100.0 and g[50]["ma_200"] == 100.0 and g[50]["ma_signal"] == "neutral"


def test_half_cent_tie_rounds_up(spark):
    g = gold_rows(spark, closes=[1.00, 1.01])
    assert g[1]["ma_50"] == 1.01


def test_last_decimal_places_decide_a_tie(spark):
    for closes, mean in (([0.01, 0.02], 0.02), ([0.01, 0.019999999999999997], 0.01),
                         ([9999999999.99, 9999999999.98], 9999999999.99)):
        assert gold_rows(spark, closes=closes)[1]["ma_50"] == mean


def test_infinite_close_skipped_by_averages(spark):
    g = gold_rows(spark, closes=[10.0, float("inf"), 20.0])
    assert [r["ma_50"] for r in g] == [10.0, 10.0, 15.0]
    assert g[1]["daily_return_pct"] is None and g[2]["daily_return_pct"] is None


def test_volume_baseline_and_spike(spark):
    g = gold_rows(spark, closes=[1] * 30, volumes=[100] * 29 + [208])
    assert (g[29]["avg_volume_30d"], g[29]["volume_spike"]) == (104, False)
    g = gold_rows(spark, closes=[1] * 30, volumes=[100] * 29 + [209])
    assert (g[29]["avg_volume_30d"], g[29]["volume_spike"]) == (104, True)
    ratio = dash.with_volume_ratio(kpis.compute_kpis(series(spark, [1] * 30, [100] * 29 + [209])))
    assert ratio.orderBy("date").collect()[29]["volume_ratio"] == 2.01


def test_zero_baseline(spark):
    gold = kpis.compute_kpis(series(spark, [1, 1, 1], [0, 0, 1]))
    g = dash.with_volume_ratio(gold).orderBy("date").collect()
    assert (g[2]["avg_volume_30d"], g[2]["volume_spike"], g[2]["volume_ratio"]) == (0, True, None)


def test_range(spark):
    g = gold_rows(spark, closes=[1, 1, 1], highs=[102.0, 102.0, 102.0], lows=[100.0, 0.0, None])
    assert [r["high_low_range_pct"] for r in g] == [2.0, None, None]


def test_tickers_do_not_affect_each_other(spark):
    a = series(spark, [10, 11, 12, 13])
    b = series(spark, [50, 40, 30, 20], ticker="BBB")
    both = kpis.compute_kpis(a.unionByName(b)).where("ticker = 'AAA'").orderBy("date").collect()
    alone = kpis.compute_kpis(a).orderBy("date").collect()
    assert both == alone


def test_parameterised_series(spark):
    s = series(spark, list(range(1, 31)))
    r = kpis.return_series(s, 5).orderBy("date").collect()
    assert r[4]["return_pct"] is None and r[5]["return_pct"] == 500.0
    m = kpis.moving_average_series(s, 4, 1).orderBy("date").collect()
    assert m[3]["ma"] == 2.5 and m[9]["ma"] == 8.5
    t = kpis.trend_signal_series(s, 2, 5).orderBy("date").collect()
    assert t[0]["signal"] == "neutral" and t[5]["signal"] == "bullish"
    v = kpis.volume_spike_series(series(spark, [1] * 3, [10, 10, 100]), 3).orderBy("date").collect()
    assert (v[2]["avg_volume_30d"], v[2]["spike"]) == (40, False)


def test_appending_a_bar_leaves_earlier_rows_unchanged(spark):
    closes = [100 + (i * 7) % 13 for i in range(230)]
    before = kpis.compute_kpis(series(spark, closes)).orderBy("date").collect()
    after = kpis.compute_kpis(series(spark, closes + [50])).orderBy("date").collect()
    assert after[:-1] == before


def test_same_results_with_ansi_off(spark, odd_dir):
    from marketlake import jobs
    on = jobs.gold_from_feed(spark, odd_dir).collect()
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = jobs.gold_from_feed(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    key = lambda r: (r["ticker"], r["date"])
    assert sorted(on, key=key) == sorted(off, key=key)


def test_series_opening_with_infinite_closes(spark):
    closes = [float("inf"), float("inf")] + [10.0 + i for i in range(60)]
    g = gold_rows(spark, closes=closes)
    assert g[0]["ma_50"] is None and g[1]["ma_50"] is None
    assert g[2]["ma_50"] == 10.0
    # Row 51's frame (rows 2..51) drops both infinite closes: the mean of 10..59.
    assert g[51]["ma_50"] == 34.5
    assert g[51]["ma_200"] == 34.5


def test_one_pass_over_each_series(spark):
    plan = kpis.compute_kpis(series(spark, [1, 2]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1
    # Frames that start a fixed number of rows back are added up anew for every row.
    assert "RowFrame, -49" not in plan and "RowFrame, -199" not in plan


def test_large_closes_count_only_inside_their_frame(spark):
    closes = [1e12, 3e12] + [10.0] * 60
    m = kpis.moving_average_series(series(spark, closes), 4, 2).orderBy("date").collect()
    assert [r["ma"] for r in m[:6]] == [1e12, 2e12, 1333333333336.67, 1000000000005.0, 750000000007.5, 10.0]
