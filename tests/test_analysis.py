"""Analysis jobs on small made-up series, where each rule can be seen."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketlake.operators import analysis, kpis, quality, reports, serving
from marketlake.schemas import SERVING_SCHEMA, SILVER_SCHEMA

INF, NAN = float("inf"), float("nan")


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def silver(spark, series):
    return spark.createDataFrame(
        [(day(n), ticker, *([bar] * 4 if not isinstance(bar, tuple) else bar), 10, None)
         for ticker, bars in series.items() for n, bar in enumerate(bars) if bar is not None], SILVER_SCHEMA)


def by_ticker(df):
    return {r.ticker: r for r in df.collect()}


def test_risk_takes_the_earliest_of_equal_peaks_and_falls(spark):
    gold = kpis.compute_kpis(silver(spark, {
        "TIES": [10.0, 10.0, 5.0, 10.0, 5.0, 9.0], "RISES": [1.0, 2.0, INF, 3.0], "ONE": [7.0],
        "SUNK": [4.0, 8.0, 2.0, 7.9], "LOW": [3.0, 2.9999999, 3.0]}))
    got = by_ticker(analysis.risk_report(gold))
    assert got["TIES"][1:] == (6, got["TIES"].volatility_pct, -50.0, day(0), day(2), day(3))
    assert got["RISES"][3:] == (0.0, None, None, None) and got["RISES"].bars == 3
    assert got["ONE"][1:] == (1, None, 0.0, None, None, None)
    assert got["SUNK"][3:] == (-75.0, day(1), day(2), None)
    assert got["LOW"].max_drawdown_pct == 0 and got["LOW"].trough_date is None


def test_backtest_holds_only_after_the_signal(spark):
    rows = [("A", "bullish", 1.0), ("A", "bearish", 3.0), ("A", "bullish", 6.0), ("A", "bullish", 9.0), ("A", "bearish", 3.0),
            ("HELD", "bullish", 3.0), ("HELD", "bullish", 0.7), ("HELD", "bullish", 1.1), ("HELD", "bearish", 0.3),
            ("ONE", "bullish", 5.0), ("BIG", "bullish", 1e-300), ("BIG", "bullish", 1e300)]
    gold = spark.createDataFrame([(t, day(n), s, c) for n, (t, s, c) in enumerate(rows)],
                                 "ticker string, date date, ma_signal string, close double")
    got = by_ticker(analysis.signal_backtest(gold))
    assert got["A"][1:] == (4, 3, 2, pytest.approx(1.5), 3.0)
    assert got["HELD"].signal_growth == got["HELD"].hold_growth and got["HELD"].entries == 1
    assert got["ONE"][1:] == (0, 0, 0, 1.0, 1.0)
    assert got["BIG"][1:] == (1, 1, 1, None, None)


def test_sectors_correlate_over_shared_days_only(spark):
    returns = {"A1": [1.0, 2.0, 4.0, None], "A2": [3.0, 2.0, 0.0, 1.0], "B": [1.0, 2.0, 3.0, 4.0],
               "C": [-1.0, -2.0, -3.0, None], "D": [None, None, None, 5.0], "OUT": [9.0] * 4}
    gold = spark.createDataFrame([(t, day(n), r) for t, values in returns.items() for n, r in enumerate(values)],
                                 "ticker string, date date, daily_return_pct double")
    symbols = spark.createDataFrame([(t, None if t == "OUT" else t[0], True) for t in returns],
                                    "ticker string, sector string, in_universe boolean")
    got = {(r.sector_a, r.sector_b): (r.days, r.correlation) for r in analysis.sector_correlation(gold, symbols).collect()}
    # A is 2, 2, 2 on the days it shares with C: constant, so there is no correlation.
    assert got[("A", "C")] == (3, None) and got[("B", "C")] == (3, pytest.approx(-1))
    assert got[("A", "D")] == got[("B", "D")] == (1, None) and ("C", "D") not in got and len(got) == 5


@pytest.mark.parametrize("period, starts", [("week", [day(0), day(7)]), ("month", [day(0)]),
                                            ("quarter", [day(0)]), ("year", [day(0)])])
def test_periods_take_first_open_and_last_close(spark, period, starts):
    bars = [(None, 5.0, 2.0, 3.0), (9.0, NAN, None, 4.0), *[None] * 5, (6.0, NAN, NAN, 5.0)]
    got = sorted(analysis.period_bars(silver(spark, {"A": bars}), period).collect(), key=lambda r: r.period_start)
    assert [r.period_start for r in got] == starts
    assert got[0].open is None and got[0].high == 5.0 and got[0].low == 2.0 and got[0].return_pct is None
    assert got[-1].close == 5.0 and sum(r.bars for r in got) == 3 and sum(r.volume for r in got) == 30
    if period == "week":
        assert got[1].high is None and got[1].return_pct == 25.0 and not math.isnan(got[1].open)
    with pytest.raises(ValueError):
        analysis.period_bars(silver(spark, {}), "decade")


def test_snapshots_tell_added_removed_and_changed_keys(spark):
    def row(load, ticker, close, signal=None, stamp=None):
        return (day(load), day(0), ticker, close, *[None] * 4, signal, None, None, None, stamp)

    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SERVING_SCHEMA)
    loads = spark.createDataFrame([
        row(0, "STAYS", 1), row(5, "STAYS", 1, None, dt.datetime(2024, 1, 1)), row(9, "STAYS", 1), row(0, "BACK", 1),
        row(9, "BACK", 1), row(0, "MOVES", 1), row(5, "MOVES", 2, "x"), row(9, "MOVES", 2), row(5, "NEW", 3)],
        f"load_date date, {names}".replace("close decimal(10,4)", "close int")).withColumn("close", serving.F.col("close").cast("decimal(10,4)"))
    got = {(r.load_date, r.ticker): (r.change, r.changed_columns) for r in serving.snapshot_diff(loads).collect()}
    assert got == {(day(5), "BACK"): ("removed", []), (day(9), "BACK"): ("added", []),
                   (day(5), "MOVES"): ("changed", ["close", "ma_signal"]), (day(9), "MOVES"): ("changed", ["ma_signal"]),
                   (day(5), "NEW"): ("added", []), (day(9), "NEW"): ("removed", [])}
    plan = serving.snapshot_diff(loads)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") <= 2  # one with the list of loads, none per load


def test_benchmark_without_spread_gives_no_slope(spark):
    returns = {"M": [1.0, 3.0, None, 5.0], "TWICE": [2.0, 6.0, 9.0, 10.0], "FLAT": [1.0, 1.0, 1.0, 1.0],
               "ONE": [None, 4.0, 4.0, None], "NEVER": [None, None, 7.0, None]}
    gold = spark.createDataFrame([(t, day(n), r, n + 1.0) for t, values in returns.items() for n, r in enumerate(values)],
                                 "ticker string, date date, daily_return_pct double, close double")
    got = by_ticker(analysis.benchmark_report(gold, "M"))
    assert got["TWICE"][1:] == (3, pytest.approx(2.0), pytest.approx(1.0), 1.0)
    assert got["FLAT"][1:] == (3, 0.0, None, 1.0) and got["ONE"][1:] == (1, None, None, 1.0)
    assert "NEVER" not in got and "M" not in got
    flat = by_ticker(analysis.benchmark_report(gold, "FLAT"))
    assert flat["TWICE"].beta is None and flat["TWICE"].correlation is None
    assert analysis.benchmark_report(gold, "missing").count() == 0


def test_rotation_buys_the_strongest_of_the_month_before(spark):
    jan, feb, april = dt.date(2024, 1, 31), dt.date(2024, 2, 20), dt.date(2024, 4, 2)
    gold = spark.createDataFrame(
        [("B", jan, 5.0, 10.0), ("A", jan, 5.0, 10.0), ("C", jan, 1.0, 10.0), ("NEW", jan, None, 1.0), ("OUT", jan, 9.0, 1.0),
         ("A", feb, None, 20.0), ("C", feb, None, 5.0), ("A", april, 1.0, 1.0)],
        "ticker string, date date, monthly_return_pct double, close double")
    symbols = spark.createDataFrame([(t, t != "OUT") for t in ("A", "B", "C", "NEW", "OUT")], "ticker string, in_universe boolean")
    got = sorted(map(tuple, analysis.rotation_backtest(gold, symbols, 2).collect()))
    assert got == [(dt.date(2024, 2, 1), 3, ["A", "B"], 1.5, pytest.approx(3.5 / 3)), (dt.date(2024, 4, 1), 0, [], None, None)]


def test_versions_give_back_every_earlier_state(spark):
    """Made-up deliveries of one bar: a loser, a repeat, a correction and one that takes it back."""
    landed = spark.createDataFrame(
        [("2024-01-02", "A", close, "7", f"2024-01-{stamp}T00:00:00", "2024", "01", run) for close, stamp, run in [
            ("1.0", "05", "03"), ("9.0", "04", "04"), ("1.0", "06", "05"), ("2.0", "07", "06"), ("0", "09", "07"), ("1.0", "08", "08")]]
        + [("2024-01-02", "A", "5.0", "7", "2024-01-30T00:00:00", "2024", "13", "77")],
        "date string, ticker string, close string, volume string, ingest_ts string, year string, month string, day string"
    ).selectExpr("*", "close AS open", "'NaN' AS high", "CAST(null AS string) AS low")
    versions = analysis.bar_versions(landed)
    spans = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.close) for r in versions.collect())
    assert spans == [(3, 6, 1.0), (6, 8, 2.0), (8, None, 1.0)]
    for run in range(2, 10):
        want = quality.clean_bars(landed.where(f"month = '01' and int(day) <= {run}")).drop("ingest_ts")
        got = analysis.silver_as_of(versions, dt.date(2024, 1, run)).select(*want.columns)
        assert list(map(str, got.collect())) == list(map(str, want.collect()))


def test_coverage_counts_due_days_from_listing_to_delisting(spark):
    bars = silver(spark, {"HOLES": [1.0, None, 1.0, None, None, None], "EARLY": [1.0]})
    calendar = spark.createDataFrame([(day(n), "closed" if n == 3 else "full") for n in range(8)], "day date, session string")
    symbols = spark.createDataFrame(
        [("HOLES", day(0), None, True), ("EARLY", day(1), day(2), True), ("NEVER", day(4), None, True),
         ("LATER", day(9), None, True), ("OUT", day(0), None, False)],
        "ticker string, listed_on date, delisted_on date, in_universe boolean")
    got = {r.ticker: tuple(r)[1:] for r in reports.universe_coverage(bars, symbols, calendar, day(5)).collect()}
    assert got == {"HOLES": (5, 2, day(2), 2), "EARLY": (2, 0, day(0), 2), "NEVER": (2, 0, None, 2), "LATER": (0, 0, None, 0)}
