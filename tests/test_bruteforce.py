"""Gold indicators against a brute-force, exact Python computation on random series."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators import kpis
from marketlake.schemas import SILVER_SCHEMA


def _round_text(x: float, places: int) -> float | None:
    if x is None or not math.isfinite(x):
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _pct(a, b):
    if a is None or b is None or b == 0:
        return None
    try:
        return _round_text((a - b) / b * 100, 4)
    except (OverflowError, ZeroDivisionError):
        return None


def _mean(values, places):
    finite = [Fraction(Decimal(repr(v))) for v in values if v is not None and math.isfinite(v)]
    if not finite:
        return None
    m = sum(finite) / len(finite)
    scaled = (m * 10 ** places * 2 + 1) // 2
    return float(Fraction(scaled, 10 ** places))


def brute_gold(rows):
    out = {}
    by_ticker = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        by_ticker.setdefault(r[1], []).append(r)
    for ticker, series in by_ticker.items():
        closes = [r[5] for r in series]
        vols = [r[6] for r in series]
        for i, r in enumerate(series):
            ma50, ma200 = _mean(closes[max(0, i - 49):i + 1], 2), _mean(closes[max(0, i - 199):i + 1], 2)
            frame = vols[max(0, i - 29):i + 1]
            base = (2 * sum(frame) + len(frame)) // (2 * len(frame))
            signal = ("bullish" if ma50 is not None and ma200 is not None and ma50 > ma200 else
                      "bearish" if ma50 is not None and ma200 is not None and ma50 < ma200 else "neutral")
            out[(r[0], ticker)] = (
                _pct(r[5], closes[i - 1]) if i >= 1 else None,
                _pct(r[5], closes[i - 30]) if i >= 30 else None,
                ma50, ma200, signal, base, r[6] > 2 * base, _pct(r[3], r[4]))
    return out


def _price(rnd: random.Random) -> float:
    kind = rnd.random()
    if kind < 0.05:
        return float("inf")
    if kind < 0.35:
        return rnd.uniform(0.5, 900.0)
    return round(rnd.uniform(0.5, 900.0), rnd.choice([2, 3, 4]))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10 ** 6), lengths=st.lists(st.integers(1, 260), min_size=1, max_size=3))
def test_gold_matches_exact_brute_force(spark, seed, lengths):
    rnd = random.Random(seed)
    rows = []
    for t, n in enumerate(lengths):
        day = dt.date(2018, 1, 1)
        for _ in range(n):
            day += dt.timedelta(days=rnd.choice([1, 1, 1, 2, 3]))
            close = _price(rnd)
            high = rnd.choice([None, close + 1 if math.isfinite(close) else 5.0])
            low = rnd.choice([None, 0.0, rnd.uniform(0.1, 100.0)])
            vol = rnd.choice([0, rnd.randint(0, 10 ** 9), 100])
            rows.append((day, f"T{t}", None, high, low, close, vol, "x"))
    gold = kpis.compute_kpis(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()
    want = brute_gold(rows)
    got = {(r["date"], r["ticker"]): (r["daily_return_pct"], r["monthly_return_pct"], r["ma_50"],
                                      r["ma_200"], r["ma_signal"], r["avg_volume_30d"],
                                      r["volume_spike"], r["high_low_range_pct"]) for r in gold}
    assert got == want


def test_means_take_closes_of_any_size(spark):
    """Frames with closes too large for exact decimals still average every finite close."""
    rnd = random.Random(5)
    closes = [10.0, 2e10] + [rnd.choice([rnd.uniform(1, 900), 10 ** rnd.uniform(9, 300), float("inf")])
                             for _ in range(230)] + [1.7e308] * 60 + [3.25] * 210
    day = dt.date(2018, 1, 1)
    rows = [(day + dt.timedelta(days=n), "T", None, None, None, close, 1, "x")
            for n, close in enumerate(closes)]
    gold = kpis.compute_kpis(spark.createDataFrame(rows, SILVER_SCHEMA)).orderBy("date").collect()
    assert gold[1]["ma_50"] == 10000000005.0
    for n, row in enumerate(gold):
        for name, size in (("ma_50", 50), ("ma_200", 200)):
            want = _mean(closes[max(0, n - size + 1):n + 1], 2)
            assert math.isclose(row[name], want, rel_tol=1e-13), (n, name)
    assert gold[-1]["ma_200"] == 3.25
