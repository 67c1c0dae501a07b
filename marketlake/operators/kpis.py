"""Per-ticker daily indicators (the Gold layer).

Every indicator is a trailing function of a ticker's series in date order, where
"rows back" counts bars, not calendar days. All of them are computed in a single
window stage over `partitionBy("ticker").orderBy("date")`: one shuffle, one sort.

Trailing means do not use sliding frames, which Spark re-aggregates for every row
(cost rows x frame width). Instead each series carries running sums and counts
(incremental, constant work per row) and a frame of `n` rows is the running value
minus the one that ends `n` rows back. Sums are exact integers, so the means are exact; a
price is summed in three parts, since 64-bit sums cost far less than decimal ones.
Only closes too large for that are listed, and added up where a frame holds one.
A ticker's series holds at most one bar per date, so no window partition can grow
beyond the length of the calendar, whatever the number of landed copies.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.indicators import (
    PRICE_UNIT_SCALE, large_price, pct_change, price_parts, price_total, range_pct, rounded_mean, rounded_price_mean,
    trend_signal, volume_spike,
)
from marketlake.schemas import GOLD_COLUMNS, SILVER_COLUMNS

def series_window() -> Window:
    """Each ticker's bars in date order."""
    return Window.partitionBy("ticker").orderBy("date")

def running_window() -> Window:
    """From a ticker's first bar up to the current one."""
    return series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

_PARTS, _LARGE = ("_price_whole", "_price_nano", "_price_atto"), "_large_price"
_VOLUME, _ROW = "_volume_units", "_row"

@dataclass
class TrailingSpec:
    """Indicators wanted from one pass over each ticker's series.

    returns: output name -> periods (rows back) for percent returns of close.
    price_means: output name -> (rows, scale) for trailing means of finite closes.
    volume_means: output name -> rows for trailing means of volume rounded to an integer.
    """
    returns: dict[str, int] = field(default_factory=dict)
    price_means: dict[str, tuple[int, int]] = field(default_factory=dict)
    volume_means: dict[str, int] = field(default_factory=dict)

def with_trailing(df: DataFrame, spec: TrailingSpec) -> DataFrame:
    """Add the indicators in `spec` to a (date, ticker)-unique series of bars.

    Needs columns date, ticker, close and, for volume means, volume. Returns the input
    columns plus one column per requested indicator.
    """
    base_cols = [F.col(c) for c in df.columns]
    for name, n in [*spec.returns.items(), *[(k, rows) for k, (rows, _) in spec.price_means.items()],
                    *spec.volume_means.items()]:
        _positive(n, name)
    price_frames = sorted({rows for rows, _ in spec.price_means.values()})
    volume_frames = sorted(set(spec.volume_means.values()))

    values: list[Column] = []
    if spec.price_means:
        values += [part.alias(name) for name, part in zip(_PARTS, price_parts("close"))]
        values.append(large_price("close").alias(_LARGE))
    if spec.volume_means:
        values.append(F.col("volume").cast("decimal(20,0)").alias(_VOLUME))

    series, running = series_window(), running_window()
    totals = [F.lag("close", p).over(series).alias(f"_prev_{p}") for p in sorted(set(spec.returns.values()))]
    counts: list[tuple[str, list[int]]] = []
    sums: list[tuple[str, list[int]]] = []
    if spec.price_means:
        # Differences of running sums would lose small closes next to huge ones, so these are listed.
        totals.append(F.collect_list(_LARGE).over(running).alias(f"{_LARGE}_list"))
        counts += [(column, price_frames) for column in (_PARTS[0], _LARGE)]
        sums += [(column, price_frames) for column in _PARTS]
    if spec.volume_means:
        totals.append(F.row_number().over(series).alias(_ROW))
        sums.append((_VOLUME, volume_frames))
    totals += [total for kind, wanted in (("count", counts), ("sum", sums))
               for column, frames in wanted for total in _running_totals(kind, column, frames)]
    in_frames = [_frame_total(kind, column, rows) for kind, wanted in (("count", counts), ("sum", sums))
                 for column, frames in wanted for rows in frames]
    staged = df.select(*base_cols, *values).select("*", *totals).select("*", *in_frames)

    out: list[Column] = []
    for name, periods in spec.returns.items():
        out.append(pct_change(F.col("close"), F.col(f"_prev_{periods}")).alias(name))
    for name, (rows, scale) in spec.price_means.items():
        parts, count = [F.col(f"{c}_sum_{rows}") for c in _PARTS], F.col(f"{_PARTS[0]}_count_{rows}")
        exact = rounded_price_mean(parts, count, scale, rows)
        # Parts are divided before they are added, so that a sum of doubles can't overflow.
        n_large = F.col(f"{_LARGE}_count_{rows}")
        large = F.aggregate(_last_of(F.col(f"{_LARGE}_list"), n_large), F.lit(0.0), _add_part(rows))
        n = count + n_large
        rough = price_total(parts).cast("double") / F.lit(10.0 ** PRICE_UNIT_SCALE) / n + large * (F.lit(float(rows)) / n)
        out.append(F.when(n_large > 0, F.round(rough, scale)).otherwise(exact).alias(name))
    for name, rows in spec.volume_means.items():
        count = F.least(F.col(_ROW), F.lit(rows))
        out.append(rounded_mean(F.col(f"{_VOLUME}_sum_{rows}"), count, 0, as_double=False).alias(name))
    return staged.select(*base_cols, *out)

def _running_totals(kind: str, column: str, frames: list[int]) -> list[Column]:
    """Sum or count of a column up to each row, and up to the last row before each of its frames."""
    total = {"sum": F.sum, "count": F.count}[kind](column)
    ends = [series_window().rowsBetween(Window.unboundedPreceding, -rows) for rows in frames]
    return [total.over(running_window()).alias(f"{column}_{kind}"),
            *[total.over(end).alias(f"{column}_{kind}_before_{rows}") for rows, end in zip(frames, ends)]]

def _frame_total(kind: str, column: str, rows: int) -> Column:
    """Sum or count of a column over each row's last `rows` rows.

    A sum over only nulls is null, not 0 (a series may open with infinite closes), so it is taken as 0.
    """
    until, before = F.col(f"{column}_{kind}"), F.col(f"{column}_{kind}_before_{rows}")
    return (F.coalesce(until, F.lit(0)) - F.coalesce(before, F.lit(0))).alias(f"{column}_{kind}_{rows}")

def _last_of(values: Column, n: Column) -> Column:
    """The last `n` elements of an array."""
    return F.slice(values, F.size(values) - n.cast("int") + 1, n.cast("int"))

def _add_part(rows: int) -> Callable[[Column, Column], Column]:
    return lambda total, value: total + value / F.lit(float(rows))

def _positive(n: int, name: str) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"{name}: frame length must be a positive integer, got {n!r}")

GOLD_SPEC = TrailingSpec(
    returns={"daily_return_pct": 1, "monthly_return_pct": 30},
    price_means={"ma_50": (50, 2), "ma_200": (200, 2)},
    volume_means={"avg_volume_30d": 30},
)

def compute_kpis(silver: DataFrame, spike_factor=2) -> DataFrame:
    """Silver bars to Gold: one row per bar with the fifteen Gold columns.

    daily/monthly returns look 1 and 30 rows back; ma_50 and ma_200 average the
    finite closes of up to 50 and 200 rows (no warm-up) rounded to 2 places;
    avg_volume_30d averages up to 30 volumes rounded to an integer, and a bar spikes
    when its volume exceeds twice that baseline (the bar itself included); the range
    is `(high - low) / low * 100`; the signal compares the rounded averages.
    """
    bars = silver.select(*[c for c in SILVER_COLUMNS if c != "ingest_ts"])
    kpis = with_trailing(bars, GOLD_SPEC)
    return kpis.select(
        "date", "ticker", "open", "high", "low", "close", "volume",
        "daily_return_pct", "monthly_return_pct", "ma_50", "ma_200",
        trend_signal("ma_50", "ma_200").alias("ma_signal"),
        "avg_volume_30d",
        volume_spike("volume", "avg_volume_30d", spike_factor).alias("volume_spike"),
        range_pct("high", "low").alias("high_low_range_pct"),
    ).select(*GOLD_COLUMNS)

def history_until(df: DataFrame, as_of) -> DataFrame:
    """Bars dated on or before `as_of`; apply before indicators so no later bar counts."""
    return df.where(F.col("date") <= F.lit(as_of).cast("date"))

def return_series(silver: DataFrame, periods: int = 5) -> DataFrame:
    """Percent change of close against `periods` rows earlier, per ticker."""
    out = with_trailing(silver.select("date", "ticker", "close"),
                        TrailingSpec(returns={"return_pct": periods}))
    return out.select("date", "ticker", "return_pct")

def moving_average_series(silver: DataFrame, rows: int = 20, scale: int = 2) -> DataFrame:
    """Trailing mean of finite closes over up to `rows` rows, rounded to `scale` places."""
    out = with_trailing(silver.select("date", "ticker", "close"),
                        TrailingSpec(price_means={"ma": (rows, scale)}))
    return out.select("date", "ticker", "ma")

def trend_signal_series(silver: DataFrame, fast: int = 20, slow: int = 100) -> DataFrame:
    """Fast and slow trailing means (scale 2) and the trend state they imply."""
    out = with_trailing(silver.select("date", "ticker", "close"),
                        TrailingSpec(price_means={"ma_fast": (fast, 2), "ma_slow": (slow, 2)}))
    return out.select("date", "ticker", "ma_fast", "ma_slow",
                      trend_signal("ma_fast", "ma_slow").alias("signal"))

def volume_spike_series(silver: DataFrame, factor=3) -> DataFrame:
    """The 30-row volume baseline and whether volume exceeds `factor` times it."""
    if not factor > 0:
        raise ValueError(f"factor must be positive, got {factor!r}")
    out = with_trailing(silver.select("date", "ticker", "close", "volume"),
                        TrailingSpec(volume_means={"avg_volume_30d": 30}))
    return out.select("date", "ticker", "volume", "avg_volume_30d",
                      volume_spike("volume", "avg_volume_30d", factor).alias("spike"))
