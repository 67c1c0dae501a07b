"""Dashboard results over Gold: latest-date tiles, trailing-period charts and splits.

"Latest" is always the table-wide maximum date, found with a one-row aggregate that
Spark runs as a scalar subquery: no unpartitioned window, no driver round trip.
Trailing periods are calendar intervals ending at a given `today`, inclusive and
without an upper bound, applied after the indicators were computed on full history.
Descending sorts put nulls first, as the serving database does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketlake.functions.indicators import rounded_mean, volume_ratio

DEFAULT_TODAY = dt.date(2025, 12, 31)


def _date(value) -> Column:
    return F.lit(value).cast("date") if not isinstance(value, Column) else value


def latest_date(gold: DataFrame) -> Column:
    """The table-wide maximum date as a scalar subquery column."""
    return gold.select(F.max("date")).scalar()


def latest_snapshot(gold: DataFrame) -> DataFrame:
    """Every Gold row on the latest date present anywhere in Gold."""
    return gold.where(F.col("date") == latest_date(gold))


def trailing(gold: DataFrame, today=DEFAULT_TODAY, days: int = 0, months: int = 0) -> DataFrame:
    """Rows with `date >= today - interval`, inclusive, with no upper bound.

    A period of 30 days spans 31 dates. Months step back by calendar month, with
    29 February landing on 28 February.
    """
    start = _date(today)
    if months:
        start = F.add_months(start, -months)
    if days:
        start = F.date_sub(start, days)
    return gold.where(F.col("date") >= start)


def slice_bars(gold: DataFrame, tickers, start, end) -> DataFrame:
    """Rows of the given tickers (exact text) with date in [start, end], inclusive."""
    tickers = list(tickers)
    if not tickers:
        return gold.where(F.lit(False))
    return gold.where(F.col("ticker").isin(tickers)
                      & F.col("date").between(_date(start), _date(end)))


def latest_prices(gold: DataFrame) -> DataFrame:
    """Latest close, day change and trend signal per ticker, by ticker."""
    return (latest_snapshot(gold)
            .select("ticker", F.col("close").alias("latest_close"),
                    F.col("daily_return_pct").alias("day_change_pct"), "ma_signal")
            .orderBy("ticker"))


def price_history(gold: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Close with both averages over the last calendar year, by ticker then date."""
    return (trailing(gold, today, months=12)
            .select("date", "ticker", "close", "ma_50", "ma_200")
            .orderBy("ticker", "date"))


def price_history_filtered(gold: DataFrame, tickers=("ZQZV",), start=dt.date(2024, 1, 1),
                           end=dt.date(2024, 12, 31)) -> DataFrame:
    """Price history for chosen tickers and an inclusive date range."""
    return (slice_bars(gold, tickers, start, end)
            .select("date", "ticker", "close", "ma_50", "ma_200")
            .orderBy("ticker", "date"))


def return_heatmap(gold: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Daily return of every ticker over the last 30 calendar days, by date then ticker."""
    return (trailing(gold, today, days=30)
            .select("date", "ticker", "daily_return_pct")
            .orderBy("date", "ticker"))


def with_volume_ratio(gold: DataFrame) -> DataFrame:
    """Each bar's volume against its 30-row baseline, rounded to 2 places."""
    return gold.select("date", "ticker", "volume", "avg_volume_30d",
                       volume_ratio("volume", "avg_volume_30d").alias("volume_ratio"),
                       "volume_spike")


def spike_alerts(gold: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Volume spikes of the last 30 calendar days with their ratio, newest first."""
    return (with_volume_ratio(trailing(gold, today, days=30).where(F.col("volume_spike")))
            .orderBy(F.col("date").desc(), F.col("volume_ratio").desc_nulls_first(), "ticker"))


def monthly_ranking(gold: DataFrame) -> DataFrame:
    """Tickers by 30-row return on the latest date, highest first, nulls first."""
    return (latest_snapshot(gold)
            .select("ticker", "monthly_return_pct")
            .orderBy(F.col("monthly_return_pct").desc_nulls_first(), "ticker"))


def range_history(gold: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Intraday range over the last 90 calendar days, by ticker then date."""
    return (trailing(gold, today, days=90)
            .select("date", "ticker", "high_low_range_pct")
            .orderBy("ticker", "date"))


def signal_summary(gold: DataFrame) -> DataFrame:
    """Signal, close and both averages per ticker on the latest date, by ticker."""
    return (latest_snapshot(gold)
            .select("ticker", "ma_signal", "close", "ma_50", "ma_200")
            .orderBy("ticker"))


def signal_split(gold: DataFrame) -> DataFrame:
    """Number of tickers per trend signal on the latest date."""
    return (latest_snapshot(gold).groupBy("ma_signal")
            .agg(F.count(F.lit(1)).alias("tickers")))


def signal_split_history(gold: DataFrame) -> DataFrame:
    """Tickers per signal on every date: trend breadth over time."""
    return gold.groupBy("date", "ma_signal").agg(F.count(F.lit(1)).alias("tickers"))


def signal_split_by_sector(gold: DataFrame, symbols: DataFrame) -> DataFrame:
    """Latest-date signal split by the security master's sector (null sector kept).

    The security master has one row per ticker, so the left join never multiplies
    rows; it is broadcast only when Spark's size estimate allows it.
    """
    master = symbols.select("ticker", "sector")
    return (latest_snapshot(gold).select("ticker", "ma_signal")
            .join(master, "ticker", "left")
            .groupBy("sector", "ma_signal").agg(F.count(F.lit(1)).alias("tickers")))


def universe_latest_prices(gold: DataFrame, symbols: DataFrame) -> DataFrame:
    """Latest-prices tile for tracked symbols only, labelled with name and sector.

    The latest date is taken among universe rows only.
    """
    universe = symbols.where(F.col("in_universe")).select("ticker", "name", "sector")
    tracked = gold.join(universe.select("ticker"), "ticker", "left_semi")
    latest = latest_snapshot(tracked)
    return (latest.join(universe, "ticker", "inner")
            .select("ticker", "name", "sector", F.col("close").alias("latest_close"),
                    F.col("daily_return_pct").alias("day_change_pct"), "ma_signal")
            .orderBy("ticker"))


def return_matrix(gold: DataFrame, today=DEFAULT_TODAY, tickers=None) -> DataFrame:
    """Heatmap grid: one row per date, one column per ticker holding the daily return.

    Column names are the tickers, in order; there may be tens of thousands of them. Pass `tickers`
    to fix the columns and skip the pass that finds them. Each date's cells are collected and laid
    out once, so the cost grows with the cells. Spark's pivot visits every column for every cell.
    """
    recent = trailing(gold, today, days=30)
    cells = recent.groupBy("date", "ticker").agg(F.max("daily_return_pct").alias("value"))
    if tickers is None:
        tickers = [r["ticker"] for r in recent.select("ticker").distinct().orderBy("ticker").collect()]
    tickers = list(tickers)
    value = cells.schema["value"].dataType
    schema = StructType([cells.schema["date"], *[StructField(str(t), value) for t in tickers]])

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [dict(zip(row["ticker"], row["value"])) for row in batch.select(["ticker", "value"]).to_pylist()]
            kind = batch.schema.field("value").type.value_type
            yield pa.RecordBatch.from_arrays(
                [batch["date"], *[pa.array([row.get(t) for row in rows], kind) for t in tickers]],
                ["date", *map(str, tickers)])

    dates = cells.groupBy("date").agg(F.collect_list(F.struct("ticker", "value")).alias("cells")).select(
        "date", F.col("cells.ticker").alias("ticker"), F.col("cells.value").alias("value"))
    return dates.orderBy("date").mapInArrow(lay_out, schema)


def dashboard_slice(gold: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """The Gold rows any of the seven dashboards can use: the trailing year (the
    widest period) and the table-wide latest date, whichever starts earlier."""
    start = F.least(F.add_months(_date(today), -12), latest_date(gold))
    return gold.where(F.col("date") >= start)


def all_dashboards(gold: DataFrame, today=DEFAULT_TODAY) -> dict[str, DataFrame]:
    """The seven dashboard results over one Gold DataFrame."""
    return {
        "latest_prices": latest_prices(gold),
        "price_history": price_history(gold, today),
        "return_heatmap": return_heatmap(gold, today),
        "spike_alerts": spike_alerts(gold, today),
        "monthly_ranking": monthly_ranking(gold),
        "range_history": range_history(gold, today),
        "signal_summary": signal_summary(gold),
    }


def sector_returns(gold: DataFrame, symbols: DataFrame, today=DEFAULT_TODAY, days: int = 30) -> DataFrame:
    """Mean daily return per (date, sector) of tracked tickers over a trailing period.

    Returns carry 4 decimals, so they are summed exactly as integers of 1e-4 and the
    mean is rounded half away from zero to 4 places; tickers counts the returns averaged. Tickers
    without a sector form the null-sector group.
    """
    universe = symbols.where(F.col("in_universe")).select("ticker", "sector")
    recent = (trailing(gold, today, days=days)
              .where(F.col("daily_return_pct").isNotNull())
              .join(universe, "ticker", "inner"))
    units = F.round(F.col("daily_return_pct") * 10000).cast("decimal(38,0)")
    grouped = recent.groupBy("date", "sector").agg(
        F.sum(units).alias("_total"), F.count(F.lit(1)).alias("tickers"))
    signed_mean = F.when(F.col("_total") >= 0, rounded_mean("_total", "tickers", 4, unit_scale=4)) \
        .otherwise(-rounded_mean(-F.col("_total"), F.col("tickers"), 4, unit_scale=4))
    return grouped.select("date", "sector", signed_mean.alias("mean_return_pct"), "tickers")


def signal_crossings(gold: DataFrame) -> DataFrame:
    """Rows where a ticker's trend signal differs from its previous row's signal: the
    golden (to bullish) and death (to bearish) crosses and returns to neutral."""
    from pyspark.sql import Window
    prev = F.lag("ma_signal").over(Window.partitionBy("ticker").orderBy("date"))
    return (gold.select("date", "ticker", prev.alias("previous_signal"), "ma_signal",
                        "close", "ma_50", "ma_200")
            .where(F.col("previous_signal").isNotNull() & (F.col("previous_signal") != F.col("ma_signal"))))
