"""Runnable jobs over a folder of lake tables.

Each function takes a SparkSession and the folder holding the tables
(`bar_feed.parquet`, `vendor_bars.parquet`, `symbols.parquet`, `market_days.parquet`,
`kpi_snapshot.parquet`) and returns the job's result as a DataFrame. Parameters have
the defaults a daily dashboard refresh uses and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.parsing import parse_bar_date, parse_price, parse_volume
from marketlake.operators import dashboards as dash
from marketlake.operators import analysis, kpis, quality, reports, serving, vendor
from marketlake.plans import build, refine, repair, runs
from marketlake.plans.land import land
from marketlake.schemas import SILVER_COLUMNS
from marketlake.sources import bronze, tables
from marketlake.sources import lake as lake_io
from marketlake.sources.storage import scratch_path, stage

TODAY = dash.DEFAULT_TODAY


# -- Silver ------------------------------------------------------------------------

def silver_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Silver bars computed from every landed row."""
    return quality.clean_bars(tables.bar_feed(spark, root))


def gold_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Gold computed from every landed row."""
    return kpis.compute_kpis(silver_from_feed(spark, root))


def cast_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row cast to the typed Silver columns; nothing dropped."""
    return quality.cast_bars(tables.bar_feed(spark, root))


def dq_required(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows with date, ticker, close and volume present and close not NaN."""
    return quality.require_fields(quality.cast_bars(tables.bar_feed(spark, root)))


def dq_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Rows passing the presence rule with a positive close and non-negative volume."""
    typed = quality.cast_bars(tables.bar_feed(spark, root))
    return quality.check_ranges(quality.require_fields(typed))


def refine_silver(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job over all landed rows: one winning, typed bar per (date, ticker)
    written to Silver partitioned by bar date (with rows in/out/dropped reported),
    returned as read back from Silver."""
    lake = _lake(spark)
    refine.refine(spark, tables.bar_feed(spark, root), lake.silver)
    return lake_io.read_silver(spark, lake.silver)


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that fail validation, with the first rule each breaks."""
    return quality.rejected_rows(tables.bar_feed(spark, root))


# -- Gold and indicator series -------------------------------------------------------

def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """The indicator job: Silver from every landed row, then Gold over the full clean
    history replacing the Gold table (partitioned by ticker) and published to the
    serving table; returned as stored."""
    lake = _lake(spark)
    refine.refine(spark, tables.bar_feed(spark, root), lake.silver)
    return build.build_gold(spark, lake.silver, lake.gold, serving_root=lake.serving)


def return_pct(spark: SparkSession, root: str, periods: int = 5) -> DataFrame:
    """Percent change of close against `periods` rows earlier, per ticker."""
    return kpis.return_series(silver_from_feed(spark, root), periods)


def moving_average(spark: SparkSession, root: str, rows: int = 20, scale: int = 2) -> DataFrame:
    """Trailing mean of finite closes over up to `rows` rows, rounded to `scale` places."""
    return kpis.moving_average_series(silver_from_feed(spark, root), rows, scale)


def trend_signal(spark: SparkSession, root: str, fast: int = 20, slow: int = 100) -> DataFrame:
    """Fast and slow trailing means and the trend state (bullish/bearish/neutral) they imply."""
    return kpis.trend_signal_series(silver_from_feed(spark, root), fast, slow)


def volume_spike_flag(spark: SparkSession, root: str, factor=3) -> DataFrame:
    """The 30-row volume baseline and whether volume exceeds `factor` times it."""
    return kpis.volume_spike_series(silver_from_feed(spark, root), factor)


def volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Each Gold bar's volume over its 30-row baseline, rounded to 2 places."""
    return dash.with_volume_ratio(gold_from_feed(spark, root))


def gold_as_of(spark: SparkSession, root: str, as_of=dt.date(2023, 12, 29)) -> DataFrame:
    """Gold from bars dated on or before `as_of` only (the cutoff precedes indicators)."""
    return kpis.compute_kpis(kpis.history_until(silver_from_feed(spark, root), as_of))


# -- Dashboards ----------------------------------------------------------------------

def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every Gold row on the table-wide latest date."""
    return dash.latest_snapshot(gold_from_feed(spark, root))


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Latest close, day change and trend signal per ticker, by ticker."""
    return dash.latest_prices(gold_from_feed(spark, root))


def price_history(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Close and both averages for the last calendar year, by ticker then date."""
    return dash.price_history(gold_from_feed(spark, root), today)


def price_history_filtered(spark: SparkSession, root: str, tickers=("ZQZV",),
                           start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31)) -> DataFrame:
    """Price history for chosen tickers and an inclusive date range."""
    return dash.price_history_filtered(gold_from_feed(spark, root), tickers, start, end)


def return_heatmap(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Daily return of every ticker over the last 30 calendar days, by date then ticker."""
    return dash.return_heatmap(gold_from_feed(spark, root), today)


def spike_alerts(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Volume spikes of the last 30 calendar days with their ratio, newest first."""
    return dash.spike_alerts(gold_from_feed(spark, root), today)


def monthly_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Tickers by 30-row return on the latest date, highest first, nulls first."""
    return dash.monthly_ranking(gold_from_feed(spark, root))


def range_history(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Intraday range over the last 90 calendar days, by ticker then date."""
    return dash.range_history(gold_from_feed(spark, root), today)


def signal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Signal, close and both averages per ticker on the latest date."""
    return dash.signal_summary(gold_from_feed(spark, root))


def signal_split(spark: SparkSession, root: str) -> DataFrame:
    """Number of tickers per trend signal on the latest date."""
    return dash.signal_split(gold_from_feed(spark, root))


def signal_split_history(spark: SparkSession, root: str) -> DataFrame:
    """Tickers per trend signal on every date of Gold."""
    return dash.signal_split_history(gold_from_feed(spark, root))


def signal_split_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Latest-date signal split by the security master's sector."""
    return dash.signal_split_by_sector(gold_from_feed(spark, root), tables.symbols(spark, root))


def universe_latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Latest-prices tile for tracked symbols, with issuer name and sector."""
    return dash.universe_latest_prices(gold_from_feed(spark, root), tables.symbols(spark, root))


def return_matrix(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Heatmap grid: one row per date, one column per ticker, over the last 30 days."""
    return dash.return_matrix(gold_from_feed(spark, root), today)


def sector_returns(spark: SparkSession, root: str, today=TODAY, days: int = 30) -> DataFrame:
    """Mean daily return per sector and date of tracked tickers, last 30 days."""
    return dash.sector_returns(gold_from_feed(spark, root), tables.symbols(spark, root), today, days)


def signal_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a ticker's trend signal, with the averages at the change."""
    return dash.signal_crossings(gold_from_feed(spark, root))


def trailing_period(spark: SparkSession, root: str, today=TODAY, days: int = 7) -> DataFrame:
    """Gold rows from `today` minus `days` calendar days on, with no upper bound."""
    return dash.trailing(gold_from_feed(spark, root), today, days=days)


def risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Volatility and deepest fall from a peak per ticker, with the dates of fall and recovery."""
    return analysis.risk_report(gold_from_feed(spark, root))


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What following the trend signal would have earned per ticker, against holding throughout."""
    return analysis.signal_backtest(gold_from_feed(spark, root))


def sector_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How closely the daily returns of every two sectors of the tracked universe move together."""
    return analysis.sector_correlation(gold_from_feed(spark, root), tables.symbols(spark, root))


def period_bars(spark: SparkSession, root: str, period: str = "week") -> DataFrame:
    """Weekly, monthly, quarterly or yearly bars with the return from period to period."""
    return analysis.period_bars(silver_from_feed(spark, root), period)


def benchmark_report(spark: SparkSession, root: str, benchmark: str = "ZQZV") -> DataFrame:
    """How closely and how strongly every ticker's daily returns follow a benchmark ticker's."""
    return analysis.benchmark_report(gold_from_feed(spark, root), benchmark)


def rotation_backtest(spark: SparkSession, root: str, picks: int = 3) -> DataFrame:
    """What holding last month's strongest tracked tickers would have earned each month."""
    return analysis.rotation_backtest(gold_from_feed(spark, root), tables.symbols(spark, root), picks)


def bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each clean bar with the days on which it held, stored as a table."""
    return stage(analysis.bar_versions(tables.bar_feed(spark, root)), "bar-versions")


# -- Data-quality and delivery reports --------------------------------------------------

def dq_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed, valid, kept and dropped per run date."""
    return reports.dq_report(tables.bar_feed(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Bar keys delivered more than once, with copies, versions and the winner."""
    return reports.duplicate_report(quality.cast_bars(tables.bar_feed(spark, root)))


def late_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid bars landed after their bar date, per run date."""
    return reports.late_bar_report(tables.bar_feed(spark, root))


def ingest_report(spark: SparkSession, root: str, first=dt.date(2025, 12, 1),
                  last=dt.date(2025, 12, 31)) -> DataFrame:
    """Universe tickers delivered and missed per trading day."""
    return reports.ingest_report(tables.vendor_bars(spark, root), tables.symbols(spark, root),
                                 tables.market_days(spark, root), first, last)


def missing_bars(spark: SparkSession, root: str) -> DataFrame:
    """Trading days inside each ticker's clean history without a clean bar."""
    return reports.missing_bars(silver_from_feed(spark, root), tables.market_days(spark, root))


def universe_coverage(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Tracked tickers' bars against the trading days since their listing: absent, stale or with holes."""
    return reports.universe_coverage(silver_from_feed(spark, root), tables.symbols(spark, root),
                                     tables.market_days(spark, root), today)


# -- Serving table -------------------------------------------------------------------

def serving_schema(spark: SparkSession, root: str) -> DataFrame:
    """Gold conformed to the serving table's columns and types."""
    return serving.to_serving(gold_from_feed(spark, root))


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of conformed Gold breaking each serving-table rule."""
    return serving.constraint_report(gold_from_feed(spark, root))


def serving_insert_missing(spark: SparkSession, root: str) -> DataFrame:
    """The serving snapshot plus conformed Gold rows for keys it lacks."""
    return serving.insert_missing(tables.kpi_snapshot(spark, root),
                                  serving.serving_rows(gold_from_feed(spark, root)))


def serving_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Conformed Gold rows replacing or extending the serving snapshot."""
    return serving.upsert(tables.kpi_snapshot(spark, root),
                          serving.serving_rows(gold_from_feed(spark, root)))


def serving_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each key of the serving snapshot or fresh Gold as current, stale, missing or extra."""
    return serving.reconcile(tables.kpi_snapshot(spark, root),
                             serving.serving_rows(gold_from_feed(spark, root)))


def serving_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per load of the serving table, the keys added, removed or changed since the load before."""
    return serving.snapshot_diff(tables.serving_loads(spark, root))


# -- Vendor extraction and landing shape ---------------------------------------------------

def extract_bars(spark: SparkSession, root: str, start=dt.datetime(2025, 12, 1),
                 end=dt.datetime(2026, 1, 1)) -> DataFrame:
    """Tracked symbols' vendor bars in [start, end)."""
    return vendor.extract_bars(tables.vendor_bars(spark, root), tables.symbols(spark, root),
                               start, end)


def normalize_stamp(spark: SparkSession, root: str, ingest_ts: str = "2026-01-01T18:00:00") -> DataFrame:
    """Vendor rows in the landing shape with one ingestion stamp."""
    return vendor.stamp(tables.vendor_bars(spark, root), ingest_ts)


def read_bronze_day(spark: SparkSession, root: str, day=dt.date(2024, 3, 15)) -> DataFrame:
    """Every landed row filed under run date `day`, all columns as text."""
    feed = tables.bar_feed(spark, root)
    return feed.where((F.col("year") == f"{day.year:04d}") & (F.col("month") == f"{day.month:02d}")
                      & (F.col("day") == f"{day.day:02d}"))


# -- Storage round trips ---------------------------------------------------------------
# These jobs write under the session's shared checkpoint folder, in a new folder per
# run, and return what they read back.

def bronze_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Land every feed row as header CSV per ticker and run day, then read it back."""
    target = scratch_path(spark, "bronze")
    bronze.write_bronze(tables.bar_feed(spark, root), target)
    return bronze.read_bronze(spark, target)


def silver_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver partitioned by bar date and read the full history back."""
    target = scratch_path(spark, "silver")
    lake_io.write_silver(silver_from_feed(spark, root), target)
    return lake_io.read_silver(spark, target)


def gold_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Replace Gold partitioned by ticker, read it back and register it for dashboards."""
    target = scratch_path(spark, "gold")
    build.store_kpis(silver_from_feed(spark, root), target)
    gold = lake_io.read_gold(spark, target)
    lake_io.register_gold(gold)
    return gold


def publish_serving(spark: SparkSession, root: str) -> DataFrame:
    """Replace a Parquet serving table with conformed Gold and read it back."""
    return build.publish(spark, gold_from_feed(spark, root), scratch_path(spark, "serving"))


# -- Incremental cleaning and rebuilds ----------------------------------------------------

def _lake(spark: SparkSession) -> lake_io.Lake:
    """A new lake (bronze/silver/gold/serving) under the shared scratch folder."""
    return lake_io.Lake.under(scratch_path(spark, "lake"))


def silver_day_rerun(spark: SparkSession, root: str, day=dt.date(2024, 3, 15)) -> DataFrame:
    """Silver after refining every landed row, then refining run date `day` again."""
    feed = tables.bar_feed(spark, root)
    lake = _lake(spark)
    refine.refine(spark, feed, lake.silver)
    refine.refine(spark, refine.for_run_dates(feed, [day]), lake.silver)
    return lake_io.read_silver(spark, lake.silver)


def empty_day_skip(spark: SparkSession, root: str) -> DataFrame:
    """Silver after the cleaning job ran for closed days nothing was landed under."""
    feed = tables.bar_feed(spark, root)
    lake = _lake(spark)
    refine.refine(spark, feed, lake.silver)
    landed_days = feed.select(reports.run_date().alias("day")).distinct()
    closed = (tables.market_days(spark, root).where(F.col("session") == "closed")
              .select("day").join(landed_days, "day", "left_anti"))
    days = [r["day"] for r in closed.collect()]
    refine.refine(spark, refine.for_run_dates(feed, days), lake.silver)
    return lake_io.read_silver(spark, lake.silver)


def _split_at(feed: DataFrame, day) -> tuple[DataFrame, DataFrame]:
    """Landed rows filed before run date `day`, and those filed on it."""
    rd = reports.run_date()
    cut = F.lit(day).cast("date")
    return feed.where(rd < cut), feed.where(rd == cut)


def late_bar_correction(spark: SparkSession, root: str, day=dt.date(2025, 6, 30)) -> DataFrame:
    """Gold rows that run date `day`'s late bars and corrections change or add.

    Only keys delivered on `day` can change, so the earlier winners are compared at
    those keys only, and Gold is recomputed for the affected tickers only (tickers
    do not affect each other).
    """
    before_rows, day_rows = _split_at(tables.bar_feed(spark, root), day)
    before = stage(quality.clean_bars(before_rows), "silver-before")
    delivered = quality.clean_bars(day_rows)
    keys = ["date", "ticker"]
    old_at_keys = before.join(delivered.select(*keys), keys, "left_semi")
    new_at_keys = quality.dedupe_bars(old_at_keys.unionByName(delivered)).select(*SILVER_COLUMNS)
    changed = stage(new_at_keys.subtract(old_at_keys), "silver-changed")
    affected = changed.select("ticker").distinct()
    before_affected = before.join(affected, "ticker", "left_semi")
    after = before_affected.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
    return build.changed_gold_rows(before_affected, after, changed)


def gold_incremental(spark: SparkSession, root: str, day=dt.date(2025, 6, 30)) -> DataFrame:
    """Gold built from run dates before `day`, then refreshed in place with `day`."""
    before_rows, day_rows = _split_at(tables.bar_feed(spark, root), day)
    lake = _lake(spark)
    refine.refine(spark, before_rows, lake.silver)
    build.build_gold(spark, lake.silver, lake.gold)
    refine.refine(spark, day_rows, lake.silver, track_changes=True)
    build.catch_up(spark, lake.silver, lake.gold)
    return lake_io.read_gold(spark, lake.gold)


def backfill_range(spark: SparkSession, root: str, first=dt.date(2016, 1, 1),
                   last=dt.date(2025, 12, 31)) -> DataFrame:
    """Gold after refining and building every run date in [first, last] from scratch."""
    return runs.backfill(spark, tables.bar_feed(spark, root), _lake(spark), first, last)


def daily_run(spark: SparkSession, root: str, day=dt.date(2025, 12, 31), ingest_ts=None) -> DataFrame:
    """One scheduled run for `day` on top of the layers the landing zone's earlier run
    dates produced (Silver and Gold), refreshing Gold in place for what `day` changes."""
    feed = tables.bar_feed(spark, root)
    before_rows, day_rows = _split_at(feed, day)
    lake = _lake(spark)
    refine.refine(spark, before_rows, lake.silver)
    build.build_gold(spark, lake.silver, lake.gold, as_of=day)
    out = runs.daily_run(spark, tables.vendor_bars(spark, root), tables.symbols(spark, root),
                         tables.market_days(spark, root), lake, day, ingest_ts,
                         extra_landed=day_rows)
    return out["gold"]


def _stored_lake(spark: SparkSession, root: str) -> lake_io.Lake:
    """A new lake whose Silver and Gold hold every landed row."""
    lake = _lake(spark)
    refine.refine(spark, tables.bar_feed(spark, root), lake.silver)
    build.build_gold(spark, lake.silver, lake.gold)
    return lake


def restate_prices(spark: SparkSession, root: str) -> DataFrame:
    """Gold after stored history was brought onto the vendor's current price adjustment."""
    return repair.restate_prices(spark, tables.vendor_bars(spark, root), tables.symbols(spark, root),
                                 _stored_lake(spark, root))


def gap_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Gold after the vendor's bars were landed for tracked ticker-days that Silver lacked."""
    lake = _stored_lake(spark, root)
    repair.fill_gaps(spark, tables.vendor_bars(spark, root), tables.symbols(spark, root), lake)
    return lake_io.read_gold(spark, lake.gold)


# -- Landing ----------------------------------------------------------------------------

def land_bronze(spark: SparkSession, root: str, start=dt.date(2025, 12, 1), end=dt.date(2026, 1, 1),
                ingest_ts: str = "2026-01-01T18:00:00") -> DataFrame:
    """Land the universe's vendor bars for [start, end) and read the landed rows back."""
    target = scratch_path(spark, "bronze")
    land(spark, tables.vendor_bars(spark, root), tables.symbols(spark, root),
         tables.market_days(spark, root), target, start, end, ingest_ts)
    back = bronze.read_bronze(spark, target)
    return back.select(
        parse_bar_date(F.col("date")).alias("date"),
        parse_price(F.col("open")).alias("open"), parse_price(F.col("high")).alias("high"),
        parse_price(F.col("low")).alias("low"), parse_price(F.col("close")).alias("close"),
        parse_volume(F.col("volume")).alias("volume"),
        "ticker", "ingest_ts", "year", "month", "day")


# -- Dashboards from one read of Gold ---------------------------------------------------------

def dashboard_refresh(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """All seven dashboard results for `today` from one read of stored Gold.

    Gold is stored once and read once: only the slice the dashboards look at (the
    last year, and the latest date if older) is kept in memory, spilling to disk,
    while the seven results are written. Returns each result's name, row count and
    location.
    """
    from pyspark import StorageLevel
    gold_path = scratch_path(spark, "gold")
    build.store_kpis(silver_from_feed(spark, root), gold_path)
    gold = dash.dashboard_slice(lake_io.read_gold(spark, gold_path), today).persist(
        StorageLevel.MEMORY_AND_DISK)
    out_root = scratch_path(spark, "dashboards")
    results = dash.all_dashboards(gold, today)
    summary = []
    for name, df in results.items():
        path = f"{out_root}/{name}"
        df.write.parquet(path)
        summary.append((name, spark.read.parquet(path).count(), path))
    gold.unpersist()
    return spark.createDataFrame(summary, "dashboard string, rows bigint, path string")
