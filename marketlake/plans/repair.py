"""Repairs of stored history: price restatements and missing bars.

Both jobs compare the vendor's bars with Silver, change only what differs, and refresh Gold for the
tickers that changed. Changed bars are logged before Silver is written, so a stopped job is
finished by its next run, and a repeated one changes nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.util import finite_or_null
from marketlake.operators import quality, vendor
from marketlake.plans import build, refine
from marketlake.plans.land import landed_text
from marketlake.schemas import SILVER_COLUMNS
from marketlake.sources import bronze, changes
from marketlake.sources import lake as lake_io
from marketlake.sources.lake import Lake
from marketlake.sources.storage import stage

log = logging.getLogger(__name__)

PRICES = ("open", "high", "low", "close")


def restated(silver: DataFrame, current: DataFrame) -> DataFrame:
    """`silver` on the price adjustment of `current` (clean vendor bars), with column changed.

    On a common date, where both have a finite close, the stored prices become the current ones. An
    earlier bar is multiplied by what the next common date was multiplied by. Bars after a ticker's
    last common date stay. One sort per ticker finds each bar's next common date.
    """
    theirs = current.where(finite_or_null("close").isNotNull()).select(
        "date", "ticker", F.struct(*PRICES).alias("now"))
    both = silver.join(theirs, ["date", "ticker"], "left").withColumn(
        "now", F.when(finite_or_null("close").isNotNull(), F.col("now")))
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    factor = F.coalesce(F.last(F.col("now.close") / F.col("close"), ignorenulls=True).over(later), F.lit(1.0))
    new = both.withColumn("factor", factor).withColumn("new", F.when(F.col("now").isNotNull(), F.col("now")).otherwise(
        F.struct(*[(F.col(c) * F.col("factor")).alias(c) for c in PRICES])))
    return new.select(*[F.col(f"new.{c}").alias(c) if c in PRICES else c for c in SILVER_COLUMNS],
                      (~F.col("new").eqNullSafe(F.struct(*PRICES))).alias("changed"))


def restate_prices(spark: SparkSession, vendor_rows: DataFrame, symbols: DataFrame, lake: Lake,
                   ingest_ts: str = "2026-01-31T18:00:00") -> DataFrame:
    """Bring stored Silver onto the vendor's current price adjustment and refresh Gold; returns it."""
    latest = vendor.latest_fetch(vendor.extract_bars(vendor_rows, symbols))
    current = quality.clean_bars(landed_text(latest, ingest_ts))
    _replace_planned(spark, lake.silver)  # factors would be wrong on half-restated bars
    changed = stage(restated(lake_io.read_silver(spark, lake.silver), current).where("changed"), "restated")
    if not changed.isEmpty():
        changes.save(changed, lake.silver, changes.FOR_SILVER)
        _replace_planned(spark, lake.silver)
    build.catch_up(spark, lake.silver, lake.gold)
    return lake_io.read_gold(spark, lake.gold)


def _replace_planned(spark: SparkSession, silver_root: str) -> None:
    """Write planned bars over the stored ones, also those that a stopped run has left."""
    for entry in changes.pending(spark, silver_root, changes.FOR_SILVER):
        planned = changes.read(spark, [entry])
        changes.save(planned, silver_root)
        # Silver is replaced by whole bar dates; dates without a planned bar are left alone.
        others = (lake_io.read_silver(spark, silver_root)
                  .join(planned.select("date").distinct(), "date", "left_semi")
                  .join(planned, ["date", "ticker"], "left_anti"))
        lake_io.write_silver(stage(others.unionByName(planned), "planned"), silver_root)
        changes.settle(spark, [entry])


@dataclass(frozen=True)
class GapReport:
    """Ticker-days that the vendor has and Silver lacked: how many now have a bar, and how many not."""
    filled: int
    left: int


def fill_gaps(spark: SparkSession, vendor_rows: DataFrame, symbols: DataFrame, lake: Lake,
              ingest_ts: str = "2026-01-31T18:00:00") -> GapReport:
    """Land the tracked universe's bars for ticker-days that Silver lacks, refine them and refresh Gold."""
    stored = lake_io.read_silver(spark, lake.silver).select("date", F.col("ticker").alias("symbol"))
    missing = (vendor.latest_fetch(vendor.extract_bars(vendor_rows, symbols))
               .withColumn("date", F.to_date("bar_time")).join(stored, ["date", "symbol"], "left_anti"))
    landed = stage(landed_text(missing.select(*vendor_rows.columns), ingest_ts), "gaps")
    gaps = landed.select(F.col("date").cast("date").alias("date"), "ticker").distinct()
    n_gaps = gaps.count()
    if n_gaps:
        bronze.write_bronze(landed, lake.bronze)
        refine.refine(spark, landed, lake.silver, track_changes=True)
    build.catch_up(spark, lake.silver, lake.gold)
    filled = gaps.join(lake_io.read_silver(spark, lake.silver), ["date", "ticker"], "left_semi").count()
    report = GapReport(filled, n_gaps - filled)
    log.info("gaps: %d filled, %d left", report.filled, report.left)
    return report
