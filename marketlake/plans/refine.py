"""Bronze to Silver: clean landed rows and merge the winners into Silver.

Silver is partitioned by bar date and always holds, per (date, ticker), the winning
copy over every run that delivered it. A run therefore merges its own winners with
the stored bars of the dates it touches and rewrites only those date partitions; a
rerun, or runs in any order, give the same Silver. A run date with no landed rows,
or only rejected rows, writes nothing and removes nothing.

Counts are taken with `observe` while the staged candidates are written, so the
landed rows are scanned once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import quality
from marketlake.operators.reports import run_date
from marketlake.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from marketlake.sources import changes
from marketlake.sources import lake as lake_io
from marketlake.sources.storage import remove_own, scratch_path


log = logging.getLogger(__name__)


@dataclass
class RefineReport:
    """What one cleaning run did."""
    rows_in: int = 0
    rows_valid: int = 0
    rows_out: int = 0
    rows_dropped: int = 0
    changed_bars: int = 0
    skipped: bool = False
    changed_path: str | None = None
    notes: list[str] = field(default_factory=list)


def for_run_dates(landed: DataFrame, run_dates=None, first=None, last=None) -> DataFrame:
    """Landed rows filed under the given run dates, or a run-date range (inclusive)."""
    rows = landed
    if run_dates is not None:
        spark = landed.sparkSession
        days = spark.createDataFrame([(d,) for d in run_dates], "run_date date")
        rows = rows.withColumn("_run_date", run_date()).join(
            F.broadcast(days).withColumnRenamed("run_date", "_run_date"), "_run_date", "left_semi"
        ).drop("_run_date")
    if first is not None:
        rows = rows.where(run_date() >= F.lit(first).cast("date"))
    if last is not None:
        rows = rows.where(run_date() <= F.lit(last).cast("date"))
    return rows


def _same_bar(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of `a` with no identical row (nulls equal) in `b`."""
    return a.select(*SILVER_COLUMNS).subtract(b.select(*SILVER_COLUMNS))


def refine(spark: SparkSession, landed: DataFrame, silver_root: str,
           track_changes: bool = False) -> RefineReport:
    """Clean `landed` (text rows) and merge its winning bars into Silver.

    With `track_changes`, the bars whose stored value changed (new keys or replaced
    copies) are logged before Silver is written, for `build.catch_up` to bring Gold up to date.
    """
    report = RefineReport()
    obs = Observation("refine_counts")
    typed = quality.cast_bars(landed).observe(
        obs, F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.coalesce(quality.is_valid(), F.lit(False))).alias("rows_valid"))
    candidates = quality.dedupe_bars(quality.valid_bars(typed)).select(*SILVER_COLUMNS)

    staged = scratch_path(spark, "silver-candidates")
    candidates.write.parquet(staged)
    counts = obs.get
    report.rows_in = int(counts.get("rows_in", 0) or 0)
    report.rows_valid = int(counts.get("rows_valid", 0) or 0)
    new = spark.read.schema(SILVER_SCHEMA).parquet(staged)
    report.rows_out = new.count()
    report.rows_dropped = report.rows_in - report.rows_out
    log.info("cleaning: %d rows in, %d valid, %d bars out, %d dropped",
             report.rows_in, report.rows_valid, report.rows_out, report.rows_dropped)
    if report.rows_in == 0:
        report.skipped = True
        report.notes.append("no landed rows: Silver left as it was")
        remove_own(spark, staged)
        return report
    if report.rows_out == 0:
        report.skipped = True
        report.notes.append("every landed row was rejected: Silver left as it was")
        remove_own(spark, staged)
        return report

    if not lake_io.exists(spark, silver_root):
        # First load: nothing to merge with; every winner is a changed bar.
        if track_changes:
            report.changed_path = changes.save(new, silver_root)
            report.changed_bars = report.rows_out
        lake_io.write_silver(new, silver_root)
        remove_own(spark, staged)
        return report

    # The bar dates a run touches are few (at most one per calendar day), so they are
    # listed and used as a static partition filter: only those Silver folders are read.
    dates = [r["date"] for r in lake_io.silver_dates(new).collect()]
    stored = lake_io.read_silver(spark, silver_root)
    touched = stored.where(F.col("date").isin(dates))
    merged = quality.dedupe_bars(touched.unionByName(new)).select(*SILVER_COLUMNS)
    merged_path = scratch_path(spark, "silver-merged")
    merged.write.parquet(merged_path)
    merged = spark.read.schema(SILVER_SCHEMA).parquet(merged_path)

    if track_changes:
        report.changed_path = changes.save(_same_bar(merged, touched), silver_root)
        report.changed_bars = changes.read(spark, [report.changed_path]).count()
    lake_io.write_silver(merged, silver_root)
    remove_own(spark, staged, merged_path)
    return report
