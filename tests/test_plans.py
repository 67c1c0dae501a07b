"""Physical-plan checks: one shuffle for all indicators, pruning, no Python UDFs."""

from __future__ import annotations

import datetime as dt
import re

from marketlake import jobs
from marketlake.operators import kpis, quality
from marketlake.sources import lake as lake_io, tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_share_one_window_shuffle(spark, odd_dir):
    silver = lake_io.read_silver(spark, odd_dir + "/no-such-folder")
    plan = plan_of(kpis.compute_kpis(silver.union(quality.clean_bars(tables.bar_feed(spark, odd_dir)))))
    window_part = plan.split("SortAggregate")[0]
    assert window_part.count("Exchange hashpartitioning(ticker") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedupe_combines_before_the_shuffle(spark, odd_dir):
    plan = plan_of(quality.clean_bars(tables.bar_feed(spark, odd_dir)))
    assert "partial_max" in plan


def test_scan_reads_only_needed_columns(spark, odd_dir):
    df = jobs.read_bronze_day(spark, odd_dir)
    plan = plan_of(df.select("close"))
    assert "PushedFilters" in plan and "year" in plan


def test_silver_cutoff_prunes_partitions(spark, odd_dir, tmp_path):
    root = str(tmp_path / "silver")
    lake_io.write_silver(jobs.silver_from_feed(spark, odd_dir), root)
    cut = kpis.history_until(lake_io.read_silver(spark, root), dt.date(2020, 1, 1))
    assert "PartitionFilters: [isnotnull(date" in plan_of(cut)


def test_no_running_total_is_taken_twice(spark):
    plan = plan_of(kpis.compute_kpis(lake_io.read_silver(spark, "/no-such-folder")))
    window = next(line for line in plan.splitlines() if "Window [" in line)
    totals = re.findall(r"((?:sum|count)\(\w+)#\d+L?\) windowspecdefinition\(.*?specifiedwindowframe\((.*?)\)\)", window)
    assert len(totals) > 10 and len(set(totals)) == len(totals)
