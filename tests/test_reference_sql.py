"""Each job against its reference SQL, run by DuckDB over the same tables.

The reference SQL states the result independently (DuckDB's own window frames,
HUGEINT arithmetic and text rounding). Ordered results must also match in order.
"""

from __future__ import annotations

import pytest

from marketlake import jobs
from marketlake.operators import analysis_sql
from marketlake.operators import reference_sql as ref
from tests.helpers import duck_rows, rows_of, same_bag

ORDERED = {"latest_prices", "monthly_ranking", "signal_summary", "price_history",
           "price_history_filtered", "return_heatmap", "range_history", "spike_alerts",
           "universe_latest_prices"}

CORE = ["cast_bars", "dq_required", "dq_ranges", "silver_from_feed", "rejected_rows", "gold_from_feed",
        "gold_as_of", "return_pct", "moving_average", "trend_signal", "volume_spike_flag",
        "volume_ratio", "latest_snapshot", "latest_prices", "price_history",
        "price_history_filtered", "return_heatmap", "spike_alerts", "monthly_ranking",
        "range_history", "signal_summary", "signal_split", "signal_split_history",
        "signal_split_by_sector", "universe_latest_prices", "trailing_period", "dq_report",
        "duplicate_report", "late_bar_report", "ingest_report", "missing_bars", "serving_schema",
        "constraint_report", "serving_insert_missing", "serving_upsert", "serving_reconcile",
        "extract_bars", "normalize_stamp", "read_bronze_day", "sector_returns", "signal_crossings"]

STORED = ["refine_silver", "build_gold", "gold_roundtrip", "publish_serving", "late_bar_correction", "gold_incremental",
          "land_bronze", "daily_run"]


def _check(spark, folder, name):
    got = rows_of(getattr(jobs, name)(spark, folder))
    want = duck_rows(folder, getattr(ref, name.upper() + "_SQL"))
    assert len(got) == len(want)
    assert same_bag(got, want)
    if name in ORDERED:
        assert got == want


@pytest.mark.parametrize("name", CORE)
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)


@pytest.mark.parametrize("name", ["silver_from_feed", "gold_from_feed", "latest_prices", "spike_alerts",
                                  "serving_reconcile", "duplicate_report", "missing_bars"])
def test_matches_reference_at_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", STORED)
def test_stored_jobs_match_reference(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def _nearly(rows):
    """Doubles to nine digits: products, deviations and correlations depend on the order of sums."""
    return [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row) for row in rows]


@pytest.mark.parametrize("name", ["risk_report", "signal_backtest", "sector_correlation", "period_bars",
                                  "serving_snapshot_diff", "restate_prices", "gap_backfill", "benchmark_report",
                                  "rotation_backtest", "bar_versions", "universe_coverage"])
def test_analysis_and_repairs_match_reference(spark, odd_dir, name):
    got = rows_of(getattr(jobs, name)(spark, odd_dir))
    want = duck_rows(odd_dir, getattr(analysis_sql, name.upper() + "_SQL"))
    assert same_bag(_nearly(got), _nearly(want))
