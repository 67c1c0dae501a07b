"""Reading the lake's named Parquet tables from a folder (any Hadoop file-system URI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where table `name` lives in the folder `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder: `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))


def bar_feed(spark: SparkSession, root: str) -> DataFrame:
    """Raw landed bars: every vendor column as text plus the run-date partition values."""
    return read_table(spark, root, "bar_feed")


def vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    """Vendor responses as fetched: symbol, bar time, prices, volume, fetch time."""
    return read_table(spark, root, "vendor_bars")


def symbols(spark: SparkSession, root: str) -> DataFrame:
    """The security master: one row per ticker, with sector and universe flag."""
    return read_table(spark, root, "symbols")


def market_days(spark: SparkSession, root: str) -> DataFrame:
    """The exchange calendar: one row per day with its session."""
    return read_table(spark, root, "market_days")


def serving_loads(spark: SparkSession, root: str) -> DataFrame:
    """The whole serving table as it stood after each load."""
    return read_table(spark, root, "serving_loads")


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The serving table as it stands before a load."""
    return read_table(spark, root, "kpi_snapshot")
