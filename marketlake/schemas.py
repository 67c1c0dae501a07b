"""Schemas of the three lake layers and of the serving table.

Bronze is raw text exactly as landed, Silver is one typed bar per (date, ticker),
Gold adds the per-ticker indicators, and the serving table is Gold conformed to
the relational schema that dashboards query.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a landed bar, all text. adj_close is an extra vendor column that the
# cleaning job drops; year/month/day are the zero-padded run-date partition values.
BRONZE_COLUMNS = [
    "date", "open", "high", "low", "close", "adj_close", "volume",
    "ticker", "ingest_ts", "year", "month", "day",
]
BRONZE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in BRONZE_COLUMNS])

# Text columns written into each landed CSV file (the ticker and run date live in the
# folder names as well, but the ticker is also kept in the file body).
BRONZE_FILE_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume", "ticker", "ingest_ts"]

SILVER_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume", "ingest_ts"]
SILVER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("ticker", T.StringType(), True),
    T.StructField("open", T.DoubleType(), True),
    T.StructField("high", T.DoubleType(), True),
    T.StructField("low", T.DoubleType(), True),
    T.StructField("close", T.DoubleType(), True),
    T.StructField("volume", T.LongType(), True),
    T.StructField("ingest_ts", T.StringType(), True),
])

# Order of the typed columns produced by casting landed text.
CAST_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker", "ingest_ts"]

GOLD_COLUMNS = [
    "date", "ticker", "open", "high", "low", "close", "volume",
    "daily_return_pct", "monthly_return_pct", "ma_50", "ma_200", "ma_signal",
    "avg_volume_30d", "volume_spike", "high_low_range_pct",
]
GOLD_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("ticker", T.StringType(), True),
    T.StructField("open", T.DoubleType(), True),
    T.StructField("high", T.DoubleType(), True),
    T.StructField("low", T.DoubleType(), True),
    T.StructField("close", T.DoubleType(), True),
    T.StructField("volume", T.LongType(), True),
    T.StructField("daily_return_pct", T.DoubleType(), True),
    T.StructField("monthly_return_pct", T.DoubleType(), True),
    T.StructField("ma_50", T.DoubleType(), True),
    T.StructField("ma_200", T.DoubleType(), True),
    T.StructField("ma_signal", T.StringType(), True),
    T.StructField("avg_volume_30d", T.LongType(), True),
    T.StructField("volume_spike", T.BooleanType(), True),
    T.StructField("high_low_range_pct", T.DoubleType(), True),
])

PRICE_DECIMAL = T.DecimalType(10, 4)
PERCENT_DECIMAL = T.DecimalType(8, 4)

# The serving table: primary key (date, ticker); ticker at most 10 characters; close required.
SERVING_COLUMNS = [
    "date", "ticker", "close", "daily_return_pct", "monthly_return_pct", "ma_50", "ma_200",
    "ma_signal", "avg_volume_30d", "volume_spike", "high_low_range_pct", "ingest_ts",
]
SERVING_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("ticker", T.StringType(), True),
    T.StructField("close", PRICE_DECIMAL, True),
    T.StructField("daily_return_pct", PERCENT_DECIMAL, True),
    T.StructField("monthly_return_pct", PERCENT_DECIMAL, True),
    T.StructField("ma_50", PRICE_DECIMAL, True),
    T.StructField("ma_200", PRICE_DECIMAL, True),
    T.StructField("ma_signal", T.StringType(), True),
    T.StructField("avg_volume_30d", T.LongType(), True),
    T.StructField("volume_spike", T.BooleanType(), True),
    T.StructField("high_low_range_pct", PERCENT_DECIMAL, True),
    T.StructField("ingest_ts", T.TimestampNTZType(), True),
])
SERVING_KEY = ["date", "ticker"]
SERVING_TICKER_MAX = 10
# Serving columns that carry values (everything except the key and the load stamp).
SERVING_VALUE_COLUMNS = [
    "close", "daily_return_pct", "monthly_return_pct", "ma_50", "ma_200",
    "ma_signal", "avg_volume_30d", "volume_spike", "high_low_range_pct",
]

VENDOR_COLUMNS = ["symbol", "bar_time", "open", "high", "low", "close", "volume", "fetched_at"]

# Landed shape of a vendor response: typed values, stamped with ticker and ingestion time.
LANDED_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker", "ingest_ts"]
