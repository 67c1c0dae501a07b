"""Cleaning of landed bars: cast, validate, quarantine and deduplicate.

Validation always precedes deduplication, so an invalid copy of a bar can never
displace a valid one. Deduplication is an aggregation (a max over an ordering struct)
rather than a window, so repeated copies are combined map-side before the shuffle:
a symbol re-delivered many times a day does not ship every copy across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.parsing import parse_bar_date, parse_ingest_ts, parse_price, parse_volume
from marketlake.schemas import SILVER_COLUMNS

REQUIRED_FIELDS = ["date", "ticker", "close", "volume"]

REASON_MISSING = "missing_field"
REASON_CLOSE = "close_not_positive"
REASON_VOLUME = "volume_negative"


def cast_bars(landed: DataFrame) -> DataFrame:
    """Landed text rows to the eight typed Silver columns; bad text becomes null.

    Nothing is dropped and casting never fails a row. Extra vendor columns and the
    run-date partition values are left out.
    """
    return landed.select(*typed_columns())


def typed_columns() -> list[Column]:
    """The eight typed Silver columns as expressions over landed text columns."""
    return [
        parse_bar_date(F.col("date")).alias("date"),
        parse_price(F.col("open")).alias("open"),
        parse_price(F.col("high")).alias("high"),
        parse_price(F.col("low")).alias("low"),
        parse_price(F.col("close")).alias("close"),
        parse_volume(F.col("volume")).alias("volume"),
        F.col("ticker").cast("string").alias("ticker"),
        F.col("ingest_ts").cast("string").alias("ingest_ts"),
    ]


def has_required() -> Column:
    """Date, ticker, close and volume present, and close not NaN (infinity passes)."""
    present = F.col("date").isNotNull() & F.col("ticker").isNotNull() \
        & F.col("close").isNotNull() & F.col("volume").isNotNull()
    return present & ~F.isnan(F.col("close"))


def in_range() -> Column:
    """Close strictly positive and volume not negative; open/high/low are not checked."""
    return (F.col("close") > 0) & (F.col("volume") >= 0)


def is_valid() -> Column:
    """Both validation rules: required fields present and values in range."""
    return has_required() & in_range()


def require_fields(typed: DataFrame) -> DataFrame:
    """Keep typed bars with every required field present and a non-NaN close."""
    return typed.where(has_required())


def check_ranges(typed: DataFrame) -> DataFrame:
    """Keep typed bars with a positive close and a non-negative volume."""
    return typed.where(in_range())


def valid_bars(typed: DataFrame) -> DataFrame:
    """Both validation rules in one filter."""
    return typed.where(is_valid())


def rejected_rows(landed: DataFrame) -> DataFrame:
    """Landed rows that fail validation, with their original text and a reason.

    Rejected rows plus the rows that pass account for every landed row exactly once.
    """
    typed = typed_columns()
    reason = (F.when(~F.coalesce(_required_of(typed), F.lit(False)), F.lit(REASON_MISSING))
              .when(~(typed[4] > 0), F.lit(REASON_CLOSE))
              .when(~(typed[5] >= 0), F.lit(REASON_VOLUME)))
    return (landed.select(*[F.col(c) for c in landed.columns], reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _required_of(typed: list[Column]) -> Column:
    date, _, _, _, close, volume, ticker, _ = typed
    return date.isNotNull() & ticker.isNotNull() & close.isNotNull() & volume.isNotNull() & ~F.isnan(close)


def winner_order() -> Column:
    """Ordering of copies of one bar: the greatest struct wins.

    Latest parsed ingest_ts first (null lowest), then the greatest close, volume,
    open, high and low (null lowest); the raw stamp text breaks any remaining tie.
    """
    return F.struct(
        parse_ingest_ts(F.col("ingest_ts")).alias("ts"),
        F.col("close"), F.col("volume"), F.col("open"), F.col("high"), F.col("low"),
        F.col("ingest_ts").alias("ts_text"),
    )


def dedupe_bars(valid: DataFrame) -> DataFrame:
    """One bar per (date, ticker): the winning copy under `winner_order`.

    A partial aggregation runs before the shuffle, so heavily duplicated keys are
    collapsed where they were read.
    """
    best = (valid.groupBy("date", "ticker")
            .agg(F.max(winner_order()).alias("w")))
    return best.select(
        "date", "ticker",
        F.col("w.open").alias("open"), F.col("w.high").alias("high"), F.col("w.low").alias("low"),
        F.col("w.close").alias("close"), F.col("w.volume").alias("volume"),
        F.col("w.ts_text").alias("ingest_ts"),
    )


def clean_bars(landed: DataFrame) -> DataFrame:
    """Landed text to Silver: cast, validate, deduplicate and project 8 columns."""
    return dedupe_bars(valid_bars(cast_bars(landed))).select(*SILVER_COLUMNS)
