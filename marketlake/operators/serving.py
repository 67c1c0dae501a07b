"""Conforming Gold to the relational serving table, auditing it, and merging into it.

The serving table has twelve columns with decimal prices and percentages, a primary
key (date, ticker), a required close and tickers of at most ten characters. Merges
are set operations on the key: an anti join plus a union, one shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.schemas import (
    PERCENT_DECIMAL, PRICE_DECIMAL, SERVING_COLUMNS, SERVING_KEY, SERVING_TICKER_MAX,
    SERVING_VALUE_COLUMNS,
)

PRICE_COLUMNS = ["close", "ma_50", "ma_200"]
PERCENT_COLUMNS = ["daily_return_pct", "monthly_return_pct", "high_low_range_pct"]


def _conform(c: str) -> Column:
    # Double to decimal rounds the double's shortest decimal form half up; values that
    # are not finite or do not fit the precision become null.
    target = PRICE_DECIMAL if c in PRICE_COLUMNS else PERCENT_DECIMAL
    return F.col(c).try_cast(target)


def to_serving(gold: DataFrame, ingest_ts=None) -> DataFrame:
    """Gold rows in the serving table's twelve columns and types.

    open, high, low and volume are dropped; ingest_ts is the given load time, or null.
    Tickers are not shortened here (see `serving_constraints`).
    """
    stamp = (F.lit(ingest_ts).try_cast("timestamp_ntz") if ingest_ts is not None
             else F.lit(None).cast("timestamp_ntz"))
    return gold.select(
        "date", "ticker",
        _conform("close").alias("close"),
        _conform("daily_return_pct").alias("daily_return_pct"),
        _conform("monthly_return_pct").alias("monthly_return_pct"),
        _conform("ma_50").alias("ma_50"),
        _conform("ma_200").alias("ma_200"),
        "ma_signal", "avg_volume_30d", "volume_spike",
        _conform("high_low_range_pct").alias("high_low_range_pct"),
        stamp.alias("ingest_ts"),
    )


def fits_serving() -> Column:
    """A conformed row the serving table accepts: close present, ticker short enough."""
    return (F.col("close").isNotNull() & F.col("date").isNotNull() & F.col("ticker").isNotNull()
            & (F.length("ticker") <= SERVING_TICKER_MAX))


def serving_rows(gold: DataFrame, ingest_ts=None) -> DataFrame:
    """The rows a load writes: conformed Gold without those breaking a constraint."""
    return to_serving(gold, ingest_ts).where(fits_serving())


def constraint_report(gold: DataFrame) -> DataFrame:
    """Rows of conformed Gold breaking each serving rule; one row per rule.

    decimal_overflow counts rows where a decimal column became null although its
    Gold value was present (too large, or not finite).
    """
    overflow = F.lit(False)
    for c in PRICE_COLUMNS + PERCENT_COLUMNS:
        overflow = overflow | (F.col(c).isNotNull() & _conform(c).isNull())
    flagged = gold.select(
        "date", "ticker",
        F.col("date").isNull().alias("null_date"),
        F.col("ticker").isNull().alias("null_ticker"),
        _conform("close").isNull().alias("null_close"),
        (F.length("ticker") > SERVING_TICKER_MAX).alias("ticker_too_long"),
        overflow.alias("decimal_overflow"),
    )
    rules = ["null_date", "null_ticker", "null_close", "ticker_too_long", "decimal_overflow"]
    per_key = (flagged.groupBy("date", "ticker")
               .agg(F.count(F.lit(1)).alias("n"),
                    *[F.count_if(F.col(r)).alias(r) for r in rules]))
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_key"),
        *[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r in rules])
    names = ["duplicate_key"] + rules
    pairs = ", ".join(f"'{r}', {r}" for r in names)
    return totals.selectExpr(f"stack({len(names)}, {pairs}) as (rule, violations)")


def insert_missing(target: DataFrame, rows: DataFrame, keys=SERVING_KEY) -> DataFrame:
    """Target rows unchanged plus each row whose key the target lacks (target wins)."""
    fresh = rows.dropDuplicates(keys).join(target.select(*keys), list(keys), "left_anti")
    return target.select(*SERVING_COLUMNS).unionByName(fresh.select(*SERVING_COLUMNS))


def upsert(target: DataFrame, rows: DataFrame, keys=SERVING_KEY) -> DataFrame:
    """Every new row, plus each target row whose key no new row has (new rows win)."""
    kept = target.join(rows.select(*keys), list(keys), "left_anti")
    return rows.select(*SERVING_COLUMNS).unionByName(kept.select(*SERVING_COLUMNS))


def snapshot_diff(loads: DataFrame, keys=SERVING_KEY) -> DataFrame:
    """What each load changed: load_date, the key, change ('added', 'removed' or 'changed') and the
    names of the changed columns.

    `loads` holds the whole serving table as it stood after each load. All versions of a key meet in
    one group, which has a row per load at most, so the table is shuffled once however many loads
    there are. A key missing from one load and back in the next is removed, then added.
    """
    in_order = Window.orderBy("load_date")  # one row per load
    dates = loads.select("load_date").distinct().select(
        "load_date", F.row_number().over(in_order).alias("load"), F.lead("load_date").over(in_order).alias("next_date"))
    versions = Window.partitionBy(*keys).orderBy("load")
    values = F.struct(*SERVING_VALUE_COLUMNS)
    known = loads.join(dates, "load_date").select(
        "load_date", "load", "next_date", *keys, values.alias("now"), F.lag("load").over(versions).alias("seen"),
        F.lag(values).over(versions).alias("old"), F.lead("load").over(versions).alias("returns"))
    differing = F.filter(F.array(*[
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in SERVING_VALUE_COLUMNS]),
        lambda name: name.isNotNull())
    none = F.array().cast("array<string>")

    def event(load_date, change: str, columns):
        return F.struct(load_date.alias("load_date"), F.lit(change).alias("change"), columns.alias("changed_columns"))

    stayed = F.coalesce(F.col("seen") == F.col("load") - 1, F.lit(False))
    leaves = F.col("next_date").isNotNull() & ~F.coalesce(F.col("returns") == F.col("load") + 1, F.lit(False))
    events = F.array(
        F.when(~stayed & (F.col("load") > 1), event(F.col("load_date"), "added", none))
        .when(stayed & (F.size(differing) > 0), event(F.col("load_date"), "changed", differing)),
        F.when(leaves, event(F.col("next_date"), "removed", none)))
    return known.select(*keys, F.explode(events).alias("e")).where("e is not null").select(
        "e.load_date", *keys, "e.change", "e.changed_columns")


def reconcile(serving: DataFrame, fresh: DataFrame, keys=SERVING_KEY) -> DataFrame:
    """Classify every key as current, stale, missing (only fresh) or extra (only served).

    `differing` counts the value columns that differ (null-safe; decimals by value).
    """
    s = serving.select(*keys, *[F.col(c).alias(f"s_{c}") for c in SERVING_VALUE_COLUMNS],
                       F.lit(True).alias("in_serving"))
    f = fresh.select(*keys, *[F.col(c).alias(f"f_{c}") for c in SERVING_VALUE_COLUMNS],
                     F.lit(True).alias("in_fresh"))
    joined = s.join(f, list(keys), "full_outer")
    differing = sum((~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))).cast("int")
                    for c in SERVING_VALUE_COLUMNS)
    both = F.col("in_serving").isNotNull() & F.col("in_fresh").isNotNull()
    status = (F.when(F.col("in_serving").isNull(), F.lit("missing"))
              .when(F.col("in_fresh").isNull(), F.lit("extra"))
              .when(differing > 0, F.lit("stale"))
              .otherwise(F.lit("current")))
    return joined.select(*keys, status.alias("status"),
                         F.when(both, differing).otherwise(F.lit(0)).cast("int").alias("differing"))
