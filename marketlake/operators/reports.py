"""Data-quality and delivery reports over landed and clean bars.

Every report aggregates in stages: a first grouping on a fine key collapses repeated
rows where they were read (partial aggregation), and a second grouping on the report
key only sees those partial results. Distinct counts are done this way too, so no
report needs Spark's expand-based distinct aggregation or a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.parsing import parse_bar_date, parse_price, parse_volume
from marketlake.operators import quality


def run_date() -> Column:
    """The run date a landed row was filed under, from its year/month/day values."""
    text = F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))
    return text.try_cast("date")


def dq_report(landed: DataFrame) -> DataFrame:
    """Per run date: rows landed, rows valid, distinct valid keys kept, rows dropped.

    Keys are counted within their run date only: the same bar landed on two run
    dates counts once on each.
    """
    typed = landed.select(
        run_date().alias("run_date"),
        parse_bar_date(F.col("date")).alias("date"),
        F.col("ticker"),
        parse_price(F.col("close")).alias("close"),
        parse_volume(F.col("volume")).alias("volume"),
    )
    per_key = (typed.groupBy("run_date", "date", "ticker")
               .agg(F.count(F.lit(1)).alias("n_in"),
                    F.count_if(quality.is_valid()).alias("n_valid")))
    per_day = (per_key.groupBy("run_date")
               .agg(F.sum("n_in").alias("rows_in"),
                    F.sum("n_valid").alias("rows_valid"),
                    F.count_if(F.col("n_valid") > 0).alias("rows_out")))
    return per_day.select(
        "run_date",
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.col("rows_valid").cast("bigint").alias("rows_valid"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
        (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("rows_dropped"),
    )


def quality_report(landed: DataFrame) -> DataFrame:
    """One row for a whole batch of landed rows: rows in, rows valid, distinct valid
    keys kept, and rows dropped by validation or deduplication."""
    typed = landed.select(
        parse_bar_date(F.col("date")).alias("date"), F.col("ticker"),
        parse_price(F.col("close")).alias("close"), parse_volume(F.col("volume")).alias("volume"))
    per_key = (typed.groupBy("date", "ticker")
               .agg(F.count(F.lit(1)).alias("n_in"),
                    F.count_if(F.coalesce(quality.is_valid(), F.lit(False))).alias("n_valid")))
    totals = per_key.agg(F.coalesce(F.sum("n_in"), F.lit(0)).cast("bigint").alias("rows_in"),
                         F.coalesce(F.sum("n_valid"), F.lit(0)).cast("bigint").alias("rows_valid"),
                         F.count_if(F.col("n_valid") > 0).cast("bigint").alias("rows_out"))
    return totals.withColumn("rows_dropped", F.col("rows_in") - F.col("rows_out"))


def duplicate_report(typed: DataFrame) -> DataFrame:
    """Bar keys delivered more than once: copies, valid copies, distinct valid versions
    and the winning copy's stamp and close (null when no copy is valid)."""
    version_cols = ["open", "high", "low", "close", "volume", "ingest_ts"]
    keyed = typed.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    per_version = (keyed.select("date", "ticker", *version_cols, quality.is_valid().alias("valid"))
                   .groupBy("date", "ticker", "valid", *version_cols)
                   .agg(F.count(F.lit(1)).alias("n")))
    winner = F.when(F.col("valid"), quality.winner_order())
    per_key = (per_version.groupBy("date", "ticker")
               .agg(F.sum("n").alias("copies"),
                    F.sum(F.when(F.col("valid"), F.col("n")).otherwise(0)).alias("valid_copies"),
                    F.count_if(F.col("valid")).alias("versions"),
                    F.max(winner).alias("w")))
    return (per_key.where(F.col("copies") > 1)
            .select("date", "ticker",
                    F.col("copies").cast("bigint").alias("copies"),
                    F.col("valid_copies").cast("bigint").alias("valid_copies"),
                    F.col("versions").cast("bigint").alias("versions"),
                    F.col("w.ts_text").alias("winner_ingest_ts"),
                    F.col("w.close").alias("winner_close")))


def late_bar_report(landed: DataFrame) -> DataFrame:
    """Per run date with late arrivals: valid rows whose bar date precedes the run
    date, their distinct tickers, the largest delay in days and the earliest bar."""
    typed = landed.select(run_date().alias("run_date"), *quality.typed_columns())
    late = typed.where(quality.is_valid() & (F.col("date") < F.col("run_date")))
    per_ticker = (late.groupBy("run_date", "ticker")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.max(F.datediff("run_date", "date")).alias("days"),
                       F.min("date").alias("first")))
    return (per_ticker.groupBy("run_date")
            .agg(F.sum("n").cast("bigint").alias("late_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("tickers"),
                 F.max("days").cast("int").alias("max_days_late"),
                 F.min("first").alias("earliest_bar_date")))


def trading_days(calendar: DataFrame) -> DataFrame:
    """Calendar days whose session is not closed."""
    return calendar.where(F.col("session") != "closed").select(F.col("day"))


def ingest_report(vendor: DataFrame, symbols: DataFrame, calendar: DataFrame,
                  first, last) -> DataFrame:
    """Per trading day in [first, last]: universe tickers the vendor delivered and the
    ones it missed. Vendor rows outside the universe are ignored."""
    first_d, last_d = F.lit(first).cast("date"), F.lit(last).cast("date")
    universe = symbols.where(F.col("in_universe")).select(F.col("ticker").alias("symbol"))
    days = (trading_days(calendar)
            .where(F.col("day").between(first_d, last_d)))
    delivered = (vendor.where((F.col("bar_time") >= first_d.cast("timestamp_ntz"))
                              & (F.col("bar_time") < F.date_add(last_d, 1).cast("timestamp_ntz")))
                 .select("symbol", F.to_date("bar_time").alias("day"))
                 .join(universe, "symbol", "left_semi")
                 .dropDuplicates(["day", "symbol"])
                 .groupBy("day").agg(F.count(F.lit(1)).alias("landed")))
    size = universe.select(F.count(F.lit(1))).scalar()
    landed = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    return (days.join(delivered, "day", "left")
            .select(F.col("day").alias("date"), landed.alias("tickers_landed"),
                    (size - landed).cast("bigint").alias("tickers_missing")))


def missing_bars(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trading days inside each ticker's clean history on which it has no bar.

    Each calendar day gets the running count of trading days up to it. For two
    consecutive bars of a ticker dated p and d, the trading days strictly between
    them are the ordinals after count(p) up to count(d) minus one if d trades. Only
    those ordinals are generated and mapped back to dates, so the work follows the
    number of gaps, not tickers times calendar length. Bars dated before the calendar
    count 0 trading days, bars after it all of them. The calendar holds one row per
    day, so ranking it in one partition is bounded.
    """
    by_day = Window.orderBy("day")
    # A day that the calendar lacks is no trading day; it takes the ordinal of the day before.
    days = calendar.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    cal = (days.join(calendar.select("day", "session"), "day", "left")
           .withColumn("session", F.coalesce("session", F.lit("closed"))).select("day", (F.col("session") != "closed").alias("trades"))
           .withColumn("ordinal", F.sum(F.col("trades").cast("int")).over(
               by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    ordinals = cal.where("trades").select(F.col("ordinal"), F.col("day").alias("missing_day"))
    bounds = calendar.agg(F.min("day").alias("lo"), F.max("day").alias("hi"),
                          F.count_if(F.col("session") != "closed").alias("n"))
    lo, hi, n = (bounds.select(c).scalar() for c in ("lo", "hi", "n"))

    bars = (silver.select("ticker", "date").join(
        cal.select(F.col("day").alias("date"), "trades", "ordinal"), "date", "left"))
    ordinal = (F.when(F.col("date") < lo, F.lit(0)).when(F.col("date") > hi, n)
               .otherwise(F.col("ordinal")))
    bars = bars.select("ticker", "date", F.coalesce("trades", F.lit(False)).alias("trades"),
                       ordinal.alias("ordinal")).where(F.col("ordinal").isNotNull())
    series = Window.partitionBy("ticker").orderBy("date")
    gaps = (bars.select("ticker", "date", "trades", "ordinal",
                        F.lag("ordinal").over(series).alias("prev_ordinal"))
            .where(F.col("prev_ordinal").isNotNull())
            .select("ticker",
                    (F.col("prev_ordinal") + 1).alias("lo"),
                    (F.col("ordinal") - F.col("trades").cast("int")).alias("hi"))
            .where(F.col("hi") >= F.col("lo")))
    exploded = gaps.select("ticker", F.explode(F.sequence("lo", "hi")).alias("ordinal"))
    return (exploded.join(ordinals, "ordinal", "inner")
            .select("ticker", F.col("missing_day").alias("date")))


def universe_coverage(silver: DataFrame, symbols: DataFrame, calendar: DataFrame, today) -> DataFrame:
    """Per tracked ticker, the trading days it should have a bar for, and how many it has.

    Due days run from its listing to its delisting or `today`. `days_behind` counts those after its
    last bar: all of them if it never had one. The trading days are one array, as long as the
    calendar, so no row per ticker and day is made.
    """
    today = F.lit(today).cast("date")
    tracked = symbols.where("in_universe").select(
        "ticker", "listed_on", F.least(F.coalesce("delisted_on", today), today).alias("until"))
    open_days = trading_days(calendar).distinct()
    bars = silver.where(F.col("date") <= today).select("ticker", "date").join(tracked, "ticker").join(
        open_days.select(F.col("day").alias("date"), F.lit(True).alias("trades")), "date", "left")
    had = bars.groupBy("ticker").agg(
        F.count_if(F.col("trades") & F.col("date").between(F.col("listed_on"), F.col("until"))).alias("covered_days"),
        F.max("date").alias("last_bar"))
    days = open_days.agg(F.collect_list("day").alias("days")).scalar()
    due = F.filter("days", lambda day: (day >= F.col("listed_on")) & (day <= F.col("until")))
    behind = F.filter("due", lambda day: F.col("last_bar").isNull() | (day > F.col("last_bar")))
    return tracked.join(had, "ticker", "left").withColumn("days", days).withColumn("due", due).select(
        "ticker", F.size("due").cast("long").alias("due_days"),
        F.coalesce("covered_days", F.lit(0).cast("long")).alias("covered_days"), "last_bar",
        F.size(behind).cast("long").alias("days_behind"))
