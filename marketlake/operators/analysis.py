"""Longer-range analysis of clean bars and indicators: risk, backtests, sectors, calendar periods.

All jobs work on one series per ticker (or one value per sector and day), so a group never holds
more rows than the calendar has days, however many tickers there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.indicators import pct_change
from marketlake.functions.util import finite_or_null
from marketlake.operators.kpis import running_window, series_window
from marketlake.operators.quality import is_valid, typed_columns, winner_order
from marketlake.operators.reports import run_date
from marketlake.operators.vendor import universe

PERIODS = ("week", "month", "quarter", "year")


def _finite_closes(gold: DataFrame) -> DataFrame:
    return gold.where(finite_or_null("close").isNotNull())


def risk_report(gold: DataFrame) -> DataFrame:
    """One row per ticker: volatility of its daily returns and its deepest fall from a peak.

    A fall is measured from the highest close so far and rounded like a return. Of equal falls the
    earliest counts, and of equal peaks the earliest. `recovered_on` is the first later date that
    closes at the peak again. A ticker that never fell has a drawdown of 0 and no dates.
    """
    # The highest close so far with its earliest date: of equal closes, fewer days ago lose.
    age = F.datediff(F.lit("9999-12-31").cast("date"), F.col("date"))
    peak = F.max(F.struct("close", age.alias("age"), "date")).over(running_window())
    falls = _finite_closes(gold).select("ticker", "date", "close", "daily_return_pct", peak.alias("peak"))
    deepest = F.min(F.struct(
        pct_change(F.col("close"), F.col("peak.close")).alias("pct"), "date", "peak")).over(Window.partitionBy("ticker"))
    again = (F.col("date") > F.col("deepest.date")) & (F.col("close") >= F.col("deepest.peak.close"))
    fell = F.col("deepest.pct") < 0
    return (falls.withColumn("deepest", deepest)
            .groupBy("ticker").agg(
                F.count(F.lit(1)).alias("bars"), F.stddev_samp("daily_return_pct").alias("volatility_pct"),
                F.first("deepest").alias("deepest"), F.min(F.when(again, F.col("date"))).alias("again"))
            .select("ticker", "bars", "volatility_pct",
                    F.when(fell, F.col("deepest.pct")).otherwise(0.0).alias("max_drawdown_pct"),
                    F.when(fell, F.col("deepest.peak.date")).alias("peak_date"),
                    F.when(fell, F.col("deepest.date")).alias("trough_date"),
                    F.when(fell, F.col("again")).alias("recovered_on")))


def _product(factors: Column) -> Column:
    """Product of an array of doubles, in its order; null if it is too large for a double."""
    return finite_or_null(F.aggregate(factors, F.lit(1.0), lambda total, factor: total * factor))


def signal_backtest(gold: DataFrame, signal: str = "bullish") -> DataFrame:
    """What holding each ticker only after a day with `signal` would have earned, and holding always.

    A step leads from one close to the next. It is held if the signal stood at its beginning, as a
    day's signal is known only after the close. Steps held one after the other are one stay, whose
    growth is its last close over its first, so being invested throughout equals holding exactly.
    """
    series = series_window()
    steps = (_finite_closes(gold).select(
        "ticker", "date", "close", F.lag("close").over(series).alias("bought"),
        (F.lag("ma_signal").over(series) == signal).alias("held"))
        .withColumn("held", F.coalesce("held", F.lit(False))))
    enters = F.col("held") & ~F.coalesce(F.lag("held").over(series), F.lit(False))
    stays = steps.withColumn("enters", enters).withColumn(
        "stay", F.sum(F.col("enters").cast("int")).over(running_window()))
    per_stay = stays.groupBy("ticker", "stay").agg(
        F.count("bought").alias("steps"), F.count_if("held").alias("steps_held"),
        F.count_if("enters").alias("entries"),
        F.min(F.when(F.col("held"), F.struct("date", "bought"))).alias("entry"),
        F.max(F.when(F.col("held"), F.struct("date", "close"))).alias("exit"),
        F.min(F.struct("date", "close")).alias("first"), F.max(F.struct("date", "close")).alias("last"))
    growth = F.when(F.col("entry").isNotNull(), F.struct("stay", (F.col("exit.close") / F.col("entry.bought")).alias("growth")))
    return per_stay.groupBy("ticker").agg(
        F.sum("steps").alias("steps"), F.sum("steps_held").alias("steps_held"), F.sum("entries").alias("entries"),
        F.sort_array(F.collect_list(growth)).alias("stays"), F.min("first").alias("first"), F.max("last").alias("last")
    ).select("ticker", "steps", "steps_held", "entries", _product(F.col("stays.growth")).alias("signal_growth"),
             finite_or_null(F.col("last.close") / F.col("first.close")).alias("hold_growth"))


def _correlation(a: Column, b: Column) -> Column:
    """Pearson's correlation of two arrays of doubles; null for fewer than two or for constant values."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda sum_, value: sum_ + value)

    def spread(values: Column) -> Column:
        # The mean is bound once; inside the inner lambda it would be worked out for every value.
        mean = F.array(total(values) / F.size(values))
        return F.transform(mean, lambda m: F.transform(values, lambda value: value - m))[0]

    def squares(values: Column) -> Column:
        return F.sqrt(total(F.transform(values, lambda value: value * value)))

    x, y = spread(a), spread(b)
    varies = (F.array_min(a) < F.array_max(a)) & (F.array_min(b) < F.array_max(b))
    raw = F.try_divide(total(F.zip_with(x, y, lambda u, v: u * v)), squares(x) * squares(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))


def sector_correlation(gold: DataFrame, symbols: DataFrame) -> DataFrame:
    """Correlation of daily returns for every pair of sectors, over the dates that both have.

    A sector's return is the mean over its tracked tickers. Returns carry 4 decimals, so they are
    added up exactly, and each pair's days are taken in the order of dates: the result doesn't
    depend on how rows are spread.
    """
    sectors = symbols.join(universe(symbols), "ticker", "left_semi").where("sector is not null").select("ticker", "sector")
    exact = F.col("daily_return_pct").try_cast("decimal(28,4)")
    means = (gold.where("daily_return_pct is not null").join(sectors, "ticker").groupBy("sector", "date").agg(
        F.when(F.count(exact) == F.count(F.lit(1)), F.sum(exact).cast("double") / F.count(F.lit(1)))
        .otherwise(F.avg("daily_return_pct")).alias("mean")))
    days = means.groupBy("date").agg(F.sort_array(F.collect_list(F.struct("sector", "mean"))).alias("all"))
    pairs = (days.select("date", F.posexplode("all").alias("at", "a"), "all")
             .select("date", "a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b")))
    series = pairs.groupBy(F.col("a.sector").alias("sector_a"), F.col("b.sector").alias("sector_b")).agg(
        F.sort_array(F.collect_list(F.struct("date", F.col("a.mean").alias("a"), F.col("b.mean").alias("b")))).alias("shared"))
    return series.select("sector_a", "sector_b", F.size("shared").cast("long").alias("days"),
                         _correlation(F.col("shared.a"), F.col("shared.b")).alias("correlation"))


def period_bars(silver: DataFrame, period: str = "week") -> DataFrame:
    """Daily bars rolled up into calendar weeks (from Monday), months, quarters or years.

    Open and close are those of the period's first and last bar, even if null. High and low leave
    out nulls and NaN. The return compares with the ticker's previous period that has a bar.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    rolled = silver.groupBy("ticker", F.trunc("date", period).alias("period_start")).agg(
        F.min(F.struct("date", "open"))["open"].alias("open"), F.max(number("high")).alias("high"),
        F.min(number("low")).alias("low"), F.max(F.struct("date", "close"))["close"].alias("close"),
        F.sum(F.col("volume").cast("decimal(28,0)")).alias("volume"), F.count(F.lit(1)).alias("bars"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("period_start"))
    return rolled.withColumn("return_pct", pct_change(F.col("close"), before))


def benchmark_report(gold: DataFrame, benchmark: str = "ZQZV") -> DataFrame:
    """How every other ticker's daily returns follow those of `benchmark`, over the dates both have.

    `beta` is the slope against the benchmark's returns. `relative_growth` is the growth of the
    ticker's close from the first to the last shared date over that of the benchmark's.
    """
    returns = gold.where("daily_return_pct is not null").select(
        "ticker", "date", F.struct("date", "close").alias("bar"), F.col("daily_return_pct").alias("pct"))
    market = returns.where(F.col("ticker") == benchmark).select(
        "date", F.col("bar").alias("market_bar"), F.col("pct").alias("market_pct"))
    # The benchmark has one row per date at most, so it is as small as the calendar.
    shared = returns.where(F.col("ticker") != benchmark).join(F.broadcast(market), "date")
    growth = lambda bar: F.max(bar)["close"] / F.min(bar)["close"]
    varies = lambda c: F.min(c) < F.max(c)
    together = F.covar_pop("pct", "market_pct")
    correlation = finite_or_null(F.try_divide(together, F.stddev_pop("pct") * F.stddev_pop("market_pct")))
    clipped = F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
    slope = F.when(varies("pct"), finite_or_null(F.try_divide(together, F.var_pop("market_pct")))).otherwise(0.0)
    return shared.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"), F.when(varies("market_pct"), slope).alias("beta"),
        F.when(varies("market_pct") & varies("pct"), clipped).alias("correlation"),
        finite_or_null(F.try_divide(growth("bar"), growth("market_bar"))).alias("relative_growth"))


def rotation_backtest(gold: DataFrame, symbols: DataFrame, picks: int = 3) -> DataFrame:
    """What holding the `picks` strongest tracked tickers would have earned each month, against all.

    Tickers are ranked by their 30-row return on the last date before the month, and bought at that
    date's close. One that has no bar in the month keeps its value.
    """
    if picks < 1:
        raise ValueError(f"picks must be positive, got {picks}")
    bars = _finite_closes(gold).join(universe(symbols), "ticker", "left_semi").select(
        F.trunc("date", "month").alias("month"), "ticker", "date", "close", "monthly_return_pct")
    # One row per calendar month, so one task can order them all.
    months = bars.groupBy("month").agg(F.max("date").alias("date")).select(
        F.lead("month").over(Window.orderBy("month")).alias("next"), "date").where("next is not null")
    sold = bars.groupBy("month", "ticker").agg(F.max(F.struct("date", "close"))["close"].alias("sold"))
    growths = (bars.where("monthly_return_pct is not null").drop("month").join(F.broadcast(months), "date")
               .withColumnRenamed("next", "month").join(sold, ["month", "ticker"], "left")
               .select("month", "ticker", "monthly_return_pct",
                       F.coalesce(F.col("sold") / F.col("close"), F.lit(1.0)).alias("growth")))
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("monthly_return_pct"), "ticker"))
    held = growths.withColumn("place", place).where(F.col("place") <= picks).groupBy("month").agg(
        F.sort_array(F.collect_list(F.struct("place", "ticker")))["ticker"].alias("held"),
        finite_or_null(F.avg("growth")).alias("held_growth"))
    everything = growths.groupBy("month").agg(
        F.count(F.lit(1)).alias("candidates"), finite_or_null(F.avg("growth")).alias("all_growth"))
    return (months.select(F.col("next").alias("month")).join(everything, "month", "left").join(held, "month", "left")
            .select("month", F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"),
                    F.coalesce("held", F.array().cast("array<string>")).alias("held"), "held_growth", "all_growth"))


def bar_versions(landed: DataFrame) -> DataFrame:
    """Every version of each clean bar, from the run date that brought it up to the one that replaced it.

    `valid_to` is null for the version that still holds. A copy that loses against the bar as it
    stands, or repeats its values, starts no version. Copies of one run date are combined before the
    shuffle, so a bar has one row per run date at most.
    """
    per_run = landed.select(run_date().alias("run"), *typed_columns()).where(
        is_valid() & F.col("run").isNotNull()).groupBy("date", "ticker", "run").agg(F.max(winner_order()).alias("best"))
    runs = Window.partitionBy("date", "ticker").orderBy("run")
    so_far = F.max("best").over(runs.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    values = F.struct(*[F.col(f"best.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")])
    standing = per_run.withColumn("best", so_far).select("date", "ticker", "run", values.alias("bar"))
    starts = standing.withColumn("before", F.lag("bar").over(runs)).where(~F.col("bar").eqNullSafe(F.col("before")))
    return starts.select("date", "ticker", "bar.*", F.col("run").alias("valid_from"),
                         F.lead("run").over(runs).alias("valid_to"))


def silver_as_of(versions: DataFrame, day) -> DataFrame:
    """The clean bars as they stood at the end of `day`, from `bar_versions`."""
    day = F.lit(day).cast("date")
    return versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).drop(
        "valid_from", "valid_to")
