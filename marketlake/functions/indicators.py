"""Indicator formulas as Spark column expressions.

All rounding here is half away from zero (half up for positive values). Returns and
ranges are computed in doubles and rounded on the double's shortest decimal form,
which is what Spark's `round` on a double does. Averages are computed exactly on
decimal units and rounded with integer arithmetic, so a mean that lies exactly on a
rounding tie always rounds up, whatever the summation order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.util import as_column, finite_or_null

# Decimal places kept from a close when it is averaged exactly: closes under 1e10 are taken
# as their shortest decimal form with up to 18 places, larger ones as doubles.
PRICE_UNIT_SCALE = 18
PRICE_UNIT_TYPE = "decimal(28,18)"

SIGNAL_BULLISH = "bullish"
SIGNAL_BEARISH = "bearish"
SIGNAL_NEUTRAL = "neutral"


def pct_change(current, base, scale: int = 4) -> Column:
    """`(current - base) / base * 100` in doubles, rounded to `scale` places.

    Null when either side is null, the base is zero or the result is not finite.
    """
    cur, b = as_column(current), as_column(base)
    raw = F.try_divide(cur - b, b) * F.lit(100.0)
    return F.round(finite_or_null(raw), scale)


def range_pct(high, low, scale: int = 4) -> Column:
    """Intraday range `(high - low) / low * 100`, rounded like returns."""
    return pct_change(high, low, scale)


def price_parts(close) -> list[Column]:
    """A finite close as three longs: whole units of currency, then the first and the last nine decimal places.

    Each part's sum over any series of daily closes fits a long. NaN, infinities and closes of 1e10 or
    more give nulls; `large_price` has the last.
    """
    dec = as_column(close).try_cast(PRICE_UNIT_TYPE)
    whole = dec.cast("bigint")
    places = ((dec - whole.cast("decimal(10,0)")) * F.lit(Decimal(10) ** PRICE_UNIT_SCALE)).cast("bigint")
    return [whole, _integral_divide(places, F.lit(10 ** 9)), places % F.lit(10 ** 9)]


def price_total(parts: list[Column]) -> Column:
    """Summed `price_parts` as one exact count of 1e-18 units."""
    whole, nano, atto = [part.cast("decimal(19,0)") for part in parts]
    nine = F.lit(Decimal(10) ** 9)
    return ((whole * nine + nano).cast("decimal(29,0)") * nine + atto).cast("decimal(38,0)")


def large_price(close) -> Column:
    """A finite close that `price_parts` has no room for, else null."""
    c = as_column(close)
    return F.when(c.try_cast(PRICE_UNIT_TYPE).isNull(), finite_or_null(c))


def rounded_mean(total, count, scale: int, unit_scale: int = 0, as_double: bool = True) -> Column:
    """Mean `total / count` rounded half up to `scale` places, computed exactly.

    `total` is an integer sum of values carrying `unit_scale` implied decimals, and
    `count` the number of values; both must be non-negative. The result is null when
    `count` is 0 or null. With `as_double=False` the mean is returned scaled by
    `10**scale` as a long (for scale 0: the rounded mean itself).
    """
    t = as_column(total).cast("decimal(38,0)")
    n = as_column(count).cast("decimal(38,0)")
    unit = F.lit(Decimal(10) ** unit_scale)
    numerator = t * F.lit(Decimal(2) * Decimal(10) ** scale) + n * unit
    denominator = n * F.lit(Decimal(2)) * unit
    scaled = F.when(n > 0, _integral_divide(numerator, denominator))
    if not as_double:
        return scaled
    return scaled / F.lit(float(10 ** scale))


def rounded_price_mean(parts: list[Column], count: Column, scale: int, rows: int) -> Column:
    """`rounded_mean` of up to `rows` closes, from the sums of their `price_parts`.

    With up to 3 places, whole ten-thousandths decide the rounding (what is left is less than one, and
    the ties lie on whole ones), and those of up to 10,000 closes fit a long.
    """
    if not 0 <= scale <= 3 or rows > 10_000:
        return rounded_mean(price_total(parts), count, scale, unit_scale=PRICE_UNIT_SCALE)
    whole, nano, atto = parts
    nanos = nano + _integral_divide(atto, F.lit(10 ** 9))
    total = whole * F.lit(10 ** 4) + _integral_divide(nanos, F.lit(10 ** 5))
    step = 10 ** (4 - scale)
    scaled = _integral_divide(total + count * F.lit(step // 2), count * F.lit(step))
    return F.when(count > 0, scaled / F.lit(float(10 ** scale)))


def _integral_divide(a: Column, b: Column) -> Column:
    """Exact integer division (SQL `a div b`), as a long."""
    return F.call_function("div", a, b)


def trend_signal(fast, slow) -> Column:
    """`bullish` when the fast average is above the slow one, `bearish` when below,
    otherwise (equal, or either missing) `neutral`."""
    f, s = as_column(fast), as_column(slow)
    return (F.when(f > s, F.lit(SIGNAL_BULLISH))
            .when(f < s, F.lit(SIGNAL_BEARISH))
            .otherwise(F.lit(SIGNAL_NEUTRAL)))


def volume_spike(volume, baseline, factor=2) -> Column:
    """True when volume exceeds `factor` times the baseline, compared exactly; never null."""
    v = as_column(volume).cast("decimal(38,0)")
    b = as_column(baseline).cast("decimal(38,0)")
    f = F.lit(Decimal(str(factor)))
    return F.coalesce(v > b * f, F.lit(False))


def volume_ratio(volume, baseline, scale: int = 2) -> Column:
    """Volume over its baseline, exact and rounded half up; null when the baseline is 0."""
    v = as_column(volume)
    b = as_column(baseline)
    ratio = rounded_mean(v, b, scale)
    return F.when(b != 0, ratio)
