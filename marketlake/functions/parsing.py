"""Column expressions that turn landed text into typed values.

Every parser is null-safe and never raises, also under ANSI mode: bad text becomes
null. They are plain Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.util import as_column

# Price text: plain decimal or scientific notation, optionally signed and padded with
# spaces, or a spelling of a non-finite double (inf, infinity, nan; any case).
PRICE_TEXT = r"(?i)^\s*([+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan)\s*$"
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_bar_date(text) -> Column:
    """The calendar date in the first ten characters (`YYYY-MM-DD`), else null.

    `2024-01-15 00:00:00-05:00` gives 2024-01-15; `bad` or `2024-02-30` give null.
    """
    c = as_column(text)
    head = F.substring(c, 1, 10)
    return F.when(c.rlike(ISO_DATE_PREFIX), head.try_cast("date"))


def parse_price(text) -> Column:
    """The double the text denotes; `NaN` and `Infinity` keep their meaning.

    Empty or non-numeric text (`n/a`, `12d`, hexadecimal) gives null.
    """
    c = as_column(text)
    return F.when(c.rlike(PRICE_TEXT), c.try_cast("double"))


def parse_volume(text) -> Column:
    """The number in the text truncated toward zero (`12.7` gives 12); null if the
    text is not a number or does not fit a 64-bit integer."""
    c = as_column(text)
    return c.try_cast("decimal(38,18)").try_cast("bigint")


def parse_ingest_ts(text) -> Column:
    """The landing time as a timestamp without zone; a missing fraction is zero."""
    return as_column(text).try_cast("timestamp_ntz")
