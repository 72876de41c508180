"""Parsing of rates, dates and prices into model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valora.functions.text import strip_ws

MICROS_PER_WEEK = 604_800_000_000.0
# There is no year 0. In this shape, a cast reads the same dates as the format yyyy-MM-dd, in a fraction of the time.
_DATE_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_digits(raw: Column | str) -> Column:
    """The rate text without any '%' and without outer white space."""
    return strip_ws(F.replace(_col(raw), F.lit("%"), F.lit("")))


def parse_rate(raw: Column | str) -> Column:
    """'65%', ' 65 %' and '65' give 0.65; anything not a whole percentage gives NULL."""
    digits = rate_digits(raw)
    return F.when(digits.rlike(_WHOLE_NUMBER), F.try_divide(digits.try_cast("bigint"), F.lit(100.0)))


def is_calendar_date(raw: Column | str) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd; NULL for NULL."""
    c = _col(raw)
    return c.rlike(_DATE_SHAPE) & c.try_cast("date").isNotNull()


def parse_calendar_date(raw: Column | str) -> Column:
    """The day at 00:00:00 as timestamp_ntz, or NULL when the text is not a yyyy-MM-dd date."""
    c = _col(raw)
    return F.when(c.rlike(_DATE_SHAPE), c.try_cast("date")).cast("timestamp_ntz")


def weeks_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional weeks, exact to the microsecond; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_WEEK)


def log_price(price: Column | str) -> Column:
    """ln(price) for positive prices, else NULL (callers reject those rows)."""
    p = _col(price)
    return F.when(p > 0, F.ln(p))
