"""Column expressions shared by the operators."""

from valora.functions.hashing import split_hash, unit_interval
from valora.functions.parsing import (
    is_calendar_date,
    log_price,
    parse_calendar_date,
    parse_rate,
    rate_digits,
    weeks_between,
)
from valora.functions.text import ascii_fold, normalize_ws, strip_ws, tokenize

__all__ = [
    "ascii_fold",
    "is_calendar_date",
    "log_price",
    "normalize_ws",
    "parse_calendar_date",
    "parse_rate",
    "rate_digits",
    "split_hash",
    "strip_ws",
    "tokenize",
    "unit_interval",
    "weeks_between",
]
