"""Seeded, partitioning-independent hashing of keys for splits and folds.

h(s) is the first 8 hex digits of md5 of the UTF-8 text s, read as an unsigned
32-bit number. A row's split depends only on its key, so every joined row of a
drug lands in the same part whatever the partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def split_hash(seed: int | str, salt: str, key: Column | str) -> Column:
    """h(f'{seed}|{salt}|{key}') as bigint."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}|{salt}|"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_interval(seed: int | str, salt: str, key: Column | str) -> Column:
    """h / 2^32, uniform in [0, 1)."""
    return split_hash(seed, salt, key) / F.lit(TWO_POW_32)
