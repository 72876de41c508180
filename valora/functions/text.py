"""Text normalization, ASCII folding and tokenization.

``normalize_ws`` is the key normalization used by the packaging join and the
company text: lowercase, every run of white space to one space, trimmed.
Java's ``\\s`` misses no-break and em spaces, and even ``(?U)\\s`` misses the
separators U+001C..U+001F, so the class adds them; together they are exactly
the characters Python's ``str.split()`` splits on.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.split() sees it, in Java regex syntax.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
# A run that isn't one space already; most texts have none, and nothing is replaced in them.
_WS_RUN = r"(?U)[\s\x1c-\x1f&&[^ ]]" + WHITESPACE_CLASS + "*| " + WHITESPACE_CLASS + "+"
_WS_OUTER = r"(?U)^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"

# A term: a maximal run of two or more ASCII word characters.
TERM_PATTERN = r"[A-Za-z0-9_]{2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_ws(c: Column | str) -> Column:
    """Lowercase, collapse every white-space run to one space and trim. NULL stays NULL."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), _WS_RUN, " "))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Python's ``str.strip()``)."""
    return F.regexp_replace(_col(c), _WS_OUTER, "")


def _make_fold_udf():
    # Built inside a function so that the UDF is shipped by value and needs
    # nothing but pandas and the standard library on the Python workers.
    @F.pandas_udf(T.StringType())
    def fold(s: pd.Series) -> pd.Series:
        import unicodedata

        def one(x):
            if x is None or (isinstance(x, float) and x != x):
                return ""
            d = unicodedata.normalize("NFKD", x.lower())
            return d.encode("ascii", "ignore").decode("ascii")

        return s.map(one)

    return fold


_FOLD = None


def ascii_fold(c: Column | str) -> Column:
    """Lowercase, NFKD-decompose and drop non-ASCII code points; NULL becomes ''.

    Spark has no Unicode normalization function, so this is an Arrow
    (vectorized) Python UDF.
    """
    global _FOLD
    if _FOLD is None:
        _FOLD = _make_fold_udf()
    return _FOLD(_col(c))


def tokenize(folded: Column | str) -> Column:
    """Terms of a folded text in text order, repeats kept; '' gives []."""
    return F.regexp_extract_all(_col(folded), F.lit(TERM_PATTERN), 0)
