"""Packaging features read from the descriptions themselves."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.functions.text import normalize_ws
from valora.spec import PACKAGING_FEATURES, UNITS

# Small letters with accents, and the letters without them.
_ACCENTED = [c for c in map(chr, range(0xC0, 0x1F00)) if len(d := unicodedata.normalize("NFD", c)) > 1 and "a" <= d[0] <= "z"]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]
# A number and a unit, after the word "de" or not.
_QUANTITY = rf"(?<![^ ])(?:(de) )?([0-9]+(?:[.,][0-9]+)?) (ml|{'|'.join(UNITS)})(?:s|\(s\))?(?![\p{{L}}\p{{N}}])"


def quantities(description: Column | str) -> Column:
    """What a normalized description counts: an array of (unit, amount), with nested quantities multiplied out.

    "3 boxes of 28 tablets" holds 84 tablets: an amount after "de" is multiplied by the last one before that is not.
    """
    text = F.regexp_replace(F.translate(description, "".join(_ACCENTED), "".join(_PLAIN)), r"\p{M}+", "")
    nested, number, unit = (F.regexp_extract_all(text, F.lit(_QUANTITY), F.lit(group)) for group in (1, 2, 3))
    start = F.struct(F.lit(1.0).alias("outer"), F.array().cast("array<struct<unit:string,amount:double>>").alias("found"))

    def add(state: Column, each: Column) -> Column:
        number, inside = F.replace(each["number"], F.lit(","), F.lit(".")).cast("double"), each["nested"] == "de"
        amount = F.when(inside, number * state["outer"]).otherwise(number)
        return F.struct(F.when(inside, state["outer"]).otherwise(number).alias("outer"),
                        F.concat(state["found"], F.array(F.struct(each["unit"].alias("unit"), amount.alias("amount")))).alias("found"))

    return F.aggregate(F.arrays_zip(nested.alias("nested"), number.alias("number"), unit.alias("unit")), start, add, lambda state: state["found"])


def packaging_features(descriptions: DataFrame, column: str = "description") -> DataFrame:
    """The packaging features of each distinct description: lower_description, a flag and a count for every unit, count_ml."""
    texts = descriptions.select(normalize_ws(column).alias("lower_description")).where("lower_description is not null").distinct()
    found = texts.withColumn("_found", quantities("lower_description"))
    own = lambda unit: F.filter("_found", lambda q: q["unit"] == unit)
    features = {f"label_{u}": (F.size(own(u)) > 0).cast("double") for u in UNITS}
    features |= {f"count_{u}": F.aggregate(own(u), F.lit(0.0), lambda total, q: total + q["amount"]) for u in [*UNITS, "ml"]}
    return found.select("lower_description", *(features[c].alias(c) for c in PACKAGING_FEATURES))
