"""Preparation of drug facts into model rows: clean, deduplicate, join and derive.

One lazy plan for both labelled facts (inner packaging join) and facts to
score (left packaging join). Training and scoring share this code, so the
features they see are computed identically.

A description can have many packaging rows, and each repeats a fact. Jobs that
only aggregate prepared rows therefore read `counted_rows`, where a row stands for
all its repeats, and `counted_packaging` for the features that tell them apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.functions.parsing import parse_calendar_date, parse_rate, weeks_between
from valora.functions.text import normalize_ws
from valora.operators.dedupe import dedupe_packaging, distinct_by_drug
from valora.operators.joins import join_ingredients, join_packaging
from valora.spec import CATEGORY_COLUMNS, PACKAGING_FEATURES, PREPARED_COLUMNS

# The fixed reference moment of the date features, stored with every model.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)

EPOCH = dt.datetime(1970, 1, 1)


def as_of_literal(as_of: dt.datetime) -> F.Column:
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def normalize_facts(facts: DataFrame) -> DataFrame:
    """Add ``lower_description`` and normalize ``pharmaceutical_companies`` in place."""
    return facts.withColumns({
        "lower_description": normalize_ws("description"),
        "pharmaceutical_companies": normalize_ws("pharmaceutical_companies"),
    })


def date_features(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                  cycle_from_epoch: bool = False) -> DataFrame:
    """Derive the three cycle features in fractional weeks.

    ``marketing_cycle`` is declaration minus authorization; with
    ``cycle_from_epoch`` it is instead weeks from 1970-01-01 to the declaration.
    """
    ref = as_of_literal(as_of)
    decl = parse_calendar_date("marketing_declaration_date")
    auth = parse_calendar_date("marketing_authorization_date")
    cycle = weeks_between(as_of_literal(EPOCH), decl) if cycle_from_epoch else weeks_between(auth, decl)
    return df.withColumns({
        "marketing_declaration_cycle": weeks_between(ref, decl),
        "marketing_authorization_cycle": weeks_between(ref, auth),
        "marketing_cycle": cycle,
    })


def _with_ingredients(facts: DataFrame, ingredients: DataFrame, how: str, as_of: dt.datetime, cycle_from_epoch: bool = False) -> DataFrame:
    """Distinct facts, cleaned and derived, with their ingredients."""
    # Derived before the joins, which repeat a fact for each of its packaging rows and ingredients.
    f = date_features(normalize_facts(distinct_by_drug(facts)), as_of, cycle_from_epoch)
    f = f.withColumn("reimbursement_rate", parse_rate("reimbursement_rate")).drop(
        "description", "marketing_declaration_date", "marketing_authorization_date")
    return join_ingredients(f, distinct_by_drug(ingredients.select("drug_id", "active_ingredient")), how=how)


def prepare_rows(
    facts: DataFrame,
    packaging: DataFrame,
    ingredients: DataFrame,
    packaging_join: str = "inner",
    ingredient_join: str = "inner",
    as_of: dt.datetime = DEFAULT_AS_OF,
    keep_price: bool = True,
    cycle_from_epoch: bool = False,
) -> DataFrame:
    """Clean, deduplicate, join and derive the rate and date features.

    Repeated fact rows count once; packaging rows are distinct on the
    normalized description and the 27 feature columns; ingredient rows are
    distinct. The result has one row per fact x packaging row x ingredient row.
    """
    # Packaging comes last, as it repeats rows the most.
    joined = join_packaging(_with_ingredients(facts, ingredients, ingredient_join, as_of, cycle_from_epoch),
                            dedupe_packaging(packaging), how=packaging_join)
    cols = [F.col(c) for c in PREPARED_COLUMNS]
    for c in PACKAGING_FEATURES:
        cols[PREPARED_COLUMNS.index(c)] = F.col(c).cast("double").alias(c)
    for c in CATEGORY_COLUMNS:
        cols[PREPARED_COLUMNS.index(c)] = F.col(c).cast("string").alias(c)
    if keep_price and "price" in facts.columns:
        cols.append(F.col("price").cast("double").alias("price"))
    return joined.select(*cols)


def counted_rows(facts: DataFrame, packaging: DataFrame, ingredients: DataFrame, packaging_join: str = "inner",
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The rows of `prepare_rows` without packaging's features, each once with ``n``, the number of prepared rows it stands for."""
    packs = dedupe_packaging(packaging).groupBy("lower_description").agg(F.count("*").alias("n"))
    rows = _with_ingredients(facts, ingredients, "inner", as_of).join(packs, "lower_description", packaging_join)
    return rows.withColumns({"n": F.coalesce("n", F.lit(1)), **{c: F.col(c).cast("string") for c in CATEGORY_COLUMNS}})


def counted_packaging(rows: DataFrame, packaging: DataFrame, packaging_join: str = "inner") -> DataFrame:
    """Packaging's features over the prepared rows that ``rows``, from `counted_rows`, stand for; ``n`` of these rows have them."""
    described = rows.groupBy("lower_description").agg(F.count("*").alias("n"))
    return join_packaging(described, dedupe_packaging(packaging), how=packaging_join)


def each_row(rows: DataFrame) -> DataFrame:
    """Repeat each row ``n`` times and drop ``n``."""
    return rows.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_copy")).drop("n", "_copy")


def prepare_training_rows(facts, packaging, ingredients, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Labelled facts: facts without packaging or ingredient vanish."""
    return prepare_rows(facts, packaging, ingredients, "inner", "inner", as_of, keep_price=True)


def prepare_scoring_rows(facts, packaging, ingredients, as_of=DEFAULT_AS_OF,
                         ingredient_join: str = "inner") -> DataFrame:
    """Facts to score: packaging is optional, an ingredient is required (by default)."""
    return prepare_rows(facts, packaging, ingredients, "left", ingredient_join, as_of, keep_price=False)
