"""Joins of facts to packaging features and to active ingredients.

The packaging lookup joins on the normalized description. Adaptive execution
chooses between a broadcast and a shuffle from the sizes that it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from valora.operators.dedupe import DRUG_KEY, with_drug_key
from valora.spec import PACKAGING_FEATURES


def join_packaging(facts: DataFrame, packaging: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the packaging features by ``lower_description``.

    ``facts`` must already carry ``lower_description``; ``packaging`` is the
    deduplicated lookup. ``how='inner'`` drops facts without a match (or with
    a NULL description); ``how='left'`` keeps them once with NULL features.
    A fact matching several packaging rows fans out to one row each.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"packaging join must be 'inner' or 'left', not {how!r}")
    lookup = packaging.select("lower_description", *PACKAGING_FEATURES)
    return facts.join(lookup, on="lower_description", how=how)


def join_ingredients(facts: DataFrame, ingredients: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each fact with its distinct ingredient rows on ``drug_id``, NULL matching NULL.

    Facts without an ingredient vanish under ``how='inner'``. Tables that are dealt by `DRUG_KEY` aren't shuffled again.
    """
    facts, ingredients = (df if DRUG_KEY in df.columns else with_drug_key(df) for df in (facts, ingredients))
    return facts.join(ingredients.select(DRUG_KEY, "active_ingredient"), DRUG_KEY, how).drop(DRUG_KEY)
