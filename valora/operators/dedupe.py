"""Deduplication of facts, packaging rows, ingredient rows and change-feed rows.

Most distincts here are hash aggregates with partial (map-side) aggregation,
so a key that holds a large share of rows is combined before the shuffle. Facts
and ingredients are nearly all different, so they are shuffled by drug first:
a task then compares the rows of one shuffled part, however large the files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.functions.text import normalize_ws
from valora.spec import PACKAGING_FEATURES


#: The key by which rows of a drug meet: its id as text, with a value of its own for NULL.
DRUG_KEY = "_drug"


def with_drug_key(df: DataFrame) -> DataFrame:
    return df.withColumn(DRUG_KEY, F.coalesce(F.concat(F.lit("="), F.col("drug_id").cast("string")), F.lit("")))


def distinct_by_drug(df: DataFrame) -> DataFrame:
    """Repeated input rows count once (NULL equals NULL); adds `DRUG_KEY`, by which the rows stay dealt to tasks."""
    return with_drug_key(df).repartition(DRUG_KEY).distinct()


def dedupe_packaging(packaging: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per distinct (N(description), features...) tuple; the raw description is dropped.

    Rows that differ only in case or white space of the description collapse.
    Rows with the same normalized text but other feature values all remain,
    so ``lower_description`` is not unique.
    """
    cols = PACKAGING_FEATURES if features is None else features
    return packaging.select(
        normalize_ws("description").alias("lower_description"),
        *[F.col(c).cast("double").alias(c) for c in cols],
    ).distinct()


def distinct_ingredients(ingredients: DataFrame) -> DataFrame:
    """Exact repeats of an ingredient row count once; case variants stay separate."""
    return ingredients.select("drug_id", "active_ingredient").distinct()


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id; redelivered copies of an update are equal, so any copy serves."""
    return updates.dropDuplicates(["update_id"])


def count_copies(updates: DataFrame, key: str = "update_id") -> DataFrame:
    """One row per key with the first copy's columns and ``copies``, the number of rows.

    Copies of a key are equal, so ``first`` is exact; it aggregates partially
    on the map side, which keeps a hot key from landing whole in one task.
    """
    others = [c for c in updates.columns if c != key]
    return updates.groupBy(key).agg(
        *[F.first(c).alias(c) for c in others],
        F.count(F.lit(1)).alias("copies"),
    )
