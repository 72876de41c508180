"""Data-quality and data-loss reports over facts, lookups and the change feed.

Each report is a small aggregate over whole tables; multi-column profiles use
one ``unpivot`` and one ``groupBy`` so the table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from valora.functions.text import normalize_ws
from valora.operators.dedupe import count_copies, dedupe_packaging, distinct_ingredients
from valora.spec import CATEGORY_COLUMNS


def category_value_counts(facts: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Every raw value of each category column (NULL included) and its row count."""
    long = facts.distinct().unpivot([], columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def unseen_categories(train: DataFrame, score: DataFrame,
                      columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Non-NULL values of rows to score that never occur in the same training column."""
    seen = train.unpivot([], columns, "column_name", "value").where("value is not null").distinct()
    cand = (
        score.distinct().unpivot([], columns, "column_name", "value").where("value is not null")
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return cand.join(seen, ["column_name", "value"], "left_anti")


def packaging_match(facts: DataFrame, packaging_lookup: DataFrame, source: str) -> DataFrame:
    """Match counts of one fact table against the deduplicated packaging lookup."""
    f = facts.distinct().select(normalize_ws("description").alias("lower_description"))
    per_desc = packaging_lookup.groupBy("lower_description").agg(F.count(F.lit(1)).alias("_m"))
    j = f.join(per_desc, "lower_description", "left")
    return j.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("n_facts"),
        F.count_if(F.col("lower_description").isNull()).alias("n_null_description"),
        F.count_if(F.col("_m") >= 1).alias("n_matched"),
        F.count_if(F.col("_m") >= 2).alias("n_multi"),
    ).withColumn("n_unmatched", F.col("n_facts") - F.col("n_matched"))


def ingredient_fanout(facts_by_source: dict[str, DataFrame], ingredients: DataFrame) -> DataFrame:
    """Drugs per (source, number of distinct ingredient rows), plus orphan ingredient rows."""
    ing = distinct_ingredients(ingredients)
    per_drug = ing.groupBy("drug_id").agg(F.count(F.lit(1)).alias("_n"))
    parts = []
    known = None
    for source, facts in facts_by_source.items():
        ids = facts.select("drug_id").distinct()
        known = ids if known is None else known.union(ids)
        counted = ids.join(per_drug, ids["drug_id"].eqNullSafe(per_drug["drug_id"]), "left")
        parts.append(
            counted.groupBy(F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_ingredients"))
            .agg(F.count(F.lit(1)).alias("n_drugs"))
            .select(F.lit(source).alias("source"), "n_ingredients", "n_drugs")
        )
    known = known.distinct()
    orphans = ing.join(known, ing["drug_id"].eqNullSafe(known["drug_id"]), "left_anti")
    parts.append(orphans.agg(
        F.lit("ingredients").alias("source"),
        F.lit(-1).alias("n_ingredients"),
        F.count(F.lit(1)).alias("n_drugs"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where("n_drugs > 0")


def packaging_conflicts(packaging: DataFrame) -> DataFrame:
    """Normalized descriptions carrying two or more distinct feature tuples."""
    rows = packaging.groupBy(normalize_ws("description").alias("lower_description")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    variants = dedupe_packaging(packaging).groupBy("lower_description").agg(
        F.count(F.lit(1)).alias("n_variants"))
    return rows.join(variants, "lower_description").where("n_variants >= 2")


def late_updates(updates: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per arrival day: updates, late updates, the largest lag and out-of-order updates.

    An update is out of order when an update of the same drug that arrived
    strictly earlier has a later ``updated_at``. The running maximum per drug
    is taken in two levels so that no window holds all rows of a hot drug:
    a prefix maximum over earlier arrival days (at most one row per drug and
    day), then a prefix maximum within the (drug, day) over earlier arrival
    instants. Arrivals at the same instant are grouped first, so only strictly
    earlier ones count.
    """
    u = count_copies(updates.select("update_id", "drug_id", "updated_at", "arrived_at")).drop("copies")
    u = u.withColumn("arrival_day", F.to_date("arrived_at"))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("arrived_at"))
    per_instant = u.groupBy("drug_id", "arrival_day", "arrived_at").agg(F.max("updated_at").alias("_inst_max"))
    w_in_day = (Window.partitionBy("drug_id", "arrival_day").orderBy("arrived_at")
                .rowsBetween(Window.unboundedPreceding, -1))
    per_instant = per_instant.withColumn("_day_prior", F.max("_inst_max").over(w_in_day))
    per_day = per_instant.groupBy("drug_id", "arrival_day").agg(F.max("_inst_max").alias("_day_max"))
    w_days = Window.partitionBy("drug_id").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_days_prior", F.max("_day_max").over(w_days)).drop("_day_max")
    prior = per_instant.join(per_day, ["drug_id", "arrival_day"]).select(
        "drug_id", "arrived_at", F.greatest("_day_prior", "_days_prior").alias("_prior_max"))
    j = u.join(prior, ["drug_id", "arrived_at"], "left")
    return j.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.count_if(lag_us > F.lit(late_hours * 3.6e9)).alias("n_late"),
        (F.max(lag_us) / F.lit(3.6e9)).alias("max_lag_hours"),
        F.count_if(F.col("updated_at") < F.col("_prior_max")).alias("n_out_of_order"),
    )


def repeated_facts(facts: DataFrame, source: str, key: str = "drug_id") -> DataFrame:
    """Keys on more than one row, with the row count and whether all copies are equal."""
    cols = [c for c in facts.columns]
    return (
        facts.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("_variants"),
        )
        .where("copies > 1")
        .select(F.lit(source).alias("source"), key, "copies", (F.col("_variants") == 1).alias("identical"))
    )


def unscored_drugs(facts: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Drugs to score that have no ingredient row, which the inner join drops."""
    ids = facts.select("drug_id").distinct()
    ing = ingredients.select("drug_id").distinct()
    return ids.join(ing, ids["drug_id"].eqNullSafe(ing["drug_id"]), "left_anti").select(
        "drug_id", F.lit("no_ingredient").alias("reason"))


def price_changes(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Drugs whose price differs between the facts and the registry, NULL-safe."""
    old = facts.select("drug_id", "price").distinct().select("drug_id", F.col("price").alias("old_price"))
    new = registry.select("drug_id", F.col("price").alias("new_price"), F.lit(True).alias("_in_new"))
    old = old.withColumn("_in_old", F.lit(True))
    j = old.join(new, "drug_id", "full_outer")
    status = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "deleted")
        .otherwise("changed")
    )
    changed = ~F.col("old_price").eqNullSafe(F.col("new_price")) | F.col("_in_old").isNull() | F.col("_in_new").isNull()
    return j.where(changed).select("drug_id", "old_price", "new_price", status.alias("status"))


def feature_null_profile(rows: DataFrame, numeric: list[str], other: list[str]) -> DataFrame:
    """Rows and missing values (NULL or NaN) per feature, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in numeric:
        aggs.append(F.count_if(F.col(c).isNull() | F.isnan(F.col(c))).alias(c))
    for c in other:
        aggs.append(F.count_if(F.col(c).isNull()).alias(c))
    wide = rows.agg(*aggs)
    long = wide.unpivot(["_n"], numeric + other, "feature", "n_missing")
    return long.select("feature", F.col("_n").alias("n_rows"), F.col("n_missing").cast("bigint"))


__all__ = [
    "category_value_counts", "unseen_categories", "packaging_match", "ingredient_fanout",
    "packaging_conflicts", "late_updates", "repeated_facts", "unscored_drugs",
    "price_changes", "feature_null_profile",
]
