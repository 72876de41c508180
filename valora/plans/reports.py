"""Report jobs: profiles of the facts and of what preparation keeps or drops."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.functions.text import normalize_ws
from valora.operators import comparables
from valora.operators import reports as rep
from valora.operators.dedupe import DRUG_KEY, dedupe_packaging, distinct_by_drug
from valora.operators.drift import drift_of_counts, value_counts
from valora.operators.prepare import counted_packaging
from valora.operators.splits import is_test
from valora.plans.preparation import counted_scoring_rows, counted_training_rows, training_rows
from valora.plans import sqlparts as _q
from valora.sources.tables import read_table
from valora.spec import CATEGORY_COLUMNS, FACT_FEATURES, NUMERIC_FEATURES, PACKAGING_FEATURES


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rep.category_value_counts(read_table(spark, folder, "drugs_train"))


def unseen_category_report(spark: SparkSession, folder: str) -> DataFrame:
    return rep.unseen_categories(read_table(spark, folder, "drugs_train"), read_table(spark, folder, "drugs_test"))


def comparable_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Known prices of drugs like those to score, to check predictions against."""
    drugs, priced, ingredients = (read_table(spark, folder, name) for name in ("drugs_test", "drugs_train", "ingredients"))
    return comparables.comparable_prices(drugs, priced, ingredients)


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far the features of the drugs to score are from those that models are trained on."""
    packaging = read_table(spark, folder, "packaging")

    def counts(rows: DataFrame, packaging_join: str) -> DataFrame:
        packs = counted_packaging(rows, packaging, packaging_join)
        return value_counts(rows, FACT_FEATURES, CATEGORY_COLUMNS, "n").unionByName(value_counts(packs, PACKAGING_FEATURES, [], "n"))

    sides = [rows.select("n", "lower_description", *FACT_FEATURES, *CATEGORY_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
             for rows in (counted_training_rows(spark, folder), counted_scoring_rows(spark, folder))]
    try:
        return drift_of_counts(counts(sides[0], "inner"), counts(sides[1], "left"))  # which keeps the counts, not the rows
    finally:
        for rows in sides:
            rows.unpersist()


def packaging_match_report(spark: SparkSession, folder: str) -> DataFrame:
    lookup = dedupe_packaging(read_table(spark, folder, "packaging"))
    parts = [rep.packaging_match(read_table(spark, folder, name), lookup, name)
             for name in ("drugs_train", "drugs_test")]
    return parts[0].unionByName(parts[1])


def ingredient_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    sources = {name: read_table(spark, folder, name) for name in ("drugs_train", "drugs_test")}
    return rep.ingredient_fanout(sources, read_table(spark, folder, "ingredients"))


def packaging_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return rep.packaging_conflicts(read_table(spark, folder, "packaging"))


def unscored_drugs_report(spark: SparkSession, folder: str) -> DataFrame:
    return rep.unscored_drugs(read_table(spark, folder, "drugs_test"), read_table(spark, folder, "ingredients"))


def repeated_fact_report(spark: SparkSession, folder: str) -> DataFrame:
    parts = [rep.repeated_facts(read_table(spark, folder, name), name) for name in ("drugs_train", "drugs_test")]
    return parts[0].unionByName(parts[1])


def feature_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rep.feature_null_profile(training_rows(spark, folder), NUMERIC_FEATURES,
                                    CATEGORY_COLUMNS + ["active_ingredient"])


def split_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    rows = counted_training_rows(spark, folder).where(F.col("price") > 0)
    # A row for each drug and form, so that counting drugs needs no distinct.
    drugs = rows.groupBy("drug_id", "dosage_form").agg(F.sum("n").alias("n"))
    drugs = drugs.withColumn("split", F.when(is_test(), "test").otherwise("train"))
    return drugs.groupBy("split", "dosage_form").agg(F.sum("n").alias("n_rows"), F.count("drug_id").alias("n_drugs"))


def prepare_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and drugs after each preparation stage.

    Each fact carries the number of its matches, so that one aggregate over the
    facts counts every stage and no joined row is made. Facts are summed by drug
    first, so that counting drugs needs no distinct.
    """
    facts = distinct_by_drug(read_table(spark, folder, "drugs_train"))
    f = facts.select(DRUG_KEY, "drug_id", "price", normalize_ws("description").alias("lower_description"))
    packs = dedupe_packaging(read_table(spark, folder, "packaging")).groupBy("lower_description").agg(
        F.count(F.lit(1)).alias("n_packs"))
    ings = distinct_by_drug(read_table(spark, folder, "ingredients").select("drug_id", "active_ingredient"))
    ings = ings.groupBy(DRUG_KEY).agg(F.count(F.lit(1)).alias("n_ings"))
    f = f.join(ings, DRUG_KEY, "left").join(packs, "lower_description", "left")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    packed = F.coalesce("n_packs", none)
    joined = packed * F.coalesce("n_ings", none)
    stages = {
        "facts": one,
        "with_description": F.when(F.col("lower_description").isNotNull(), one).otherwise(none),
        "packaging_join": packed,
        "ingredient_join": joined,
        "positive_price": F.when(F.col("price") > 0, joined).otherwise(none),
    }
    drugs = f.groupBy(DRUG_KEY, "drug_id").agg(*[F.sum(n).alias(name) for name, n in stages.items()])
    totals = drugs.agg(*[total for name in stages for total in (
        F.coalesce(F.sum(name), none).alias(f"{name}_rows"), F.count(F.when(F.col(name) > 0, F.col("drug_id"))).alias(f"{name}_drugs"))])
    rows = [F.struct(F.lit(name).alias("stage"), F.lit(i).alias("stage_order"), F.col(f"{name}_rows").alias("n_rows"),
                     F.col(f"{name}_drugs").alias("n_drugs")) for i, name in enumerate(stages, 1)]
    return totals.select(F.inline(F.array(*rows)))


# Reference queries (DuckDB) of the jobs above.
CATEGORY_VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*) AS n FROM (
  SELECT * FROM (SELECT DISTINCT * FROM drugs_train)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_q.CATEGORY_COLS})))
GROUP BY 1, 2"""
UNSEEN_CATEGORIES_SQL = f"""
WITH s AS (SELECT DISTINCT column_name, value FROM (SELECT * FROM drugs_train
           UNPIVOT (value FOR column_name IN ({_q.CATEGORY_COLS})))),
t AS (SELECT column_name, value, count(*) AS n_rows FROM (SELECT * FROM (SELECT DISTINCT * FROM drugs_test)
      UNPIVOT (value FOR column_name IN ({_q.CATEGORY_COLS}))) GROUP BY 1, 2)
SELECT t.* FROM t ANTI JOIN s USING (column_name, value)"""
_MATCH_ONE = f"""
SELECT '{{src}}' AS source, count(*) AS n_facts, count(*) FILTER (WHERE d IS NULL) AS n_null_description,
       count(*) FILTER (WHERE m >= 1) AS n_matched, count(*) FILTER (WHERE m >= 2) AS n_multi,
       count(*) - count(*) FILTER (WHERE m >= 1) AS n_unmatched
FROM (SELECT f.d, p.m FROM (SELECT {_q.norm('description')} AS d FROM (SELECT DISTINCT * FROM {{src}})) f
      LEFT JOIN (SELECT lower_description, count(*) AS m FROM
                 (SELECT DISTINCT {_q.norm('description')} AS lower_description, {_q.PACKAGING_COLS} FROM packaging)
                 GROUP BY 1) p ON f.d = p.lower_description)"""
PACKAGING_MATCH_SQL = _MATCH_ONE.replace("{src}", "drugs_train") + " UNION ALL " + _MATCH_ONE.replace("{src}", "drugs_test")
_FANOUT_ONE = """
SELECT '{src}' AS source, CAST(coalesce(c.n, 0) AS INTEGER) AS n_ingredients, count(*) AS n_drugs
FROM (SELECT DISTINCT drug_id FROM {src}) d
LEFT JOIN (SELECT drug_id, count(*) AS n FROM (SELECT DISTINCT drug_id, active_ingredient FROM ingredients) GROUP BY 1) c
  ON d.drug_id IS NOT DISTINCT FROM c.drug_id
GROUP BY 2"""
INGREDIENT_FANOUT_SQL = (
    _FANOUT_ONE.format(src="drugs_train") + " UNION ALL " + _FANOUT_ONE.format(src="drugs_test") + """
UNION ALL SELECT * FROM (SELECT 'ingredients' AS source, -1 AS n_ingredients, count(*) AS n_drugs
FROM (SELECT DISTINCT drug_id, active_ingredient FROM ingredients)
WHERE drug_id IS NULL OR drug_id NOT IN (SELECT drug_id FROM drugs_train UNION SELECT drug_id FROM drugs_test)) WHERE n_drugs > 0""")
PACKAGING_CONFLICTS_SQL = f"""
SELECT r.lower_description, r.n_rows, v.n_variants
FROM (SELECT {_q.norm('description')} AS lower_description, count(*) AS n_rows FROM packaging GROUP BY 1) r
JOIN (SELECT lower_description, count(*) AS n_variants FROM
      (SELECT DISTINCT {_q.norm('description')} AS lower_description, {_q.PACKAGING_COLS} FROM packaging) GROUP BY 1) v
  ON r.lower_description = v.lower_description
WHERE v.n_variants >= 2"""
UNSCORED_DRUGS_SQL = """
SELECT DISTINCT drug_id, 'no_ingredient' AS reason FROM drugs_test
WHERE drug_id NOT IN (SELECT drug_id FROM ingredients WHERE drug_id IS NOT NULL)"""
REPEATED_FACTS_SQL = """
SELECT 'drugs_train' AS source, drug_id, count(*) AS copies, count(DISTINCT drugs_train) = 1 AS identical
FROM drugs_train GROUP BY drug_id HAVING count(*) > 1
UNION ALL
SELECT 'drugs_test' AS source, drug_id, count(*) AS copies, count(DISTINCT drugs_test) = 1 AS identical
FROM drugs_test GROUP BY drug_id HAVING count(*) > 1"""
_NUMERIC = ("marketing_declaration_cycle, marketing_authorization_cycle, marketing_cycle, "
            + _q.PACKAGING_COLS + ", reimbursement_rate")
FEATURE_NULL_PROFILE_SQL = f"""
SELECT feature, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_missing
FROM (SELECT * FROM ({_q.training_rows_sql()}) UNPIVOT INCLUDE NULLS (v FOR feature IN ({_NUMERIC})))
GROUP BY 1
UNION ALL
SELECT feature, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_missing
FROM (SELECT * FROM ({_q.training_rows_sql()}) UNPIVOT INCLUDE NULLS (v FOR feature IN ({_q.CATEGORY_COLS}, active_ingredient)))
GROUP BY 1"""
SPLIT_BALANCE_SQL = f"""
SELECT CASE WHEN {_q.split_h('test')} / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split, dosage_form,
       count(*) AS n_rows, count(DISTINCT drug_id) AS n_drugs
FROM ({_q.training_rows_sql()}) WHERE price > 0 GROUP BY 1, 2"""
PREPARE_FUNNEL_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM drugs_train),
n AS (SELECT drug_id, price, {_q.norm('description')} AS d FROM f),
p AS (SELECT DISTINCT {_q.norm('description')} AS d, {_q.PACKAGING_COLS} FROM packaging),
pj AS (SELECT n.drug_id, n.price FROM n JOIN p ON n.d = p.d),
ij AS (SELECT pj.drug_id, pj.price FROM pj JOIN (SELECT DISTINCT drug_id, active_ingredient FROM ingredients) i
       ON pj.drug_id IS NOT DISTINCT FROM i.drug_id)
SELECT 'facts' AS stage, 1 AS stage_order, count(*) AS n_rows, count(DISTINCT drug_id) AS n_drugs FROM n
UNION ALL SELECT 'with_description', 2, count(*), count(DISTINCT drug_id) FROM n WHERE d IS NOT NULL
UNION ALL SELECT 'packaging_join', 3, count(*), count(DISTINCT drug_id) FROM pj
UNION ALL SELECT 'ingredient_join', 4, count(*), count(DISTINCT drug_id) FROM ij
UNION ALL SELECT 'positive_price', 5, count(*), count(DISTINCT drug_id) FROM ij WHERE price > 0"""
COMPARABLE_PRICES_SQL = f"""
WITH s AS (SELECT drug_id, list_sort(list(DISTINCT {_q.norm('active_ingredient')})) AS names FROM ingredients
           WHERE active_ingredient IS NOT NULL AND drug_id IS NOT NULL GROUP BY drug_id),
k AS (SELECT DISTINCT drug_id, dosage_form, price, names FROM drugs_train JOIN s USING (drug_id) WHERE price > 0),
d AS (SELECT DISTINCT drug_id, dosage_form, names FROM drugs_test LEFT JOIN s USING (drug_id))
SELECT d.drug_id, count(k.price) AS n_comparable, min(k.price) AS lowest_price, median(k.price) AS median_price,
       max(k.price) AS highest_price
FROM d LEFT JOIN k ON d.names = k.names AND d.dosage_form = k.dosage_form GROUP BY d.drug_id"""
