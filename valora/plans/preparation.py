"""Jobs that clean, parse, deduplicate and join the drug facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.functions.parsing import (
    is_calendar_date, log_price, parse_calendar_date, parse_rate, weeks_between,
)
from valora.functions.text import normalize_ws
from valora.operators import prepare as prep
from valora.operators.dedupe import dedupe_packaging as _dedupe_packaging
from valora.operators.dedupe import distinct_ingredients
from valora.operators.joins import join_ingredients as _join_ingredients
from valora.operators.joins import join_packaging
from valora.operators.packaging import packaging_features
from valora.operators.validate import with_fact_checks
from valora.plans import sqlparts as _q
from valora.session import output_dir
from valora.sources.tables import read_table, write_by_verdict
from valora.spec import PACKAGING_FEATURES


class RejectedRows(ValueError):
    """A strict parse met a value it cannot read."""


def _tables(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def derive_packaging_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a packaging lookup that is read from the drugs' own descriptions."""
    train, test = _tables(spark, folder, "drugs_train", "drugs_test")
    features = packaging_features(train.select("description").unionByName(test.select("description")))
    return _write_and_read(spark, features, output_dir(spark, folder, "derived_packaging"))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared labelled rows (lazy): inner joins to packaging and ingredients."""
    facts, packaging, ingredients = _tables(spark, folder, "drugs_train", "packaging", "ingredients")
    return prep.prepare_training_rows(facts, packaging, ingredients)


def scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows to score (lazy): left join to packaging, inner join to ingredients."""
    facts, packaging, ingredients = _tables(spark, folder, "drugs_test", "packaging", "ingredients")
    return prep.prepare_scoring_rows(facts, packaging, ingredients)


def counted_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of `training_rows` without packaging's features; ``n`` is how many of them each row stands for."""
    return prep.counted_rows(*_tables(spark, folder, "drugs_train", "packaging", "ingredients"))


def counted_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of `scoring_rows` without packaging's features; ``n`` is how many of them each row stands for."""
    return prep.counted_rows(*_tables(spark, folder, "drugs_test", "packaging", "ingredients"), packaging_join="left")


def prepare_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the joined training table and return it."""
    return _write_and_read(spark, training_rows(spark, folder), output_dir(spark, folder, "training_rows"))


def prepare_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the joined scoring table and return it."""
    return _write_and_read(spark, scoring_rows(spark, folder), output_dir(spark, folder, "scoring_rows"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    facts = read_table(spark, folder, "drugs_train").distinct()
    return facts.select(
        "drug_id",
        normalize_ws("description").alias("lower_description"),
        normalize_ws("pharmaceutical_companies").alias("pharmaceutical_companies"),
    )


def parse_reimbursement_rate(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Rates as fractions with a validity flag; ``strict`` fails on the first invalid value."""
    facts = read_table(spark, folder, "drugs_train").distinct()
    out = facts.select(
        "drug_id",
        F.col("reimbursement_rate").alias("raw"),
        parse_rate("reimbursement_rate").alias("rate"),
    ).withColumn("valid", F.col("rate").isNotNull())
    if strict:
        bad = out.where(~F.col("valid")).select("drug_id", "raw").limit(1).collect()
        if bad:
            raise RejectedRows(f"reimbursement_rate {bad[0]['raw']!r} of {bad[0]['drug_id']} is not a whole percentage")
    return out


def parse_marketing_dates(spark: SparkSession, folder: str) -> DataFrame:
    facts = read_table(spark, folder, "drugs_train").distinct()
    d, a = F.col("marketing_declaration_date"), F.col("marketing_authorization_date")
    return facts.select(
        "drug_id",
        parse_calendar_date(d).alias("declaration"),
        parse_calendar_date(a).alias("authorization"),
        (d.isNotNull() & ~F.coalesce(is_calendar_date(d), F.lit(False))).alias("declaration_invalid"),
        (a.isNotNull() & ~F.coalesce(is_calendar_date(a), F.lit(False))).alias("authorization_invalid"),
    )


def weeks_from_as_of(spark: SparkSession, folder: str, as_of=prep.DEFAULT_AS_OF) -> DataFrame:
    facts = read_table(spark, folder, "drugs_train").distinct()
    return prep.date_features(facts, as_of).select(
        "drug_id", "marketing_declaration_cycle", "marketing_authorization_cycle")


def marketing_cycle(spark: SparkSession, folder: str) -> DataFrame:
    facts = read_table(spark, folder, "drugs_train").distinct()
    decl = parse_calendar_date("marketing_declaration_date")
    auth = parse_calendar_date("marketing_authorization_date")
    return facts.select(
        "drug_id",
        weeks_between(auth, decl).alias("marketing_cycle"),
        weeks_between(prep.as_of_literal(prep.EPOCH), decl).alias("marketing_cycle_epoch"),
    )


def log_price_target(spark: SparkSession, folder: str) -> DataFrame:
    """ln(price) of facts with a positive price; the others are written as ``rejected``, their number as ``rejected_count``."""
    facts = read_table(spark, folder, "drugs_train").distinct()
    labelled = facts.select("drug_id", "price", log_price("price").alias("logprice"))
    rejected = labelled.where(F.col("logprice").isNull()).select("drug_id", "price")
    base = output_dir(spark, folder, "log_price_target")
    rejected = _write_and_read(spark, rejected, f"{base}/rejected")
    rejected.agg(F.count(F.lit(1)).alias("n_rejected")).write.mode("overwrite").parquet(f"{base}/rejected_count")
    return labelled.where(F.col("logprice").isNotNull())


def dedupe_packaging(spark: SparkSession, folder: str) -> DataFrame:
    return _dedupe_packaging(read_table(spark, folder, "packaging"))


def _packaging_join(spark, folder, facts_name, how):
    facts = read_table(spark, folder, facts_name).distinct()
    facts = facts.select("drug_id", normalize_ws("description").alias("lower_description"))
    lookup = _dedupe_packaging(read_table(spark, folder, "packaging"))
    return join_packaging(facts, lookup, how=how).select("drug_id", "lower_description", *PACKAGING_FEATURES)


def join_packaging_inner(spark: SparkSession, folder: str) -> DataFrame:
    return _packaging_join(spark, folder, "drugs_train", "inner")


def join_packaging_left(spark: SparkSession, folder: str) -> DataFrame:
    return _packaging_join(spark, folder, "drugs_test", "left")


def join_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    ids = read_table(spark, folder, "drugs_train").select("drug_id").distinct()
    ing = distinct_ingredients(read_table(spark, folder, "ingredients"))
    return _join_ingredients(ids, ing).select("drug_id", "active_ingredient")


def validate_drug_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Check labelled facts; write accepted facts and quarantined facts, with reasons, as two partitions."""
    facts = read_table(spark, folder, "drugs_train").distinct()
    checked = write_by_verdict(with_fact_checks(facts), output_dir(spark, folder, "validate_drug_facts"))
    return checked.select("drug_id", "accepted", "reasons")


# Reference queries (DuckDB) of the jobs above.

PREPARED_TRAINING_ROWS_SQL = _q.training_rows_sql()
PREPARED_SCORING_ROWS_SQL = _q.scoring_rows_sql()
NORMALIZED_TEXT_SQL = f"""
SELECT drug_id, {_q.norm('description')} AS lower_description,
       {_q.norm('pharmaceutical_companies')} AS pharmaceutical_companies
FROM (SELECT DISTINCT * FROM drugs_train)"""
REIMBURSEMENT_RATE_SQL = f"""
SELECT drug_id, reimbursement_rate AS raw, {_q.rate('reimbursement_rate')} AS rate,
       {_q.rate('reimbursement_rate')} IS NOT NULL AS valid
FROM (SELECT DISTINCT * FROM drugs_train)"""
MARKETING_DATES_SQL = f"""
SELECT drug_id, {_q.date('marketing_declaration_date')} AS declaration,
       {_q.date('marketing_authorization_date')} AS authorization,
       marketing_declaration_date IS NOT NULL AND {_q.date('marketing_declaration_date')} IS NULL AS declaration_invalid,
       marketing_authorization_date IS NOT NULL AND {_q.date('marketing_authorization_date')} IS NULL AS authorization_invalid
FROM (SELECT DISTINCT * FROM drugs_train)"""
WEEKS_FROM_AS_OF_SQL = f"""
SELECT drug_id,
       {_q.weeks(_q.AS_OF, _q.date('marketing_declaration_date'))} AS marketing_declaration_cycle,
       {_q.weeks(_q.AS_OF, _q.date('marketing_authorization_date'))} AS marketing_authorization_cycle
FROM (SELECT DISTINCT * FROM drugs_train)"""
MARKETING_CYCLE_SQL = f"""
SELECT drug_id,
       {_q.weeks(_q.date('marketing_authorization_date'), _q.date('marketing_declaration_date'))} AS marketing_cycle,
       {_q.weeks("TIMESTAMP '1970-01-01 00:00:00'", _q.date('marketing_declaration_date'))} AS marketing_cycle_epoch
FROM (SELECT DISTINCT * FROM drugs_train)"""
LOG_PRICE_SQL = """
SELECT drug_id, price, ln(price) AS logprice FROM (SELECT DISTINCT * FROM drugs_train) WHERE price > 0"""
DEDUPED_PACKAGING_SQL = f"""
SELECT DISTINCT {_q.norm('description')} AS lower_description, {_q.PACKAGING_COLS} FROM packaging"""
_PACKAGING_JOIN_SQL = f"""
WITH f AS (SELECT DISTINCT drug_id, {_q.norm('description')} AS lower_description FROM (SELECT DISTINCT * FROM {{facts}})),
p AS (SELECT DISTINCT {_q.norm('description')} AS lower_description, {_q.PACKAGING_COLS} FROM packaging)
SELECT f.drug_id, f.lower_description, {', '.join('p.' + c.strip() for c in _q.PACKAGING_COLS.split(','))}
FROM f {{how}} JOIN p ON f.lower_description = p.lower_description"""
PACKAGING_INNER_JOIN_SQL = _PACKAGING_JOIN_SQL.replace("{facts}", "drugs_train").replace("{how}", "")
PACKAGING_LEFT_JOIN_SQL = _PACKAGING_JOIN_SQL.replace("{facts}", "drugs_test").replace("{how}", "LEFT")
INGREDIENT_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT drug_id FROM drugs_train), i AS (SELECT DISTINCT drug_id, active_ingredient FROM ingredients)
SELECT d.drug_id, i.active_ingredient FROM d JOIN i ON d.drug_id IS NOT DISTINCT FROM i.drug_id"""
FACT_REASONS_SQL = f"""
    list_filter([
      CASE WHEN {{g}} AND marketing_authorization_date IS NOT NULL AND {_q.date('marketing_authorization_date')} IS NULL THEN 'authorization_date_invalid' END,
      CASE WHEN {{g}} AND marketing_declaration_date IS NOT NULL AND {_q.date('marketing_declaration_date')} IS NULL THEN 'declaration_date_invalid' END,
      CASE WHEN {{g}} AND description IS NULL THEN 'description_null' END,
      CASE WHEN {{g}} AND (price IS NULL OR price <= 0) THEN 'price_invalid' END,
      CASE WHEN {{g}} AND {_q.rate('reimbursement_rate')} IS NULL THEN 'rate_invalid' END
    ], lambda x: x IS NOT NULL)"""
FACT_CHECKS_SQL = f"""
SELECT drug_id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT drug_id, {FACT_REASONS_SQL.replace('{g}', 'TRUE')} AS reasons FROM (SELECT DISTINCT * FROM drugs_train))"""
