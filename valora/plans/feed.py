"""Jobs over the change feed: deduplication, validation, merging and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from valora.operators import registry as reg
from valora.operators.dedupe import count_copies
from valora.operators.history import drug_versions
from valora.operators.reports import late_updates, price_changes
from valora.operators.validate import with_update_checks
from valora.plans.preparation import FACT_REASONS_SQL
from valora.session import output_dir
from valora.sources.tables import write_by_verdict
from valora.sources.registry import append_changes, ensure_registry, registry_state
from valora.sources.tables import read_table

# The past moment of the default as-of rebuild.
DEFAULT_KNOWN_AT = dt.datetime(2024, 7, 1)


def dedupe_update_feed(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_table(spark, folder, "drug_updates")
    return count_copies(feed.select("update_id", "drug_id", "op", "updated_at", "arrived_at"))


def late_update_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_updates(read_table(spark, folder, "drug_updates"))


def validate_update_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Check feed rows; write accepted updates and quarantined updates, with reasons, as two partitions."""
    feed = read_table(spark, folder, "drug_updates").dropDuplicates(["update_id"])
    checked = write_by_verdict(with_update_checks(feed), output_dir(spark, folder, "validate_update_feed"))
    return checked.select("update_id", "drug_id", "accepted", "reasons")


def upsert_registry(spark: SparkSession, facts: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """Merge ``feed`` into the registry table at ``root`` and return the visible registry.

    The first run starts the table from ``facts``; running again with the same
    feed changes nothing.
    """
    ensure_registry(spark, facts, root)
    append_changes(feed, root)
    return reg.visible(registry_state(spark, root))


def apply_drug_updates(spark: SparkSession, folder: str) -> DataFrame:
    facts = read_table(spark, folder, "drugs_train")
    feed = read_table(spark, folder, "drug_updates")
    return upsert_registry(spark, facts, feed, output_dir(spark, folder, "registry"))


def registry_lazy(spark: SparkSession, folder: str) -> DataFrame:
    """The registry after the whole feed, computed without writing."""
    return reg.apply_updates(read_table(spark, folder, "drugs_train"), read_table(spark, folder, "drug_updates"))


def registry_as_of(spark: SparkSession, folder: str, moment: dt.datetime = DEFAULT_KNOWN_AT) -> DataFrame:
    facts = read_table(spark, folder, "drugs_train")
    feed = read_table(spark, folder, "drug_updates")
    return reg.registry_as_of(facts, feed, moment)


def price_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    facts = read_table(spark, folder, "drugs_train")
    return price_changes(facts, registry_lazy(spark, folder))


def drug_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of every drug, with the period in which it held."""
    path = output_dir(spark, folder, "drug_history")
    versions = drug_versions(read_table(spark, folder, "drugs_train"), read_table(spark, folder, "drug_updates"))
    versions.write.mode("overwrite").parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


# Reference queries (DuckDB) of the jobs above.

DEDUPED_FEED_SQL = """
SELECT update_id, any_value(drug_id) AS drug_id, any_value(op) AS op, any_value(updated_at) AS updated_at,
       any_value(arrived_at) AS arrived_at, count(*) AS copies
FROM drug_updates GROUP BY update_id"""
UPDATE_CHECKS_SQL = f"""
SELECT update_id, drug_id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT update_id, drug_id, list_sort(list_filter(
    [CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'op_invalid' END,
     CASE WHEN arrived_at < updated_at THEN 'arrived_before_update' END]
    || {FACT_REASONS_SQL.replace("{g}", "coalesce(op = 'upsert', FALSE)")}, lambda x: x IS NOT NULL)) AS reasons
  FROM (SELECT DISTINCT ON (update_id) * FROM drug_updates))"""
_REGISTRY_SQL = """
WITH f AS (SELECT DISTINCT * FROM drugs_train),
u AS (SELECT DISTINCT ON (update_id) * FROM drug_updates WHERE op IN ('upsert', 'delete') {cond}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY drug_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1)
SELECT drug_id, description, pharmaceutical_companies, reimbursement_rate, marketing_declaration_date,
       marketing_authorization_date, marketing_authorization_status, marketing_status, approved_for_hospital_use,
       marketing_authorization_process, dosage_form, route_of_administration, price, update_id AS last_update_id
FROM w WHERE op = 'upsert'
UNION ALL
SELECT f.*, CAST(NULL AS BIGINT) AS last_update_id FROM f WHERE drug_id NOT IN (SELECT drug_id FROM w)"""
DRUG_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM drug_updates WHERE op IN ('upsert', 'delete')),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY drug_id, updated_at ORDER BY update_id DESC) AS rn FROM u) WHERE rn = 1),
n AS (SELECT *, lead(updated_at) OVER (PARTITION BY drug_id ORDER BY updated_at) AS valid_to FROM c),
f AS (SELECT DISTINCT * FROM drugs_train),
s AS (SELECT drug_id, min(updated_at) AS valid_to FROM c GROUP BY drug_id)
SELECT drug_id, updated_at AS valid_from, valid_to, update_id, description, pharmaceutical_companies, reimbursement_rate,
       marketing_declaration_date, marketing_authorization_date, marketing_authorization_status, marketing_status,
       approved_for_hospital_use, marketing_authorization_process, dosage_form, route_of_administration, price
FROM n WHERE op = 'upsert'
UNION ALL
SELECT f.drug_id, NULL, s.valid_to, NULL, f.* EXCLUDE (drug_id) FROM f LEFT JOIN s ON f.drug_id = s.drug_id"""
REGISTRY_SQL = _REGISTRY_SQL.format(cond="")
REGISTRY_AS_OF_SQL = _REGISTRY_SQL.format(cond="AND arrived_at <= TIMESTAMP '2024-07-01 00:00:00'")
LATE_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) update_id, drug_id, updated_at, arrived_at FROM drug_updates),
o AS (SELECT a.update_id, EXISTS (SELECT 1 FROM u b WHERE b.drug_id = a.drug_id AND b.arrived_at < a.arrived_at
                                  AND b.updated_at > a.updated_at) AS ooo FROM u a)
SELECT CAST(arrived_at AS DATE) AS arrival_day, count(*) AS n_updates,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(updated_at) > 86400000000) AS n_late,
       max(epoch_us(arrived_at) - epoch_us(updated_at)) / 3600000000.0 AS max_lag_hours,
       count(*) FILTER (WHERE ooo) AS n_out_of_order
FROM u JOIN o USING (update_id) GROUP BY 1"""
PRICE_CHANGES_SQL = f"""
WITH r AS ({REGISTRY_SQL}), f AS (SELECT DISTINCT drug_id, price FROM drugs_train)
SELECT coalesce(f.drug_id, r.drug_id) AS drug_id, f.price AS old_price, r.price AS new_price,
       CASE WHEN f.drug_id IS NULL THEN 'added' WHEN r.drug_id IS NULL THEN 'deleted' ELSE 'changed' END AS status
FROM f FULL JOIN r ON f.drug_id = r.drug_id
WHERE f.drug_id IS NULL OR r.drug_id IS NULL OR f.price IS DISTINCT FROM r.price"""
