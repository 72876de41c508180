"""Jobs that assign drugs to holdout, validation and cross-validation parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from valora.functions.hashing import split_hash
from valora.operators import splits as sp
from valora.plans import sqlparts as _q
from valora.sources.tables import read_table


def _drug_ids(spark, folder):
    return read_table(spark, folder, "drugs_train").select("drug_id").distinct()


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    ids = _drug_ids(spark, folder).withColumn("h", split_hash(sp.DEFAULT_SEED, "test", "drug_id"))
    return sp.holdout_split(ids).select("drug_id", "h", "split")


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    return sp.validation_split(_drug_ids(spark, folder)).select("drug_id", "split")


def training_part_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _drug_ids(spark, folder).where(~sp.is_test())


def kfold_assign(spark: SparkSession, folder: str, nfold: int = 5, repeats: int = 1) -> DataFrame:
    return sp.kfold_assign(training_part_ids(spark, folder), nfold=nfold, repeats=repeats).select(
        "drug_id", "repeat", "fold")


def fold_rows(spark: SparkSession, folder: str, nfold: int = 5, repeats: int = 1) -> DataFrame:
    assigned = kfold_assign(spark, folder, nfold, repeats)
    return sp.fold_roles(assigned, nfold).select("drug_id", "repeat", "fold", "role")



# Reference queries (DuckDB) of the jobs above.
HOLDOUT_SPLIT_SQL = f"""
SELECT drug_id, {_q.split_h('test')} AS h,
       CASE WHEN {_q.split_h('test')} / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT drug_id FROM drugs_train)"""
VALIDATION_SPLIT_SQL = f"""
SELECT drug_id, CASE WHEN {_q.split_h('test')} / 4294967296.0 < 0.2 THEN 'test'
                     WHEN {_q.split_h('valid')} / 4294967296.0 < 0.2 THEN 'valid' ELSE 'fit' END AS split
FROM (SELECT DISTINCT drug_id FROM drugs_train)"""
KFOLD_SQL = f"""
SELECT drug_id, 0 AS repeat, CAST({_q.split_h('fold', seed='42')} % 5 AS INTEGER) AS fold
FROM (SELECT DISTINCT drug_id FROM drugs_train) WHERE {_q.split_h('test')} / 4294967296.0 >= 0.2"""
FOLD_ROWS_SQL = f"""
SELECT drug_id, repeat, k AS fold, CASE WHEN fold = k THEN 'check' ELSE 'fit' END AS role
FROM ({KFOLD_SQL}) CROSS JOIN range(5) t(k)"""
