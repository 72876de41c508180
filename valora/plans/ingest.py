"""Ingestion of delivered CSV files and writing of CSV submissions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from valora.sources.csv import read_csv, write_csv
from valora.spec import FACT_COLUMNS

# Declared schema of delivered drug facts: price is a double, every other column text.
DRUG_FACT_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c == "price" else T.StringType(), True) for c in FACT_COLUMNS
])
SUBMISSION_SCHEMA = T.StructType([
    T.StructField("drug_id", T.StringType(), True), T.StructField("price", T.DoubleType(), True),
])


def ingest_csv(spark: SparkSession, path: str, table: str, schema: T.StructType = DRUG_FACT_SCHEMA) -> DataFrame:
    """Read delivered CSV files with ``schema`` and null tokens; store them as Parquet at ``table``."""
    df = read_csv(spark, path, schema)
    df.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def write_submission(spark: SparkSession, predictions: DataFrame, root: str, version: str) -> DataFrame:
    """Write (drug_id, price) as the CSV folder ``submission_<version>`` and read it back."""
    path = write_csv(predictions.select("drug_id", "price"), os.path.join(root, f"submission_{version}"))
    return read_csv(spark, path, SUBMISSION_SCHEMA, null_tokens=[""])
