"""Versioned Parquet tables: each write is a new numbered version directory.

A table being rewritten cannot be overwritten while it is read, so every
rewrite goes to ``<root>/v<number>`` and is then recorded in the commit log
``<root>/_commits`` (a Parquet table appended by Spark). Readers take the
highest committed version. Writing a version again replaces it with the same
content, which makes replays of a micro-batch idempotent. All I/O goes through
Spark, so the root may be on any file system Spark can write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def latest_version(spark: SparkSession, root: str) -> int | None:
    try:
        v = spark.read.parquet(_commits(root)).agg(F.max("version")).collect()[0][0]
    except AnalysisException:
        return None
    return None if v is None else int(v)


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table at ``root`` and commit it."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(int(version),)], "version int").write.mode("append").parquet(_commits(root))
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    if v is None:
        return None
    return spark.read.parquet(version_path(root, v))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))
