"""Reading the input tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy,
so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def table_fingerprint(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A digest of the tables' files (path, size, time of change); their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(folder, name) for name in names])
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha1(repr(tuple(files.agg(F.count("*"), F.sum(state)).first())).encode()).hexdigest()[:12]


def write_by_verdict(checked: DataFrame, path: str) -> DataFrame:
    """Write checked rows partitioned by ``accepted``, in one pass, and read them back."""
    checked.write.mode("overwrite").partitionBy("accepted").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path)
