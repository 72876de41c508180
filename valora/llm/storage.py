"""Tables and settings that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder; the folder may be any URI that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back, so that lost executors cost no recomputation.

    The folder is ``spark.checkpoint.dir``; without that setting, the session's checkpoint or warehouse folder.
    Each call writes a new folder ``corpus-<random>``, which may go once the job that reads it has ended.
    """
    spark = frame.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() \
        or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """The name, with underscores before it until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def set_aside(frame: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """Rename the columns that have one of the names, so that an operator can add its own under these names.

    Returns the frame, and for each of its columns the expression that gives it back under its old name.
    """
    moved = {c: free_name(frame, f"own_{c}") for c in frame.columns if c.lower() in names}
    return frame.withColumnsRenamed(moved), [F.col(f"`{moved.get(c, c)}`").alias(c) for c in frame.columns]


def with_row_keys(frame: DataFrame, name: str) -> DataFrame:
    """Add a number of its own to each row. The rows are written with it, so that it is the same in every later read."""
    return stored(frame.withColumn(name, F.monotonically_increasing_id()))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
