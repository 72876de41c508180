"""The registry table: a base version, and the changes appended to it since.

A batch of the feed appends its newest change per drug and rewrites nothing. Readers merge the changes into the base;
as that merge is commutative and idempotent, a batch may be appended again, by a restarted or by another stream.
Once many files have piled up, the batch that appends writes the merged registry as the next base version. Older
versions but the last can be deleted once nobody reads them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from valora.operators import registry as reg
from valora.sources import versioned


#: Files of changes that readers merge before a new base version is written.
COMPACT_AT = 1000


def _changes(root: str, version: int) -> str:
    return f"{versioned.version_path(root, version)}-changes"


def ensure_registry(spark: SparkSession, facts: DataFrame, root: str) -> None:
    """Start the table at ``root`` from the distinct facts unless it exists."""
    if versioned.latest_version(spark, root) is None:
        versioned.write_version(reg.initial_state(facts), root, 0)


def append_changes(updates: DataFrame, root: str, compact_at: int = COMPACT_AT) -> None:
    spark = updates.sparkSession
    path = _changes(root, versioned.latest_version(spark, root))
    reg.newest_changes(updates).write.mode("append").parquet(path)
    if len(spark.read.parquet(path).inputFiles()) >= compact_at:
        compact(spark, root)


def registry_state(spark: SparkSession, root: str) -> DataFrame:
    """The base with all changes since. Another job may still have appended to the version before, so that one counts too."""
    version = versioned.latest_version(spark, root)
    state = versioned.read_version(spark, root, version)
    for of in range(max(0, version - 1), version + 1):
        try:
            state = reg.merge_state(state, spark.read.parquet(_changes(root, of)))
        except AnalysisException:  # nothing was appended to it
            pass
    return state


def compact(spark: SparkSession, root: str) -> None:
    """Merge the changes into a new base version."""
    versioned.write_version(registry_state(spark, root), root, versioned.latest_version(spark, root) + 1)
