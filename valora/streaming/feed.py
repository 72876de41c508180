"""Streaming jobs over the change feed: registry merge, validation and daily counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import registry as reg
from valora.operators.validate import with_update_checks
from valora.session import output_dir
from valora.sources.registry import append_changes, ensure_registry, registry_state
from valora.sources.tables import read_table, table_path


def feed_stream(spark: SparkSession, folder: str, name: str = "drug_updates",
                files_per_batch: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet``, one file or a folder of them, read as a stream of files (the table's own schema)."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a single file only from a pattern, so the name is written as one.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def run_to_end(query) -> None:
    """Process everything available, then stop; re-raise a failure of the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def merge_stream(spark: SparkSession, updates: DataFrame, facts: DataFrame, root: str, checkpoint: str,
                 trigger_once: bool = False):
    """Start merging a stream of updates into the registry table at ``root``; returns the running query.

    A new table starts from ``facts``. An existing one may have been fed under
    any other checkpoint: each micro-batch only appends its newest changes.
    """
    ensure_registry(spark, facts, root)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, root)

    writer = updates.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def registry_table(spark: SparkSession, root: str) -> DataFrame:
    return reg.visible(registry_state(spark, root))


def stream_drug_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to the registry as a stream; returns the registry after all input."""
    base = output_dir(spark, folder, "stream_registry")
    facts = read_table(spark, folder, "drugs_train")
    q = merge_stream(spark, feed_stream(spark, folder), facts, os.path.join(base, "state"),
                     os.path.join(base, "_checkpoint"))
    run_to_end(q)
    return registry_table(spark, os.path.join(base, "state"))


def validate_stream(updates: DataFrame, sink: str, checkpoint: str):
    """Start validating a stream of updates into a Parquet sink partitioned by ``accepted``.

    Redeliveries are dropped with streaming deduplication on ``update_id``
    (its state holds every update id seen; use the RocksDB state store for
    large feeds). Accepted rows land under ``accepted=true``, quarantined rows
    with their reasons under ``accepted=false``; the file sink is exactly-once.
    """
    out = with_update_checks(updates.dropDuplicates(["update_id"]))
    return (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .partitionBy("accepted").outputMode("append").start())


def stream_validate_updates(spark: SparkSession, folder: str) -> DataFrame:
    base = output_dir(spark, folder, "stream_validation")
    sink = os.path.join(base, "updates")
    run_to_end(validate_stream(feed_stream(spark, folder), sink, os.path.join(base, "_checkpoint")))
    out = spark.read.parquet(sink)
    return out.select("update_id", "drug_id", F.col("accepted").cast("boolean").alias("accepted"), "reasons")


def daily_counts_stream(updates: DataFrame, sink: str, checkpoint: str, delay: str = "2 days"):
    """Start counting updates per drug and event-time day with a watermark on ``updated_at``.

    Rows whose event time is older than the watermark (the latest event
    time seen minus ``delay``) when they arrive are dropped as too late.
    Redeliveries within the watermark count once. A day is emitted once the
    watermark passes its end (append mode).
    """
    # Watermarks need a zoned timestamp; days are those of the session time zone.
    timed = updates.withColumn("_event_time", F.col("updated_at").cast("timestamp"))
    counted = (
        timed.withWatermark("_event_time", delay)
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("_event_time", "1 day").alias("w"), "drug_id")
        .agg(F.count(F.lit(1)).alias("n_updates"))
        .select(F.to_date(F.col("w.start")).alias("day"), "drug_id", "n_updates")
    )
    return (counted.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").start())
