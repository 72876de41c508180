"""Streams over a change feed split into files: stop part-way, restart, compare with batch jobs."""

import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from valora.operators.registry import apply_updates
from valora.operators.validate import validate_updates
from valora.plans.feed import upsert_registry
from valora.sources import versioned
from valora.sources.registry import compact
from valora.streaming.feed import feed_stream, merge_stream, registry_table, run_to_end, stream_validate_updates, validate_stream


@pytest.fixture(scope="module")
def split_feed(spark, small):
    """The feed written as 6 files by update_id bucket, streamed one file per micro-batch."""
    feed = spark.read.parquet(os.path.join(small, "drug_updates.parquet"))
    src = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "src")
    feed.withColumn("_b", F.col("update_id") % 6).repartition(6, "_b").drop("_b").write.parquet(src)
    return feed, src


def _stream(spark, feed, src):
    return (spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1)
            .option("pathGlobFilter", "*.parquet").parquet(src))


def _stop_after(query, batches, timeout=120):
    start = time.time()
    while time.time() - start < timeout:
        p = query.lastProgress
        if p is not None and p["batchId"] >= batches - 1:
            break
        time.sleep(0.2)
    query.stop()


def test_registry_stream_restart_equals_batch(spark, small, split_feed):
    feed, src = split_feed
    facts = spark.read.parquet(os.path.join(small, "drugs_train.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    _stop_after(merge_stream(spark, _stream(spark, feed, src), facts, root, ckpt), batches=2)
    run_to_end(merge_stream(spark, _stream(spark, feed, src), facts, root, ckpt))
    got, want = registry_table(spark, root), apply_updates(facts, feed)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_registry_stream_continues_a_table_under_a_new_checkpoint(spark, small, split_feed):
    feed, src = split_feed
    facts = spark.read.parquet(os.path.join(small, "drugs_train.parquet"))
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    upsert_registry(spark, facts, feed.where("update_id % 3 = 0"), root)
    compact(spark, root)
    base = versioned.latest_version(spark, root)
    run_to_end(merge_stream(spark, _stream(spark, feed, src), facts, root, f"{root}-ckpt"))
    assert versioned.latest_version(spark, root) == base  # batches rewrite no version
    got, want = registry_table(spark, root), apply_updates(facts, feed)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_validation_stream_restart_equals_batch(spark, split_feed):
    feed, src = split_feed
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    _stop_after(validate_stream(_stream(spark, feed, src), sink, ckpt), batches=2)
    run_to_end(validate_stream(_stream(spark, feed, src), sink, ckpt))
    got = spark.read.parquet(sink).select("update_id", "drug_id", F.col("accepted").cast("boolean"), "reasons")
    want = validate_updates(feed)
    rows = lambda df: Counter((r["update_id"], r["drug_id"], r["accepted"], tuple(r["reasons"])) for r in df.collect())
    assert rows(got) == rows(want)


def test_feed_may_be_one_file_or_a_folder_of_files(spark, small, split_feed):
    feed, _ = split_feed
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed.repartition(3).write.parquet(os.path.join(folder, "drug_updates.parquet"))
    want = validate_updates(feed).count()
    for source in (small, folder):
        assert feed_stream(spark, source).isStreaming
        assert stream_validate_updates(spark, source).count() == want
