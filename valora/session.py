"""Session helpers: the shared output folder and a local session for tools and tests.

Jobs write their tables under the folder that the cluster names in
``spark.checkpoint.dir`` (read from the session, never chosen here), in a
sub-folder per input data set so that outputs of different inputs never mix.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, from the session's settings.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set,
    else the session's warehouse folder, where Spark writes managed tables.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    if d.startswith("file:"):
        d = d[len("file:"):]
    return d


def dataset_tag(folder: str) -> str:
    """A stable, readable name for an input folder."""
    absolute = folder if "://" in folder else os.path.abspath(folder)
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(absolute.rstrip('/')) or 'root'}-{digest}"


def output_dir(spark: SparkSession, data_folder: str, *parts: str) -> str:
    """``<shared>/valora/<dataset>/<parts...>`` for outputs computed from ``data_folder``."""
    return os.path.join(shared_dir(spark), "valora", dataset_tag(data_folder), *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Apply a configured ``spark.checkpoint.dir`` to the context, where fits and sorted tables are kept between steps.

    Without it, a local session uses a folder beside its other outputs; a cluster must name one that all executors share.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is not None:
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(configured or os.path.join(shared_dir(spark), "checkpoints"))


def local_session(app: str = "valora", cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 8, driver_memory: str = "16g") -> SparkSession:
    """A local session for command-line tools and tests (UI off, AQE on, UTC)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
