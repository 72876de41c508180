"""Versioned model store: one directory per model version.

``<store>/model_<version>/`` holds ``pipeline/`` (a ``PipelineModel`` with the
featurizer stages and the tree ensemble), ``meta/`` (feature lists, as-of
moment, objective, parameters, metrics as one JSON document) and the tables
the training job kept (trials, folds). Everything is written by Spark, so the
store can live on any file system Spark can write; ``meta`` is written last,
so a version without it is incomplete and is not loaded.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


class UnknownModelVersion(FileNotFoundError):
    """No saved model has this version."""


def model_dir(store: str, version: str) -> str:
    if not version or "/" in version or version.startswith("."):
        raise ValueError(f"bad model version {version!r}")
    return f"{store.rstrip('/')}/model_{version}"


def table_path(store: str, version: str, name: str) -> str:
    return f"{model_dir(store, version)}/{name}"


def save_bundle(spark: SparkSession, store: str, version: str, pipeline: PipelineModel, meta: dict) -> str:
    path = model_dir(store, version)
    pipeline.write().overwrite().save(f"{path}/pipeline")
    doc = json.dumps(meta, sort_keys=True, default=str)
    spark.createDataFrame([(doc,)], "meta string").coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")
    return path


def read_meta(spark: SparkSession, store: str, version: str) -> dict | None:
    try:
        rows = spark.read.parquet(table_path(store, version, "meta")).collect()
    except AnalysisException:
        return None
    return json.loads(rows[0]["meta"]) if rows else None


def exists(spark: SparkSession, store: str, version: str) -> bool:
    return read_meta(spark, store, version) is not None


def load_bundle(spark: SparkSession, store: str, version: str) -> tuple[PipelineModel, dict]:
    meta = read_meta(spark, store, version)
    if meta is None:
        raise UnknownModelVersion(f"no model version {version!r} in {store}")
    return PipelineModel.load(table_path(store, version, "pipeline")), meta
