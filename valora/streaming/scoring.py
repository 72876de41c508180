"""Scoring drug facts as they arrive, with a saved model, exactly once.

Facts stream in; the packaging lookup and the ingredients are static tables
joined to each micro-batch (left and inner stream-static joins). Repeated
facts count once (streaming deduplication). The saved pipeline's stages are
all row-wise, so the same ``PipelineModel`` scores batches and streams.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators.prepare import prepare_scoring_rows
from valora.plans import model as M
from valora.plans.training import model_store
from valora.session import output_dir
from valora.sources.tables import read_table
from valora.streaming.feed import feed_stream, run_to_end


def score_stream(spark: SparkSession, facts: DataFrame, packaging: DataFrame, ingredients: DataFrame,
                 store: str, version: str, sink: str, checkpoint: str):
    """Start scoring a stream of facts into a Parquet sink of (drug_id, price)."""
    pipeline, meta = M.load(spark, store, version)
    rows = prepare_scoring_rows(facts, packaging, ingredients)
    scored = M.predict(pipeline, meta, rows).select(M.KEY, F.exp("prediction").alias("price"))
    return (scored.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def stream_score_drugs(spark: SparkSession, folder: str, version: str = "latest") -> DataFrame:
    store = model_store(spark, folder)
    base = output_dir(spark, folder, f"stream_scores_{version}")
    sink = os.path.join(base, "scores")
    q = score_stream(spark, feed_stream(spark, folder, "drugs_test"), read_table(spark, folder, "packaging"),
                     read_table(spark, folder, "ingredients"), store, version, sink,
                     os.path.join(base, "_checkpoint"))
    run_to_end(q)
    return spark.read.parquet(sink)
