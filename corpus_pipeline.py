"""The corpus pipeline: raw documents in, token ids of clean and distinct documents out.

Each stage reads what the one before it kept. Run it with ``run(spark, folder)``, where the folder holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valora.llm.decontamination import drop_contaminated
from valora.llm.jaccard import keep_one_of_each_group
from valora.llm.line_dedup import delete_repeated_runs
from valora.llm.sentencepiece import tokenize_corpus
from valora.llm.storage import read_table, stored
from valora.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", delete_repeated_runs),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table of ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
