"""Training, saving, loading and scoring on small tables."""

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from valora.plans import features, training
from valora.plans.preparation import scoring_rows, training_rows
from valora.spec import UNKNOWN


@pytest.fixture(scope="module")
def curved(spark):
    """Rows to fit and to check, with a label that two features explain."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 3))
    y = np.sin(2 * x[:, 0]) + x[:, 1] ** 2 + 3 + rng.normal(size=500) * 0.3
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, label double")
    rows = rows.select(array_to_vector("x").alias("features"), "label", (F.col("x")[2] > 0.5).alias("check")).cache()
    return rows.where("not check").drop("check"), rows.where("check").drop("check")


def test_text_features_follow_the_texts(spark, small):
    """Rows to score and training rows with the same text have the same features, and a design keeps rows, not vectors."""
    d = training.design(spark, small)
    assert "features" not in d.rows.columns and d.table.count() == d.rows.count()
    name = features.feature_prefix("active_ingredient") + "_0"
    values = {}
    for job in (features.text_features, features.apply_text_models):
        for r in job(spark, small).where(F.col("feature") == name).collect():
            values.setdefault(r["active_ingredient"], set()).add(r["value"])
    assert len(values) > 1 and all(len(v) == 1 for v in values.values())
    white = features.whitened_components(spark, small).where("column_name = 'active_ingredient' and component = 0").collect()
    assert all(values[r["text"]] == {r["value"]} for r in white)


@pytest.fixture(scope="module")
def keyed(spark):
    """Rows with a feature of their own and a text, the features of each text, and both as one vector."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 5))
    texts = spark.createDataFrame([(f"t{i}" if i else None, v.tolist()) for i, v in enumerate(vectors)], "text string, v array<double>")
    x, t = rng.normal(size=3000), rng.integers(0, 60, 3000) * (rng.random(3000) < 0.7)
    y = np.sin(2 * x) + vectors[t, 0] ** 2 + np.where(vectors[t, 1] > 0, x, 3) + rng.normal(size=3000) * 0.1
    rows = spark.createDataFrame([(i, float(a), f"t{b}" if b else None, float(c)) for i, (a, b, c) in enumerate(zip(x, t, y))],
                                 "id int, x double, text string, label double").cache()
    joined = rows.join(texts.withColumnRenamed("text", "_t"), F.col("text").eqNullSafe(F.col("_t")))
    return rows, {"text": texts.select("text", array_to_vector("v").alias("features"))}, joined.select(
        "id", "label", array_to_vector(F.concat(F.array("x"), "v")).alias("features"))


def test_a_design_by_text_has_the_features_of_its_table(spark, small):
    d = training.design(spark, small)
    rows, own, texts = d.by_text()
    parts = [F.array(*own)]
    for c, table in texts.items():
        rows = rows.join(table.select(F.col(c).alias(f"_{c}"), vector_to_array("features").alias(f"v_{c}")), F.col(c).eqNullSafe(F.col(f"_{c}")))
        parts.append(F.col(f"v_{c}"))
    digest = lambda df, values: df.select("drug_id", "label", F.xxhash64(F.transform(values, lambda v: F.round(v, 6) + 0.0)).alias("h"))
    found, want = digest(rows, F.concat(*parts)), digest(d.table, vector_to_array("features"))
    assert found.count() == want.count() and found.exceptAll(want).isEmpty()
