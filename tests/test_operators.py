"""Operators on small tables built here, including odd rows (NULLs, NaN, repeats, ties)."""

import math

import numpy as np
from pyspark.sql import functions as F
from valora.operators.dedupe import dedupe_packaging
from valora.operators.joins import join_ingredients, join_packaging
from valora.operators.registry import apply_updates, initial_state, merge_state, visible
from valora.operators.splits import holdout_split
from valora.spec import FACT_COLUMNS, PACKAGING_FEATURES


def packaging_rows(spark, rows):
    cols = ["description"] + PACKAGING_FEATURES
    data = [(d, float(v)) + (0.0,) * (len(PACKAGING_FEATURES) - 1) for d, v in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} {'string' if c == 'description' else 'double'}" for c in cols))


def test_packaging_dedupe_and_fanout(spark):
    lookup = dedupe_packaging(packaging_rows(spark, [("a", 1), ("A", 1), ("a", 2), (" a\t", 2)]))
    assert lookup.count() == 2
    facts = spark.createDataFrame([("d1", "a")], "drug_id string, lower_description string")
    assert join_packaging(facts, lookup, "inner").count() == 2
    missing = spark.createDataFrame([("d2", "zz"), ("d3", None)], "drug_id string, lower_description string")
    assert join_packaging(missing, lookup, "inner").count() == 0
    left = join_packaging(missing, lookup, "left").collect()
    assert len(left) == 2 and all(r["label_plaquette"] is None for r in left)


def test_ingredient_join_matches_null_ids(spark):
    facts = spark.createDataFrame([(None, 1), ("d1", 2), ("d2", 3)], "drug_id string, v int")
    ing = spark.createDataFrame([(None, "x"), ("d1", "y"), ("d1", "Y")], "drug_id string, active_ingredient string")
    got = sorted((r["v"], r["active_ingredient"]) for r in join_ingredients(facts, ing).collect())
    assert got == [(1, "x"), (2, "Y"), (2, "y")]


def test_registry_merge_order_free_and_idempotent(spark):
    # Made-up facts and change feed for the test.
    facts = spark.createDataFrame(
        [("d1",) + (None,) * 11 + (1.0,), ("d2",) + (None,) * 11 + (2.0,)],
        ", ".join(f"{c} {'double' if c == 'price' else 'string'}" for c in FACT_COLUMNS))
    cols = "update_id bigint, drug_id string, op string, updated_at timestamp_ntz, arrived_at timestamp_ntz, " + \
        ", ".join(f"{c} {'double' if c == 'price' else 'string'}" for c in FACT_COLUMNS if c != "drug_id")
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    img = (None,) * 11
    feed = spark.createDataFrame([
        (1, "d1", "upsert", t + dt.timedelta(days=2), t + dt.timedelta(days=2)) + img + (5.0,),
        (2, "d1", "upsert", t + dt.timedelta(days=1), t + dt.timedelta(days=9)) + img + (9.0,),
        (3, "d2", "delete", t + dt.timedelta(days=1), t + dt.timedelta(days=1)) + img + (None,),
        (3, "d2", "delete", t + dt.timedelta(days=1), t + dt.timedelta(days=1)) + img + (None,),
        (4, "d3", "upsert", t, t) + img + (7.0,),
        (5, "d4", "delete", t, t) + img + (None,),
    ], cols)
    whole = sorted((r["drug_id"], r["price"], r["last_update_id"]) for r in apply_updates(facts, feed).collect())
    assert whole == [("d1", 5.0, 1), ("d3", 7.0, 4)]
    late_first = merge_state(merge_state(initial_state(facts), feed.where("update_id >= 2")), feed.where("update_id < 2"))
    again = merge_state(late_first, feed)
    for state in (late_first, again):
        got = sorted((r["drug_id"], r["price"], r["last_update_id"]) for r in visible(state).collect())
        assert got == whole


def test_split_ignores_partitioning(spark):
    ids = spark.range(2000).select(F.col("id").cast("string").alias("drug_id"))
    a = {r["drug_id"]: r["split"] for r in holdout_split(ids.repartition(7)).collect()}
    b = {r["drug_id"]: r["split"] for r in holdout_split(ids.coalesce(1)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.15 < share < 0.25
