"""Histories and the registry, derived packaging, comparable prices and feature drift."""

import datetime as dt
import math
import re
import tempfile
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from valora.operators import registry as reg
from valora.operators.comparables import comparable_prices
from valora.operators.drift import feature_drift
from valora.operators.history import drug_versions
from valora.operators.packaging import packaging_features
from valora.plans import feed, preparation, reports
from valora.plans.preparation import scoring_rows, training_rows
from valora.sources import versioned
from valora.sources.registry import append_changes, ensure_registry, registry_state
from valora.sources.tables import read_table
from valora.spec import CATEGORY_COLUMNS, FACT_COLUMNS, NUMERIC_FEATURES, UNITS

TYPES = {c: "double" if c == "price" else "string" for c in FACT_COLUMNS}


def test_a_drug_with_an_upsert_and_a_delete(spark):
    march, may = dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 5, 1)
    image = ["x"] + [None] * 10
    facts = spark.createDataFrame([("d", *image, 1.0)] * 2 + [("calm", *image, 3.0)], ", ".join(f"{c} {t}" for c, t in TYPES.items()))
    updates = [(2, "d", "delete", may, may, *[None] * 12), (1, "d", "upsert", march, may, *image, 2.0), (1, "d", "upsert", march, may, *image, 2.0),
               (0, "d", "upsert", march, march, *image, 9.0), (3, "d", "upsert", march + dt.timedelta(hours=1), may, *image, 4.0)]
    updates = spark.createDataFrame(updates, "update_id bigint, drug_id string, op string, updated_at timestamp_ntz, arrived_at timestamp_ntz, "
                                    + ", ".join(f"{c} {t}" for c, t in TYPES.items() if c != "drug_id"))
    found = {(r.drug_id, r.valid_from, r.valid_to, r.price) for r in drug_versions(facts, updates).collect()}
    later = march + dt.timedelta(hours=1)
    assert found == {("calm", None, None, 3.0), ("d", None, march, 1.0), ("d", march, later, 2.0), ("d", later, may, 4.0)}


def test_open_versions_are_the_registry(spark, small):
    still = feed.drug_history(spark, small).where("valid_to is null").select(*FACT_COLUMNS, F.col("update_id").alias("last_update_id"))
    registry = feed.registry_lazy(spark, small).select(still.columns)
    assert still.exceptAll(registry).isEmpty() and registry.exceptAll(still).isEmpty()


def _packaging(text):
    """Counts of a normalized description, word by word."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    words, outer, counts = bare.split(" "), None, Counter()
    for before, number, unit in zip(["", *words], words, words[1:]):
        of_unit = re.match(rf"(ml|{'|'.join(UNITS)})(s|\(s\))?(?![^\W_])", unit)
        if of_unit and re.fullmatch(r"[0-9]+([.,][0-9]+)?", number):
            amount = float(number.replace(",", "."))
            if before == "de":
                amount *= 1 if outer is None else outer
            else:
                outer = amount
            counts[of_unit[1]] += amount
    return counts


def test_nested_quantities(spark):
    cases = {"3 plaquette(s) PVC de 28 comprimé(s) avec 2 flacons en verre de 0,5 ml": {"plaquette": 3, "comprime": 84, "flacon": 2, "ml": 1},
             "de 5 GÉLULES, x2 tubes 7 comprimés": {"gelule": 5, "comprime": 7}, "1 tubex 2 stylosé 3.5 ml2 4 filmœ": {}, "": {}, "0 sachet": {"sachet": 0},
             "2 boîtes de 3 films de 4 gélules": {"film": 3, "gelule": 4}}
    rows = {r["lower_description"]: r for r in packaging_features(spark.createDataFrame([(c,) for c in [*cases, None]], "description string")).collect()}
    assert len(rows) == len(cases)
    for text, counts in cases.items():
        row = rows[" ".join(text.lower().split())]
        assert {u: row[f"count_{u}"] for u in [*UNITS, "ml"]} == {u: float(counts.get(u, 0)) for u in [*UNITS, "ml"]}
        assert {u for u in UNITS if row[f"label_{u}"]} == set(counts) - {"ml"}


def test_derived_packaging_of_all_drugs(spark, small):
    for row in preparation.derive_packaging_features(spark, small).collect():
        counts = _packaging(row["lower_description"])
        assert {u: row[f"count_{u}"] for u in [*UNITS, "ml"]} == pytest.approx({u: counts.get(u, 0.0) for u in [*UNITS, "ml"]})


def test_comparable_prices(spark):
    priced = [(f"p{i}", "gel", p) for i, p in enumerate([2.0, 3.0, 5.0, 10.0])] + [("p0", "gel", 2.0), ("free", "gel", 0.0), ("other", "Gel", 7.0), ("none", None, 7.0)]
    names = [(i, n) for i in [*(d for d, *_ in priced), "a", "b"] for n in ("Zinc ", "alum", None)] + [("a", "ALUM"), ("c", None), (None, "zinc")]
    found = comparable_prices(spark.createDataFrame([("a", "gel"), ("a", "gel"), ("b", None), ("c", "gel")], "drug_id string, dosage_form string"),
                              spark.createDataFrame(priced, "drug_id string, dosage_form string, price double"),
                              spark.createDataFrame(names, "drug_id string, active_ingredient string"))
    assert sorted(map(tuple, found.collect())) == [("a", 4, 2.0, 4.0, 10.0), ("b", 0, None, None, None), ("c", 0, None, None, None)]


def test_drift_of_known_shares(spark):
    rows = lambda x, c: spark.createDataFrame(list(zip(x, c)), "x double, c string")
    # Of the training values 1 and 2, each is a cut, and belongs to the bin below it.
    found = feature_drift(rows([1.0, 2.0], ["a", None]), rows([1.0, 0.0, -5.0, 2.0], ["a", "a", "a", None]), ["x"], ["c"]).collect()
    assert {r["feature"]: round(r["psi"], 6) for r in found} == {"x": 0.274653, "c": 0.274653}


def test_drift_of_all_features(spark, small):
    train, score = training_rows(spark, small).toPandas(), scoring_rows(spark, small).toPandas()
    wanted = {}
    for c in NUMERIC_FEATURES + CATEGORY_COLUMNS:
        sides = []
        known = np.sort(train[c].dropna().to_numpy()) if c in NUMERIC_FEATURES else None
        cuts = sorted({known[math.ceil(len(known) * i / 10 - 1e-9) - 1] for i in range(1, 10)}) if c in NUMERIC_FEATURES else None
        for side in (train[c], score[c]):
            bins = defaultdict(int)
            for v in side:
                missing = v is None or v != v
                bins[None if missing else v if cuts is None else int(np.searchsorted(cuts, v))] += 1
            sides.append({b: n / len(side) for b, n in bins.items()})
        p, q = sides
        share = lambda side, b: max(side.get(b, 0), 0.0001)
        wanted[c] = sum((share(q, b) - share(p, b)) * math.log(share(q, b) / share(p, b)) for b in {*p, *q})
    assert {r["feature"]: r["psi"] for r in reports.feature_drift_report(spark, small).collect()} == pytest.approx(wanted)


def test_the_registry_is_compacted_as_changes_pile_up(spark, small):
    facts, updates = read_table(spark, small, "drugs_train"), read_table(spark, small, "drug_updates")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/registry"
    ensure_registry(spark, facts, root)
    for part in range(5):
        append_changes(updates.where(F.col("update_id") % 5 == part).coalesce(1), root, compact_at=2)
    assert versioned.latest_version(spark, root) >= 2
    found, wanted = reg.visible(registry_state(spark, root)), reg.apply_updates(facts, updates)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
