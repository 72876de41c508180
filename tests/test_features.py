"""Fill values, dictionaries and designs follow their input."""

import os
import tempfile

import pytest
from valora.plans import features, reports, training
from valora.plans import model as M
from valora.plans.preparation import scoring_rows
from valora.sources.models import UnknownModelVersion
from valora.sources.tables import table_fingerprint
from valora.spec import CATEGORY_COLUMNS, NUMERIC_FEATURES, UNKNOWN


@pytest.fixture(scope="module")
def no_text_models(spark):
    """Fails a job that fits text models on the way."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(M, "fit_featurizer", lambda *_: pytest.fail("fitted the text models"))
        yield


def test_fill_values_are_the_train_means_and_modes(spark, small, no_text_models):
    got = {r["feature"]: r for r in features.fit_fill_values(spark, small).collect()}
    rows = features.train_part(spark, small).select("reimbursement_rate", "dosage_form").toPandas()
    assert set(got) == {*NUMERIC_FEATURES, *CATEGORY_COLUMNS}
    assert got["reimbursement_rate"]["mean"] == pytest.approx(rows["reimbursement_rate"].mean())
    assert got["dosage_form"]["mode"] == min(rows["dosage_form"].mode())


def test_filled_rows_have_no_missing_features(spark, small, no_text_models):
    filled = features.apply_fill_values(spark, small)
    missing = " or ".join(f"{c} is null" for c in NUMERIC_FEATURES + CATEGORY_COLUMNS)
    assert filled.where(missing).isEmpty() and filled.count() == scoring_rows(spark, small).count()


def test_codes_are_places_in_the_sorted_dictionary(spark, small, no_text_models):
    table = features.fit_category_dictionary(spark, small).where("column_name = 'dosage_form'").orderBy("code").collect()
    values = [r["value"] for r in table]
    assert values == sorted(values) and UNKNOWN in values and [r["code"] for r in table] == list(range(len(values)))
    guarded = features.guard_unseen_categories(spark, small).groupBy("dosage_form").count().collect()
    encoded = features.encode_categories(spark, small).groupBy("dosage_form").count().collect()
    assert {values.index(r[0]): r[1] for r in guarded} == {r[0]: r[1] for r in encoded}


def test_a_design_belongs_to_its_files_and_settings(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "facts.parquet")
    spark.range(3).write.parquet(path)
    before = table_fingerprint(spark, folder, ["facts"])
    assert before == table_fingerprint(spark, folder, ["facts"])
    spark.range(1).write.mode("append").parquet(path)
    assert before != table_fingerprint(spark, folder, ["facts"])
    assert M.design_key(before, M.TrainConfig()) == M.design_key(before, M.TrainConfig())
    assert M.design_key(before, M.TrainConfig()) != M.design_key(before, M.TrainConfig(seed=1))


def test_scoring_fails_without_a_saved_model(spark, small):
    with pytest.raises(UnknownModelVersion):
        training.score_drugs(spark, small, "never_trained")


def test_funnel_reads_each_table_once(spark, small):
    plan = reports.prepare_funnel_report(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3
