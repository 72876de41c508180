"""Jobs that aggregate prepared rows read them counted, not once for each packaging row of a description."""

import pytest

from test_plans import plan
from valora.operators import prepare
from valora.plans import features, preparation, reports, training
from valora.spec import PACKAGING_FEATURES


@pytest.mark.parametrize("counted, joined", [(preparation.counted_training_rows, preparation.training_rows),
                                             (preparation.counted_scoring_rows, preparation.scoring_rows)])
def test_counted_rows_stand_for_the_prepared_rows(spark, small, counted, joined):
    wanted = joined(spark, small).drop(*PACKAGING_FEATURES)
    found = prepare.each_row(counted(spark, small)).select(wanted.columns)
    assert wanted.exceptAll(found).isEmpty() and found.exceptAll(wanted).isEmpty()


@pytest.mark.parametrize("job", [
    features.apply_text_models,
    reports.feature_drift_report,
    features.encode_categories,
    features.guard_unseen_categories,
    reports.split_balance_report,
    training.fold_mape_baseline,
    training.baseline_holdout_metrics,
    features.fit_category_dictionary,
    features.fit_fill_values,
    features.approx_vocabulary_size,
    features.term_vocabulary,
    features.tfidf_weights,
    features.top_terms_by_frequency,
])
def test_no_row_for_each_packaging_row(spark, small, monkeypatch, job):
    monkeypatch.setattr(prepare, "prepare_rows", lambda *_, **__: pytest.fail("joined packaging's features to the facts"))
    assert not job(spark, small).isEmpty()


def test_filling_joins_packaging_to_the_scoring_rows_only(spark, small, monkeypatch):
    monkeypatch.setattr(prepare, "prepare_training_rows", lambda *_, **__: pytest.fail("joined packaging's features to training facts"))
    assert not features.apply_fill_values(spark, small).isEmpty()


def test_facts_are_dealt_by_drug_before_they_are_compared(spark, small):
    assert "hashpartitioning(_drug" in plan(preparation.scoring_rows(spark, small))


def test_the_funnel_counts_drugs_without_a_distinct(spark, small):
    assert "Expand" not in plan(reports.prepare_funnel_report(spark, small))
