"""Jobs against their reference SQL (DuckDB over the same tables), and persistence of stages."""

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from valora.plans import feed, preparation, reports, splits

TABLES = ["drugs_train", "drugs_test", "packaging", "ingredients", "drug_updates"]

CASES = [
    (preparation.prepare_training_rows, preparation.PREPARED_TRAINING_ROWS_SQL),
    (preparation.prepare_scoring_rows, preparation.PREPARED_SCORING_ROWS_SQL),
    (preparation.normalize_text, preparation.NORMALIZED_TEXT_SQL),
    (preparation.parse_reimbursement_rate, preparation.REIMBURSEMENT_RATE_SQL),
    (preparation.parse_marketing_dates, preparation.MARKETING_DATES_SQL),
    (preparation.weeks_from_as_of, preparation.WEEKS_FROM_AS_OF_SQL),
    (preparation.marketing_cycle, preparation.MARKETING_CYCLE_SQL),
    (preparation.log_price_target, preparation.LOG_PRICE_SQL),
    (preparation.dedupe_packaging, preparation.DEDUPED_PACKAGING_SQL),
    (preparation.join_packaging_inner, preparation.PACKAGING_INNER_JOIN_SQL),
    (preparation.join_packaging_left, preparation.PACKAGING_LEFT_JOIN_SQL),
    (preparation.join_ingredients, preparation.INGREDIENT_PAIRS_SQL),
    (preparation.validate_drug_facts, preparation.FACT_CHECKS_SQL),
    (feed.dedupe_update_feed, feed.DEDUPED_FEED_SQL),
    (feed.validate_update_feed, feed.UPDATE_CHECKS_SQL),
    (feed.apply_drug_updates, feed.REGISTRY_SQL),
    (feed.registry_as_of, feed.REGISTRY_AS_OF_SQL),
    (feed.late_update_report, feed.LATE_UPDATES_SQL),
    (feed.price_change_audit, feed.PRICE_CHANGES_SQL),
    (feed.drug_history, feed.DRUG_HISTORY_SQL),
    (reports.comparable_prices, reports.COMPARABLE_PRICES_SQL),
    (reports.category_value_counts, reports.CATEGORY_VALUE_COUNTS_SQL),
    (reports.unseen_category_report, reports.UNSEEN_CATEGORIES_SQL),
    (reports.packaging_match_report, reports.PACKAGING_MATCH_SQL),
    (reports.ingredient_fanout_report, reports.INGREDIENT_FANOUT_SQL),
    (reports.packaging_conflicts, reports.PACKAGING_CONFLICTS_SQL),
    (reports.unscored_drugs_report, reports.UNSCORED_DRUGS_SQL),
    (reports.repeated_fact_report, reports.REPEATED_FACTS_SQL),
    (reports.feature_null_profile, reports.FEATURE_NULL_PROFILE_SQL),
    (reports.split_balance_report, reports.SPLIT_BALANCE_SQL),
    (reports.prepare_funnel_report, reports.PREPARE_FUNNEL_SQL),
    (splits.holdout_split, splits.HOLDOUT_SPLIT_SQL),
    (splits.validation_split, splits.VALIDATION_SPLIT_SQL),
    (splits.kfold_assign, splits.KFOLD_SQL),
    (splits.fold_rows, splits.FOLD_ROWS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "hour"):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small, duck, job, sql):
    df = job(spark, small)
    rel = duck.sql(sql)
    assert df.columns == rel.columns
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert got == want
