"""Physical plans: no Python in preparation, pruned scans, aggregates instead of windows for winners."""

import contextlib
import io

from valora.operators.registry import winning_updates
from valora.plans.preparation import training_rows
from valora.plans.features import tokenize_text
from valora.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_preparation_stays_in_the_jvm_and_prunes(spark, small):
    p = plan(training_rows(spark, small))
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "Window" not in p
    ingredients_scan = [line for line in p.splitlines() if "ingredients.parquet" in line]
    assert ingredients_scan and all("drug_id" in line and "price" not in line for line in ingredients_scan)


def test_text_folding_is_the_one_arrow_udf(spark, small):
    p = plan(tokenize_text(spark, small))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p


def test_registry_winner_is_an_aggregate(spark, small):
    p = plan(winning_updates(read_table(spark, small, "drug_updates")))
    assert "Aggregate" in p and "Window" not in p
