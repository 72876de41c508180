"""Row checks before preparation and merging, with the reasons a row is quarantined.

Each check is a boolean column; ``reasons`` is the sorted array of the names
of the checks that hold. All checks are plain expressions, so validation is
one narrow pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.functions.parsing import is_calendar_date, parse_rate

VALID_OPS = ("upsert", "delete")


def _reasons(checks: dict[str, Column]) -> Column:
    names = sorted(checks)
    flagged = [F.when(checks[n], F.lit(n)) for n in names]
    # array_compact drops the NULLs of checks that do not hold; names are pre-sorted.
    return F.array_compact(F.array(*flagged))


def fact_checks(prefix_guard: Column | None = None) -> dict[str, Column]:
    """Checks of a fact row image; ``prefix_guard`` limits them to some rows (e.g. upserts)."""
    g = prefix_guard if prefix_guard is not None else F.lit(True)
    decl, auth = F.col("marketing_declaration_date"), F.col("marketing_authorization_date")
    return {
        "description_null": g & F.col("description").isNull(),
        "rate_invalid": g & parse_rate("reimbursement_rate").isNull(),
        "declaration_date_invalid": g & decl.isNotNull() & ~F.coalesce(is_calendar_date(decl), F.lit(False)),
        "authorization_date_invalid": g & auth.isNotNull() & ~F.coalesce(is_calendar_date(auth), F.lit(False)),
        "price_invalid": g & (F.col("price").isNull() | (F.col("price") <= 0)),
    }


def validate_facts(facts: DataFrame) -> DataFrame:
    """One row per distinct fact: ``drug_id``, ``accepted``, ``reasons``."""
    reasons = _reasons(fact_checks())
    return (
        facts.distinct()
        .select("drug_id", reasons.alias("reasons"))
        .select("drug_id", (F.size("reasons") == 0).alias("accepted"), "reasons")
    )


def with_fact_checks(facts: DataFrame) -> DataFrame:
    """Fact rows with ``reasons`` and ``accepted`` appended."""
    return facts.withColumn("reasons", _reasons(fact_checks())).withColumn("accepted", F.size("reasons") == 0)


def update_checks() -> dict[str, Column]:
    op = F.col("op")
    checks = {
        "op_invalid": ~F.coalesce(op.isin(*VALID_OPS), F.lit(False)),
        "arrived_before_update": F.coalesce(F.col("arrived_at") < F.col("updated_at"), F.lit(False)),
    }
    checks.update(fact_checks(F.coalesce(op == "upsert", F.lit(False))))
    return checks


def validate_update_rows(updates: DataFrame) -> DataFrame:
    """Validate change-feed rows as they are (no deduplication); stream-safe."""
    reasons = _reasons(update_checks())
    return (
        updates.select("update_id", "drug_id", reasons.alias("reasons"))
        .select("update_id", "drug_id", (F.size("reasons") == 0).alias("accepted"), "reasons")
    )


def with_update_checks(updates: DataFrame) -> DataFrame:
    """Update rows with ``reasons`` and ``accepted`` appended; a narrow, stream-safe map."""
    return updates.withColumn("reasons", _reasons(update_checks())).withColumn(
        "accepted", F.size("reasons") == 0)


def validate_updates(updates: DataFrame) -> DataFrame:
    """One row per distinct update_id: ``update_id``, ``drug_id``, ``accepted``, ``reasons``."""
    return validate_update_rows(updates.dropDuplicates(["update_id"]))
