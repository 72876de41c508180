"""SQL fragments (DuckDB dialect) shared by the reference queries of the jobs.

The reference queries state what a job returns in plain SQL over the input
tables, registered as views under their own names; the tests run them in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from valora.spec import CATEGORY_COLUMNS, PACKAGING_FEATURES

# Python's white space: \s, \x0B, U+001C..U+001F, U+0085 and Unicode separators.
WS = r"[\s\x0B\x1C-\x1F\x85\p{Z}]"

PACKAGING_COLS = ", ".join(PACKAGING_FEATURES)
CATEGORY_COLS = ", ".join(CATEGORY_COLUMNS)


def norm(x: str) -> str:
    """N(x): lowercase, white-space runs to one space, trimmed."""
    return f"trim(regexp_replace(lower({x}), '{WS}+', ' ', 'g'))"


def rate(x: str) -> str:
    digits = f"regexp_replace(replace({x}, '%', ''), '^{WS}+|{WS}+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({digits}, '^[+-]?[0-9]+$') THEN CAST({digits} AS BIGINT) / 100.0 END)"


def date(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN try_strptime({x}, '%Y-%m-%d') END)")


def weeks(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 604800000000.0)"


def split_h(salt: str, key: str = "drug_id", seed: str = "120") -> str:
    return f"CAST(('0x' || substr(md5('{seed}|{salt}|' || {key}), 1, 8)) AS BIGINT)"


AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"


def prepared(facts: str, packaging_join: str) -> str:
    """The prepared rows of a fact table as a SQL query."""
    return f"""
WITH f AS (SELECT DISTINCT * FROM {facts}),
n AS (SELECT *, {norm('description')} AS lower_description, {norm('pharmaceutical_companies')} AS pc FROM f),
p AS (SELECT DISTINCT {norm('description')} AS lower_description, {PACKAGING_COLS} FROM packaging),
i AS (SELECT DISTINCT drug_id, active_ingredient FROM ingredients),
j AS (SELECT n.*, {', '.join('p.' + c.strip() for c in PACKAGING_COLS.split(','))}, i.active_ingredient
      FROM n {packaging_join} JOIN p ON n.lower_description = p.lower_description
      JOIN i ON n.drug_id IS NOT DISTINCT FROM i.drug_id)
SELECT drug_id, lower_description, pc AS pharmaceutical_companies,
  {rate('reimbursement_rate')} AS reimbursement_rate,
  {weeks(AS_OF, date('marketing_declaration_date'))} AS marketing_declaration_cycle,
  {weeks(AS_OF, date('marketing_authorization_date'))} AS marketing_authorization_cycle,
  {weeks(date('marketing_authorization_date'), date('marketing_declaration_date'))} AS marketing_cycle,
  {PACKAGING_COLS}, {CATEGORY_COLS}, active_ingredient"""


def training_rows_sql() -> str:
    return prepared("drugs_train", "") + ", price FROM j"


def scoring_rows_sql() -> str:
    return prepared("drugs_test", "LEFT") + " FROM j"
