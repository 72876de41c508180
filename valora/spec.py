"""Column lists of the drug tables and of the price model's features.

The packaging units, the category columns and the text columns below are the
fixed vocabulary of the input files; everything else is derived from them.
"""

from __future__ import annotations

# Packaging units, in feature order.
UNITS = [
    "plaquette", "ampoule", "flacon", "tube", "stylo", "seringue", "pilulier",
    "sachet", "comprime", "gelule", "film", "poche", "capsule",
]

LABEL_COLUMNS = [f"label_{u}" for u in UNITS]
COUNT_COLUMNS = [f"count_{u}" for u in UNITS] + ["count_ml"]
# The 27 packaging feature columns (13 flags, 14 counts).
PACKAGING_FEATURES = LABEL_COLUMNS + COUNT_COLUMNS

DATE_FEATURES = [
    "marketing_declaration_cycle",
    "marketing_authorization_cycle",
    "marketing_cycle",
]

# The numeric features that come from the facts themselves.
FACT_FEATURES = DATE_FEATURES + ["reimbursement_rate"]

# The 31 numeric features, in model order.
NUMERIC_FEATURES = DATE_FEATURES + PACKAGING_FEATURES + ["reimbursement_rate"]

# The 6 category features, in model order.
CATEGORY_COLUMNS = [
    "marketing_authorization_status",
    "marketing_status",
    "approved_for_hospital_use",
    "marketing_authorization_process",
    "dosage_form",
    "route_of_administration",
]

# Free-text features turned into TF-IDF components.
TEXT_COLUMNS = ["active_ingredient", "pharmaceutical_companies"]

# Columns of a drug fact row (drugs_train; drugs_test lacks price).
FACT_COLUMNS = [
    "drug_id",
    "description",
    "pharmaceutical_companies",
    "reimbursement_rate",
    "marketing_declaration_date",
    "marketing_authorization_date",
] + CATEGORY_COLUMNS + ["price"]

# Columns of a prepared (joined and derived) row, in output order.
PREPARED_COLUMNS = (
    ["drug_id", "lower_description", "pharmaceutical_companies", "reimbursement_rate"]
    + DATE_FEATURES
    + PACKAGING_FEATURES
    + CATEGORY_COLUMNS
    + ["active_ingredient"]
)

UNKNOWN = "<unknown>"

# Machine epsilon of float64, the floor of the MAPE denominator.
EPSILON = 2.220446049250313e-16
