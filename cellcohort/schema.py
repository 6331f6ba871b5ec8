"""Populations, table layouts and warehouse rules, kept as data.

The five population columns, the default comparison cohort and the
warehouse limits are parameters everywhere else; these are their defaults.
"""

from __future__ import annotations

# The five immune-cell populations counted per sample, in reporting order.
POPULATIONS: tuple[str, ...] = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# The columns an uploaded sample sheet must carry, in their canonical order.
SHEET_COLUMNS: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    "time_from_treatment_start",
    *POPULATIONS,
)

# Spark types of the sheet columns once parsed.
SHEET_TYPES: dict[str, str] = {
    "project": "string",
    "subject": "string",
    "condition": "string",
    "age": "int",
    "sex": "string",
    "treatment": "string",
    "response": "string",
    "sample": "string",
    "sample_type": "string",
    "time_from_treatment_start": "int",
    **{p: "bigint" for p in POPULATIONS},
}

# The default responder comparison: tr1-treated melanoma PBMC samples.
DEFAULT_COHORT: dict[str, str] = {"treatment": "tr1", "condition": "melanoma", "sample_type": "PBMC"}

# The baseline cohort adds time zero to the default cohort.
BASELINE_TIME = 0

# Arms of the comparison: non-responders first, responders second.
ARMS: tuple[str, str] = ("n", "y")

# Significance level applied to the rounded p-value.
ALPHA = 0.05

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Warehouse tables: key column, columns with Spark types.
WAREHOUSE_TABLES: dict[str, list[tuple[str, str]]] = {
    "projects": [("project_id", "bigint"), ("project_name", "string")],
    "treatments": [("treatment_id", "bigint"), ("treatment_name", "string")],
    "subjects": [
        ("subject_id", "bigint"),
        ("project_id", "bigint"),
        ("subject_name", "string"),
        ("age", "int"),
        ("sex", "string"),
        ("condition", "string"),
    ],
    "samples": [
        ("sample_id", "bigint"),
        ("subject_id", "bigint"),
        ("treatment_id", "bigint"),
        ("response", "string"),
        ("sample_name", "string"),
        ("sample_type", "string"),
        ("time_from_treatment_start", "int"),
    ],
    "cell_counts": [("cell_count_id", "bigint"), ("sample_id", "bigint"), *[(p, "bigint") for p in POPULATIONS]],
}

# Primary key of each warehouse table.
PRIMARY_KEYS: dict[str, str] = {
    "projects": "project_id",
    "treatments": "treatment_id",
    "subjects": "subject_id",
    "samples": "sample_id",
    "cell_counts": "cell_count_id",
}

# Names that must be unique (besides the keys) and present.
UNIQUE_NAMES: dict[str, str] = {
    "projects": "project_name",
    "subjects": "subject_name",
    "treatments": "treatment_name",
}

# Foreign keys: (child table, column, parent table, parent key). All nullable.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("subjects", "project_id", "projects", "project_id"),
    ("samples", "subject_id", "subjects", "subject_id"),
    ("samples", "treatment_id", "treatments", "treatment_id"),
    ("cell_counts", "sample_id", "samples", "sample_id"),
)

# Declared text widths: VARCHAR(50) names and CHAR(1) codes.
TEXT_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("projects", "project_name", 50),
    ("subjects", "subject_name", 50),
    ("subjects", "condition", 50),
    ("subjects", "sex", 1),
    ("treatments", "treatment_name", 50),
    ("samples", "sample_name", 50),
    ("samples", "sample_type", 50),
    ("samples", "response", 1),
)

# Integer columns declared INT (32-bit signed).
INT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("subjects", "age"),
    ("samples", "time_from_treatment_start"),
    *[("cell_counts", p) for p in POPULATIONS],
)

# Widths of the sheet columns, checked before a sheet is loaded.
SHEET_TEXT_LIMITS: tuple[tuple[str, int], ...] = (
    ("project", 50),
    ("subject", 50),
    ("condition", 50),
    ("treatment", 50),
    ("sample", 50),
    ("sample_type", 50),
    ("sex", 1),
    ("response", 1),
)

# Attributes that describe one subject; a name must always carry the same ones.
SUBJECT_ATTRIBUTES: tuple[str, ...] = ("project", "condition", "age", "sex")

# Cascading deletes: parent table, parent key, child table, child reference.
CASCADES: tuple[tuple[str, str, str, str], ...] = (
    ("projects", "project_id", "subjects", "project_id"),
    ("subjects", "subject_id", "samples", "subject_id"),
    ("samples", "sample_id", "cell_counts", "sample_id"),
)


def ddl(table: str) -> str:
    """Spark DDL schema string of a warehouse table."""
    return ", ".join(f"{c} {t}" for c, t in WAREHOUSE_TABLES[table])


def sheet_ddl() -> str:
    """Spark DDL schema string of the fifteen typed sheet columns."""
    return ", ".join(f"{c} {SHEET_TYPES[c]}" for c in SHEET_COLUMNS)
