"""Column expressions shared by all operators; all of them stay inside Spark's codegen."""

from panelforge.functions.columns import (
    AGGREGATE_PREFIX,
    CONTINENTS,
    audit_text,
    is_aggregate,
    month_label,
    nan_to_null,
    parse_iso_date,
    quarter_label,
    round_half_even,
    round_to_long,
    safe_ratio,
)

__all__ = [
    "AGGREGATE_PREFIX",
    "CONTINENTS",
    "audit_text",
    "is_aggregate",
    "month_label",
    "nan_to_null",
    "parse_iso_date",
    "quarter_label",
    "round_half_even",
    "safe_ratio",
]
