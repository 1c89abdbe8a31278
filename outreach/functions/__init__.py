"""Column expressions: identifiers, text predicates, dates and export rendering."""

from outreach.functions.dates import (
    age_between,
    age_in_days,
    day_start,
    days_before,
    in_month_window,
    months_before,
    parse_mixed_timestamp,
    parse_timestamp,
    to_day,
)
from outreach.functions.render import render_as_text, render_column
from outreach.functions.text import (
    CSV_NULL_TOKENS,
    WHITE_SPACE,
    composite_key,
    contains_any_text,
    is_blank,
    is_present,
    labels_of_true_rules,
    normalize_code,
    normalize_id,
    null_tokens_to_null,
    regex_matches,
    strip_white_space,
)

__all__ = [
    "CSV_NULL_TOKENS", "WHITE_SPACE", "age_between", "age_in_days", "composite_key",
    "contains_any_text", "day_start", "days_before", "in_month_window", "is_blank", "is_present",
    "labels_of_true_rules", "months_before", "normalize_code", "normalize_id",
    "null_tokens_to_null", "parse_mixed_timestamp", "parse_timestamp", "regex_matches",
    "render_as_text", "render_column", "strip_white_space", "to_day",
]
