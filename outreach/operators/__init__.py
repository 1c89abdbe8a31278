"""Relational operators shared by the outreach plans."""

from outreach.operators.relational import (
    attach_key_count,
    dedupe_keep_first,
    drop_if_present,
    drop_junk_columns,
    existence_flag,
    first_by_order,
    junk_columns,
    last_non_null,
    masked_assign,
    move_column_last,
    ordered_string_agg,
    select_rename,
    top_k_per_group,
    union_by_name,
)

__all__ = [
    "attach_key_count", "dedupe_keep_first", "drop_if_present", "drop_junk_columns",
    "existence_flag", "first_by_order", "junk_columns", "last_non_null", "masked_assign",
    "move_column_last", "ordered_string_agg", "select_rename", "top_k_per_group",
    "union_by_name",
]
