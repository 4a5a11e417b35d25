"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from reelwise.functions.text import (
    first_entry,
    is_plain_number,
    list_entries,
    null_marker,
    release_year,
    whole_digits,
)
from reelwise.functions.ratings import (
    half_star,
    in_range,
    split_bucket,
    split_name,
    utc_day,
    utc_month,
)

__all__ = [
    "first_entry",
    "half_star",
    "in_range",
    "is_plain_number",
    "list_entries",
    "null_marker",
    "release_year",
    "split_bucket",
    "split_name",
    "utc_day",
    "utc_month",
    "whole_digits",
]
