"""Text predicates and parsers for the raw catalogue fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional dot followed by digits.
# \A and \z anchor the whole text, so a trailing newline does not match.
PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"

# The tab-separated title dump marks a missing value with this text.
NULL_MARKER = "\\N"

# A final "(dddd)" of a movie title is its release year.
FINAL_YEAR = r"\(([0-9]{4})\)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: Column | str) -> Column:
    """True when the whole text is a plain decimal number."""
    return _col(c).rlike(PLAIN_NUMBER)


def whole_digits(c: Column | str, digits: int | None = None) -> Column:
    """True when the whole text is ASCII digits (exactly ``digits`` of them if given)."""
    count = "+" if digits is None else "{%d}" % digits
    return _col(c).rlike(r"\A[0-9]" + count + r"\z")


def null_marker(c: Column | str) -> Column:
    """The field, with the dump's missing-value marker turned into a real NULL."""
    c = _col(c)
    return F.when(c != F.lit(NULL_MARKER), c)


def list_entries(c: Column | str, sep: str, empty_marker: str | None = None) -> Column:
    """Split a delimited list into an array in stored order; ``empty_marker`` gives []."""
    c = _col(c)
    parts = F.split(c, re.escape(sep), -1)
    if empty_marker is None:
        return parts
    return F.when(c == F.lit(empty_marker), F.array().cast("array<string>")).otherwise(parts)


def first_entry(c: Column | str, sep: str = ",") -> Column:
    """Text before the first separator; NULL stays NULL."""
    return F.split_part(_col(c), F.lit(sep), F.lit(1))


def release_year(title: Column | str) -> Column:
    """Four digits inside a final ``(dddd)`` of the title, else NULL."""
    year = F.regexp_extract(F.trim(_col(title)), FINAL_YEAR, 1)
    return F.when(year != "", year.cast("int"))
