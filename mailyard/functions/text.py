"""Text rules shared by the import and search operators."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the upload reader treats as missing (the default
# missing-value markers of the pandas CSV reader), compared exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Leftover null words that cell cleaning turns into nulls after stripping.
NULL_WORDS = ("nan", "None")

# Whitespace as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F. (?U) makes Java's \s Unicode-aware.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z"


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace (Unicode-aware, tabs included)."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def is_blank(col: Column) -> Column:
    """True for null or whitespace-only text."""
    return col.isNull() | (strip(col) == "")


def icontains(col: Column, term: str | Column) -> Column:
    """Literal, case-insensitive substring test; null text never matches."""
    term_col = term if isinstance(term, Column) else F.lit(term)
    return F.coalesce(F.instr(F.lower(col), F.lower(term_col)) > 0, F.lit(False))


def split_terms(search: str | None) -> list[str]:
    """Split a list-search parameter on whitespace and commas into terms."""
    if not search:
        return []
    return [t for t in re.split(r"[\s,]+", search) if t]


def py_strip_param(value: str | None) -> str:
    """Strip a parameter string on the driver with the same whitespace rule."""
    if value is None:
        return ""
    return value.strip()
