"""Column expressions used by the loads and the enrichment.  All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First maximal run of ASCII digits; group 1 is returned.
FIRST_DIGITS_PATTERN = r"([0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_to_string(c: Column | str) -> Column:
    """An integer identifier as decimal text (no padding, '-' before negatives)."""
    return _col(c).cast("string")


def extract_first_digits(c: Column | str, blank_as_null: bool = False) -> Column:
    """The first run of digits as text, leading zeros kept.

    A text without digits gives '' (a value, which wins a later coalesce); null stays null.
    ``blank_as_null`` turns that '' into null for callers that want the next source to win.
    """
    digits = F.regexp_extract(_col(c), FIRST_DIGITS_PATTERN, 1)
    return F.nullif(digits, F.lit("")) if blank_as_null else digits


def coalesce_priority(*sources: Column | str) -> Column:
    """The first non-null value among sources in priority order."""
    return F.coalesce(*[_col(s) for s in sources])


def run_timestamp() -> Column:
    """The query's start time; Spark evaluates it once per query, so all rows share it."""
    return F.current_timestamp()


def empty_as_null(c: Column | str) -> Column:
    """Null for a missing or empty text value."""
    return F.nullif(_col(c), F.lit(""))


def to_long_or_null(c: Column | str) -> Column:
    """Text to bigint, ignoring surrounding blanks and leading zeros; anything else gives null."""
    return F.trim(_col(c)).try_cast("bigint")
