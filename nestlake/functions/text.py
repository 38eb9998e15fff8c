"""Parse numbers and normalize names in dirty string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARENTHESISED_PATTERN = r"\(([^)]*)\)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_bigint(text: Column) -> Column:
    """Parse a digits-only string as a bigint, returning null for anything else."""
    return F.when(is_full_match(text, "[0-9]+"), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Parse one to nine digits with optional surrounding spaces as an int, returning null for anything else."""
    return F.when(is_full_match(text, " *[0-9]{1,9} *"), text.try_cast("int"))


def parse_int_or_zero(text: Column) -> Column:
    """Parse ``text`` as an int, defaulting to 0, and widen it to bigint to avoid overflow when summing."""
    return F.coalesce(parse_int(text), F.lit(0)).cast("bigint")


def parse_double(text: Column) -> Column:
    """Parse digits with an optional sign and fraction as a double, returning null for anything else.

    A plain cast would also accept ``NaN``, ``1e9`` and ``4d``.
    """
    return F.when(
        is_full_match(text, r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *"),
        text.try_cast("double"),
    )


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name for comparison across sources."""
    return F.lower(F.trim(name))


def extract_parenthesised(text: Column) -> Column:
    """Extract the text inside the first pair of parentheses, or '' if there is none."""
    return F.regexp_extract(text, PARENTHESISED_PATTERN, 1)


def remove_parenthesised(text: Column) -> Column:
    """Remove all parenthesised substrings, preserving the spaces around them."""
    return F.regexp_replace(text, PARENTHESISED_PATTERN, "")
