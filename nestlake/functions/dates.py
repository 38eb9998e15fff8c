"""Date parsing for dirty strings, and UTC conversions independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestlake.functions.text import is_full_match


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def earliest_date(date_strings: Column) -> Column:
    """Return the earliest valid date in an array of strings, or null if there is none."""
    return F.array_min(F.transform(date_strings, parse_iso_date))


def latest_date(date_strings: Column) -> Column:
    """Return the latest valid date in an array of strings, or null if there is none."""
    return F.array_max(F.transform(date_strings, parse_iso_date))


def utc_ntz_to_timestamp(utc_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to a ``timestamp``."""
    return F.timestamp_seconds((utc_ntz - _epoch()).cast("decimal(20, 6)"))


def timestamp_to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
