"""Match-level expressions over the ``meta``, ``info`` and ``innings`` columns of a match document."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestlake.functions import arrays, dates, scoring

# Default event stage when the match document does not specify one.
LEAGUE_STAGE = "League"

# Output columns for the pivoted team and umpire arrays.
TEAM_COLUMNS = ("Team_A", "Team_B")
UMPIRE_COLUMNS = ("umpire_1", "umpire_2")


def match_date() -> Column:
    """Return the earliest valid match date, or null if there is none."""
    return dates.earliest_date(F.col("info.dates"))


def season() -> Column:
    """Return the year the match started, so a match spanning New Year belongs to a single season."""
    return F.year(match_date())


def event_stage() -> Column:
    return F.coalesce(F.col("info.event.stage"), F.lit(LEAGUE_STAGE))


def revision() -> Column:
    """Return the document's revision number, defaulting to 0."""
    return scoring.zero_if_null(F.col("meta.revision"))


def teams() -> Column:
    """Return the distinct team names, sorted by code point."""
    return arrays.sorted_distinct(F.col("info.teams"))


def team_columns() -> list[Column]:
    return _array_to_columns(teams(), TEAM_COLUMNS)


def umpire_columns() -> list[Column]:
    return _array_to_columns(
        arrays.sorted_distinct(F.col("info.officials.umpires")), UMPIRE_COLUMNS
    )


def is_completed() -> Column:
    """Return true unless the match was abandoned with no result."""
    return ~F.col("info.outcome.result").eqNullSafe("no result")


def delivery_count() -> Column:
    return arrays.length(scoring.flatten_match_deliveries(F.col("innings"))).cast(
        "bigint"
    )


def total_runs() -> Column:
    return scoring.sum_runs(scoring.flatten_match_deliveries(F.col("innings")))


def _array_to_columns(values: Column, names: tuple[str, ...]) -> list[Column]:
    return [F.get(values, index).alias(name) for index, name in enumerate(names)]
