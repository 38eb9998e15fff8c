"""Cricket scoring rules as expressions over nested deliveries and flat columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestlake.functions import arrays

BALLS_PER_OVER = 6
WICKETS_PER_INNINGS = 10

# Types of extras (runs not scored off the bat).
EXTRA_KINDS = ("byes", "legbyes", "noballs", "penalty", "wides")

# Dismissal types credited to the bowler.
BOWLER_WICKET_KINDS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)

# A batter who retires hurt may return, so this does not count as a team wicket.
RETIRED_HURT = "retired hurt"


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def rate(numerator: Column, denominator: Column, per: int = 1) -> Column:
    """Return ``numerator * per / denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * per, denominator)


def is_team_wicket(kind: Column) -> Column:
    """Return whether the dismissal type counts as a team wicket. Null and unknown types count."""
    return ~kind.eqNullSafe(RETIRED_HURT)


def is_bowler_wicket(kind: Column) -> Column:
    return kind.isin(*BOWLER_WICKET_KINDS)


def is_faced(delivery: Column) -> Column:
    """Return whether the delivery counts as a ball faced by the batter. Only wides are excluded."""
    return zero_if_null(delivery["extras"]["wides"]) == 0


def is_legal(delivery: Column) -> Column:
    """Return whether the delivery counts towards the over. Wides and no-balls are bowled again."""
    return is_faced(delivery) & (zero_if_null(delivery["extras"]["noballs"]) == 0)


def runs_conceded(delivery: Column) -> Column:
    """Return the runs charged to the bowler, excluding byes, leg byes and penalties."""
    extras = delivery["extras"]
    return (
        zero_if_null(delivery["runs"]["batter"])
        + zero_if_null(extras["wides"])
        + zero_if_null(extras["noballs"])
    )


def sum_runs(deliveries: Column) -> Column:
    return arrays.total(deliveries["runs"]["total"])


def count_legal_balls(deliveries: Column) -> Column:
    return arrays.count_where(deliveries, is_legal)


def wicket_entries(deliveries: Column) -> Column:
    """Return all wicket entries from an array of deliveries, in order of play."""
    return arrays.flatten_arrays(deliveries["wickets"])


def count_wickets(deliveries: Column) -> Column:
    """Count the wickets lost by the batting team in an array of deliveries."""
    return arrays.count_where(wicket_entries(deliveries)["kind"], is_team_wicket)


def count_bowler_wickets(deliveries: Column) -> Column:
    return arrays.count_where(wicket_entries(deliveries)["kind"], is_bowler_wicket)


def flatten_over_deliveries(overs: Column) -> Column:
    """Flatten an array of overs into an array of deliveries, in order of play."""
    return arrays.flatten_arrays(overs["deliveries"])


def flatten_match_deliveries(innings: Column) -> Column:
    """Flatten an array of innings into an array of deliveries, in order of play."""
    return flatten_over_deliveries(arrays.flatten_arrays(innings["overs"]))
