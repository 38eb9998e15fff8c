"""Flatten nested match documents to different grains.

Each function explodes along a single array path, so a delivery appears exactly once, and preserves
its input columns. Positions are 1-based, in order of play. No shuffle is needed: each match is a
single row, so all running totals are computed within that row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.functions import arrays, matches, scoring
from nestlake.operators.flatten import explode_with_position

# Delivery fields required by scored_overs.
SCORE_FIELDS = ("runs.total", "wickets.kind")


def innings_rows(docs: DataFrame, *match_columns: Column | str) -> DataFrame:
    """Return one row per innings with ``match_id``, ``match_columns``, ``innings_no`` and the innings fields."""
    selected = docs.select("match_id", *match_columns, "innings")
    exploded = explode_with_position(
        selected, F.col("innings"), "innings_no", "_innings"
    )
    return exploded.select("*", "_innings.*").drop("innings", "_innings")


def over_rows(innings: DataFrame, **metrics: Callable[[Column], Column]) -> DataFrame:
    """Return one row per element of ``overs`` with ``over_pos``, the source ``over`` number and ``deliveries``.

    Each metric aggregates an array of deliveries. A metric named ``runs`` adds three columns: ``runs``
    for the current over, ``runs_before`` for the preceding overs of the innings, and ``runs_by_over``,
    an array whose element ``n`` is the running total of the first ``n`` overs.
    """

    def accumulate(metric: Callable[[Column], Column]) -> Column:
        return arrays.running_totals(F.col("overs.deliveries"), metric)

    totals = innings.select(
        "*",
        *(
            accumulate(metric).alias(f"{name}_by_over")
            for name, metric in metrics.items()
        ),
    )
    metric_cols = []
    for name in metrics:
        prior = F.get(f"{name}_by_over", F.col("over_pos") - 1)
        metric_cols += [
            (F.get(f"{name}_by_over", F.col("over_pos")) - prior).alias(name),
            prior.alias(f"{name}_before"),
        ]
    exploded = explode_with_position(totals, F.col("overs"), "over_pos", "_over")
    return exploded.select("*", "_over.*", *metric_cols).drop("overs", "_over")


def scored_overs(innings: DataFrame) -> DataFrame:
    """Return one row per over with its ``runs`` and ``wickets`` and the cumulative ``score`` and ``wickets_down``."""
    return over_rows(
        innings, runs=scoring.sum_runs, wickets=scoring.count_wickets
    ).withColumns(
        {
            "score": F.col("runs_before") + F.col("runs"),
            "wickets_down": F.col("wickets_before") + F.col("wickets"),
        }
    )


def delivery_rows(innings: DataFrame) -> DataFrame:
    """Return one row per ``delivery`` with ``ball_no`` within the over and ``delivery_no`` within the innings."""
    overs = over_rows(innings, balls=arrays.length)
    exploded = explode_with_position(overs, F.col("deliveries"), "ball_no", "delivery")
    numbered = exploded.withColumn(
        "delivery_no", (F.col("balls_before") + F.col("ball_no")).cast("int")
    )
    return numbered.drop("deliveries", "balls", "balls_before", "balls_by_over")


def lineup_rows(docs: DataFrame, *match_columns: Column | str) -> DataFrame:
    """Return one row per lineup with ``lineup_no``, ``team`` and ``players`` (distinct non-null names)."""
    selected = docs.select(
        "match_id", *match_columns, F.col("info.players").alias("_lineups")
    )
    exploded = explode_with_position(
        selected, F.col("_lineups"), "lineup_no", "_lineup"
    )
    lineups = exploded.select(
        "*",
        "_lineup.team",
        arrays.distinct_non_null(F.col("_lineup.names")).alias("players"),
    )
    return lineups.drop("_lineups", "_lineup")


def two_team_matches(docs: DataFrame, *match_columns: Column | str) -> DataFrame:
    """Filter to matches with exactly two teams and select ``match_columns``, ``Team_A`` and ``Team_B``."""
    return docs.filter(F.array_size(matches.teams()) == 2).select(
        *match_columns, *matches.team_columns()
    )


def side_rows(docs: DataFrame, *match_columns: Column | str) -> DataFrame:
    """Return two rows per two-team match: one for each ``team``, with its ``opponent``."""
    team_pairs = F.array(
        F.struct(F.col("Team_A").alias("team"), F.col("Team_B").alias("opponent")),
        F.struct(F.col("Team_B").alias("team"), F.col("Team_A").alias("opponent")),
    )
    return (
        two_team_matches(docs, *match_columns)
        .select("*", F.inline(team_pairs))
        .drop(*matches.TEAM_COLUMNS)
    )
