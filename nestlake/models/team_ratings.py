"""Elo ratings of teams, updated once per season."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import matches
from nestlake.sources import grains, tables
from nestlake.workspace import stage, stage_and_measure

INITIAL_RATING = 1500.0

# A lead of this many points makes a win ten times as likely as a loss.
ELO_SCALE = 400

# Rating points gained by a team that exceeds its expected score by 1 per match.
SEASON_K_FACTOR = 100


def rate_teams(docs: DataFrame) -> DataFrame:
    """Return each team's end-of-season ``rating`` for every season it played.

    Ratings are constant within a season, so its matches are pre-aggregated per pair of teams. Seasons
    are then processed sequentially, each as one distributed step over those aggregates.
    """
    head_to_head, seasons = stage_and_measure(
        _aggregate_head_to_head(docs), F.collect_set("season")
    )
    ratings = stage(
        head_to_head.select("team")
        .distinct()
        .withColumn("rating", F.lit(INITIAL_RATING))
    )
    history = [
        head_to_head.select(
            "team", "season", "matches", F.lit(INITIAL_RATING).alias("rating")
        ).limit(0)
    ]
    for season in sorted(seasons):
        with_ratings = (
            head_to_head.filter(F.col("season") == season)
            .join(ratings.toDF("team", "own"), "team")
            .join(ratings.toDF("opponent", "other"), "opponent")
        )
        expected_score = F.col("matches") / (
            1 + F.pow(10.0, (F.col("other") - F.col("own")) / ELO_SCALE)
        )
        residuals = with_ratings.select(
            "team", "matches", (F.col("score") - expected_score).alias("surplus")
        )
        rating_delta = F.coalesce(
            SEASON_K_FACTOR * F.sum("surplus") / F.sum("matches"), F.lit(0.0)
        )
        updated = stage(
            ratings.unionByName(residuals, allowMissingColumns=True)
            .groupBy("team")
            .agg(
                F.sum("matches").alias("matches"),
                (F.max("rating") + rating_delta).alias("rating"),
            )
        )
        history.append(
            updated.dropna(subset="matches").select(
                "team", F.lit(season), "matches", "rating"
            )
        )
        ratings = updated.select("team", "rating")
    return reduce(DataFrame.union, history)


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season team Elo ratings from match results and opponent strength."""
    return rate_teams(tables.match_docs(spark, data_dir))


def _aggregate_head_to_head(docs: DataFrame) -> DataFrame:
    """Count the ``matches`` with a result and sum the team's ``score`` by season, team and opponent."""
    score = (
        F.when(F.col("winner") == F.col("team"), 1.0)
        .when(F.col("winner") == F.col("opponent"), 0.0)
        .when(F.col("result").isin("tie", "draw"), 0.5)
    )
    sides = grains.side_rows(
        docs,
        matches.season().alias("season"),
        "info.outcome.winner",
        "info.outcome.result",
    )
    by_matchup = sides.filter(F.col("season").isNotNull() & score.isNotNull()).groupBy(
        "season", "team", "opponent"
    )
    return by_matchup.agg(F.count("*").alias("matches"), F.sum(score).alias("score"))
