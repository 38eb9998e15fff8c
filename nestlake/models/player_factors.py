"""A multiplicative model of runs per delivery: overall mean * batting factor * bowling factor."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.models.holdout import FIRST_HELD_OUT_SEASON
from nestlake.operators.joins import reusable_bucketed_join, salted_join
from nestlake.sources import ball_csv, tables
from nestlake.workspace import stage

# Pseudo-count added to each player's actual and expected runs, which shrinks small-sample factors towards 1.
PRIOR_RUNS = 100

MAX_RUNS_PER_BALL = 6.0

# Number of iterations that run in one query plan before the result is materialized.
_ITERATIONS_PER_STAGE = 3

_PAIR_COLUMNS = ("striker", "bowler", "runs_off_bat")


@dataclass(frozen=True)
class PlayerFactorModel:
    """The fitted model. Both DataFrames hold the player's name, ``deliveries`` and ``factor``."""

    mean: float
    batting: DataFrame
    bowling: DataFrame


def aggregate_matchups(balls: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``deliveries`` and ``runs`` by ``keys``, striker and bowler, and stage the result for reuse."""
    by_matchup = balls.dropna(subset=["striker", "bowler"]).groupBy(
        *keys, "striker", "bowler"
    )
    return stage(
        by_matchup.agg(
            F.count("*").alias("deliveries"), F.sum("runs_off_bat").alias("runs")
        )
    )


def fit_factors(
    matchups: DataFrame, iterations: int, prior_runs: float = PRIOR_RUNS
) -> PlayerFactorModel:
    """Fit the batting and bowling factors with ``iterations`` rounds of alternating updates.

    A factor is the ratio of a player's actual runs to the runs expected against the same opponents. Only
    matchup totals are read, never deliveries, and they are bucketed so that the joins shuffle only the factors.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    (mean,) = matchups.agg(
        F.coalesce(F.sum("runs") / F.sum("deliveries"), F.lit(0.0))
    ).first()

    def update_factors(player_col: str, with_opponent_factors: DataFrame) -> DataFrame:
        expected_runs = mean * F.sum(F.col("deliveries") * F.col("factor"))
        factor = (F.sum("runs") + prior_runs) / (expected_runs + prior_runs)
        return with_opponent_factors.groupBy(player_col).agg(
            F.sum("deliveries").alias("deliveries"), factor.alias("factor")
        )

    bowling = None
    with reusable_bucketed_join(
        matchups, ["striker"]
    ) as join_on_striker, reusable_bucketed_join(
        matchups, ["bowler"]
    ) as join_on_bowler:
        for iterations_left in reversed(range(iterations)):
            is_first = bowling is None
            with_opponent_factors = (
                matchups.withColumn("factor", F.lit(1.0))
                if is_first
                else join_on_bowler(bowling.drop("deliveries"))
            )
            batting = update_factors("striker", with_opponent_factors)
            if iterations_left % _ITERATIONS_PER_STAGE == 0:
                batting = stage(batting)
            bowling = update_factors(
                "bowler", join_on_striker(batting.drop("deliveries"))
            )
        return PlayerFactorModel(mean, batting, stage(bowling))


def rate_players(raw_balls: DataFrame, iterations: int = 10) -> DataFrame:
    """Return one row per role and player. Good batters have a factor above 1 and good bowlers below 1."""
    model = fit_factors(
        aggregate_matchups(ball_csv.clean_balls(raw_balls, *_PAIR_COLUMNS)), iterations
    )
    ratings = model.batting.select(F.lit("batting"), "*").union(
        model.bowling.select(F.lit("bowling"), "*")
    )
    return ratings.toDF("role", "player", "deliveries", "factor")


def forecast_matchups(
    raw_balls: DataFrame, first_held_out_season: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Return the actual and predicted runs per delivery for every matchup in the held-out seasons.

    The model is trained on earlier seasons only; players unseen in training default to a factor of 1.
    """
    year = F.regexp_extract("season", r"\A[0-9]{4}", 0).try_cast("int")
    balls = ball_csv.clean_balls(raw_balls, "season", *_PAIR_COLUMNS)
    matchups = aggregate_matchups(
        balls.withColumn("held_out", year >= first_held_out_season), "held_out"
    )
    model = fit_factors(
        matchups.filter(~F.col("held_out")), iterations=3, prior_runs=40
    )
    predicted_rate = (
        model.mean
        * F.coalesce("batting", F.lit(1.0))
        * F.coalesce("bowling", F.lit(1.0))
    )
    holdout_df = matchups.filter("held_out")
    for player_col, role, factors in (
        ("striker", "batting", model.batting),
        ("bowler", "bowling", model.bowling),
    ):
        holdout_df = salted_join(
            holdout_df,
            factors.select(player_col, F.col("factor").alias(role)),
            [player_col],
            "left",
        )
    return holdout_df.select(
        "striker",
        "bowler",
        "deliveries",
        (F.col("runs") / F.col("deliveries")).alias("actual_rate"),
        F.least(predicted_rate, F.lit(MAX_RUNS_PER_BALL)).alias("predicted_rate"),
    )


def player_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate batters and bowlers by runs per delivery, adjusted for opponent strength."""
    return rate_players(tables.ball_rows(spark, data_dir))


def matchup_runs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past seasons and predict runs per delivery for batter-bowler matchups."""
    return forecast_matchups(tables.ball_rows(spark, data_dir))
