"""In-play forecasts from linear models, which are saved and reloaded before scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import matches, scoring
from nestlake.models.expected_runs import extract_first_innings
from nestlake.models.holdout import FIRST_HELD_OUT_SEASON
from nestlake.sinks.lake import Lake
from nestlake.sources import grains, tables
from nestlake.workspace import stage

OPENING_OVERS = 5

# Enough regularization to keep a fit well posed on small or collinear data without biasing a large fit.
_RIDGE_REG_PARAM = 1e-3
_PRIOR_WEIGHT = 1e-3


def build_chase_states(docs: DataFrame) -> DataFrame:
    """Return the state of every decided chase at the start of each over, labelled with ``won``."""
    innings = grains.innings_rows(
        docs, "info.outcome.winner", matches.season().alias("season")
    )
    chases = innings.filter(
        (F.col("innings_no") == 2)
        & F.col("target.runs").isNotNull()
        & F.col("target.overs").isNotNull()
    ).dropna(subset=["winner", "season", "team"])
    return grains.scored_overs(chases).select(
        "match_id",
        "season",
        "over_pos",
        (F.col("target.runs") - F.col("runs_before")).alias("runs_needed"),
        F.col("wickets_before").alias("wickets_down"),
        F.col("target.overs").alias("overs_allowed"),
        (F.col("team") == F.col("winner")).alias("won"),
    )


def forecast_chases(
    docs: DataFrame, model_path: str, first_held_out_season: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Predict ``win_probability`` for held-out chase states with a logistic regression fit on earlier seasons.

    A weak prior of one win and one loss gives a probability of 0.5 when there is no training data.
    """
    overs_left = F.greatest(F.col("overs_allowed") - F.col("over_pos") + 1, F.lit(0.5))
    log_runs_needed = F.log(F.greatest("runs_needed", F.lit(0.5)))
    log_wickets_left = F.log(
        F.greatest(scoring.WICKETS_PER_INNINGS - F.col("wickets_down"), F.lit(0.5))
    )
    log_overs_allowed = F.log(F.greatest("overs_allowed", F.lit(1)))
    features = [
        log_runs_needed - F.log(overs_left),
        F.log(overs_left),
        F.col("wickets_down"),
        log_wickets_left * log_runs_needed,
        log_overs_allowed,
    ]

    is_training = F.col("season") < first_held_out_season
    examples = stage(build_chase_states(docs)).withColumns(
        {"features": _to_feature_vector(features), "label": F.col("won")}
    )
    train_df = _with_prior(
        examples.filter(is_training), len(features), labels=[0.0, 1.0]
    )
    LogisticRegression(regParam=_RIDGE_REG_PARAM, tol=1e-4, weightCol="weight").fit(
        train_df
    ).write().overwrite().save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        examples.filter(~is_training).drop("label")
    )
    scored = predictions.withColumn(
        "win_probability", vector_to_array("probability")[1]
    )
    return scored.select(
        "match_id", "over_pos", "runs_needed", "wickets_down", "won", "win_probability"
    )


def build_opening_states(docs: DataFrame) -> DataFrame:
    """Return the five-over score and the final score of every first innings longer than five overs."""
    innings = extract_first_innings(docs).filter(
        F.col("season").isNotNull() & (F.array_size("overs") > OPENING_OVERS)
    )
    opening_deliveries = scoring.flatten_over_deliveries(
        F.slice("overs", 1, OPENING_OVERS)
    )
    return innings.select(
        "match_id",
        "season",
        "overs_limit",
        scoring.sum_runs(opening_deliveries).alias("runs_after_5"),
        scoring.count_wickets(opening_deliveries).alias("wickets_after_5"),
        scoring.sum_runs(scoring.flatten_over_deliveries(F.col("overs"))).alias(
            "final_runs"
        ),
    )


def forecast_totals(
    docs: DataFrame, model_path: str, first_held_out_season: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Compute ``predicted_runs`` for held-out first innings with a linear regression fit on earlier seasons.

    The model predicts the residual from a baseline that extrapolates the run rate of the first five overs.
    A weak prior centres the residual on zero and only matters when there is no training data.
    """
    overs_left = F.greatest(F.col("overs_limit") - OPENING_OVERS, F.lit(0))
    runs = F.col("runs_after_5")
    wickets = F.col("wickets_after_5")
    sqrt_overs_left = F.sqrt(overs_left)
    extrapolated_runs = runs / OPENING_OVERS * overs_left
    features = [
        overs_left,
        sqrt_overs_left,
        runs * sqrt_overs_left,
        wickets * overs_left,
        extrapolated_runs,
    ]

    is_training = F.col("season") < first_held_out_season
    residual = F.col("final_runs") - runs - extrapolated_runs
    examples = stage(build_opening_states(docs)).withColumns(
        {"features": _to_feature_vector(features), "label": residual}
    )
    train_df = _with_prior(
        examples.filter(is_training), len(features), labels=[-1.0, 1.0]
    )
    LinearRegression(regParam=_RIDGE_REG_PARAM, weightCol="weight").fit(
        train_df
    ).write().overwrite().save(model_path)
    scored = LinearRegressionModel.load(model_path).transform(
        examples.filter(~is_training)
    )
    predicted_runs = runs + F.greatest(
        extrapolated_runs + F.col("prediction"), F.lit(0.0)
    )
    return scored.select(
        "match_id",
        "overs_limit",
        runs,
        wickets,
        "final_runs",
        predicted_runs.alias("predicted_runs"),
    )


def chase_win_probability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on past chases and predict the batting team's win probability at the start of each over."""
    docs = tables.match_docs(spark, data_dir, grains.SCORE_FIELDS)
    return forecast_chases(docs, Lake(spark, out_dir).folder("models/chase"))


def first_innings_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on past first innings and predict the final score from the first five overs."""
    docs = tables.match_docs(spark, data_dir, grains.SCORE_FIELDS)
    return forecast_totals(docs, Lake(spark, out_dir).folder("models/first_innings"))


def _to_feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def _with_prior(
    train_df: DataFrame, num_features: int, labels: list[float]
) -> DataFrame:
    """Add sample weights and one low-weight, all-zero example per label, so that a model can always be fit."""
    prior = train_df.sparkSession.range(1, numPartitions=1).select(
        _to_feature_vector([F.lit(0)] * num_features),
        F.explode(F.lit(labels)),
        F.lit(_PRIOR_WEIGHT),
    )
    return train_df.select(
        "features", F.col("label").cast("double"), F.lit(1.0).alias("weight")
    ).union(prior)
