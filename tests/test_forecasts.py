"""Check that trained models beat mean baselines on held-out seasons, without leaking future data."""

import copy

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestlake import models
from nestlake.crosscheck import load_sql
from nestlake.models.forecasts import (
    build_chase_states,
    forecast_chases,
    forecast_totals,
    build_opening_states,
)
from nestlake.models.holdout import FIRST_HELD_OUT_SEASON
from nestlake.models.player_factors import forecast_matchups
from nestlake.models.styles import RUNS_BY_SHARE_COLUMN, cluster_styles
from nestlake.sources import ball_csv, schemas, tables
from tests.support.builders import (
    ball_row,
    delivery,
    make_docs_df,
    document,
    make_df,
    innings,
)
from tests.support.compare import assert_equals_sql, assert_rows

IS_TRAINING = f"season < {FIRST_HELD_OUT_SEASON}"


def squared_error(predicted, actual, weights=None) -> float:
    return np.average((predicted - actual) ** 2, weights=weights)


def make_constant_rate_match(year: int, first_rate: int, chase_rate: int) -> dict:
    """Build a match with eight single-ball overs per innings, each innings scoring at a constant rate."""
    chase = innings(
        *[[delivery(chase_rate)]] * 8,
        team="Blues",
        target={"runs": 8 * first_rate + 1, "overs": 8},
    )
    outcome = {"winner": "Blues" if chase_rate > first_rate else "Reds"}
    return document(
        innings(*[[delivery(first_rate)]] * 8),
        chase,
        dates=[f"{year}-05-01"],
        overs=8,
        outcome=outcome,
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize(
    ("job", "learned", "observed"),
    [
        (models.chase_win_probability, "win_probability", "held_out_chases"),
        (models.first_innings_forecast, "predicted_runs", "held_out_openings"),
        (models.matchup_runs_forecast, "predicted_rate", "held_out_matchups"),
        (models.batter_style_clusters, "cluster", "scoring_shares"),
    ],
)
def test_every_example_has_prediction_and_matches_reference_sql(
    spark, request, folder, job, learned, observed
):
    data_dir = request.getfixturevalue(folder)
    assert_equals_sql(
        job(spark, data_dir).dropna(subset=learned).drop(learned),
        load_sql(observed),
        data_dir,
    )


def test_chase_probabilities_beat_win_rate_baseline(spark, large_dir, tmp_path):
    results = models.chase_win_probability(spark, large_dir, str(tmp_path)).toPandas()
    training = (
        build_chase_states(tables.match_docs(spark, large_dir))
        .where(IS_TRAINING)
        .toPandas()
    )
    assert results.win_probability.between(0, 1).all()
    assert squared_error(results.win_probability, results.won) <= 0.8 * squared_error(
        training.won.mean(), results.won
    )
    assert (tmp_path / "models/chase/metadata").exists()


def test_first_innings_forecasts_beat_per_format_mean_baseline(
    spark, large_dir, tmp_path
):
    results = models.first_innings_forecast(spark, large_dir, str(tmp_path)).toPandas()
    training = (
        build_opening_states(tables.match_docs(spark, large_dir))
        .where(IS_TRAINING)
        .toPandas()
    )
    baseline = results.overs_limit.map(
        training.groupby("overs_limit").final_runs.mean()
    )
    assert squared_error(
        results.predicted_runs, results.final_runs
    ) <= 0.95**2 * squared_error(baseline, results.final_runs)
    assert (tmp_path / "models/first_innings/metadata").exists()


def test_forecasts_do_not_leak_future_data(spark, tmp_path):
    rates = [(first, second) for first in range(1, 5) for second in range(1, 5)]
    training = {
        f"{first} v {second}": make_constant_rate_match(2014, first, second)
        for first, second in rates
    }
    steady = make_constant_rate_match(2016, 2, 3)
    collapse = copy.deepcopy(steady)
    collapse["info"]["outcome"] = {"winner": "Reds"}
    for match_innings in collapse["innings"]:
        match_innings["overs"][5:] = [
            {"over": 5, "deliveries": [delivery(out="bowled")] * 10}
        ]
    docs_df = make_docs_df(
        spark, **training, steady=steady, collapse=collapse, blank={}
    )

    chases_df = forecast_chases(docs_df, str(tmp_path / "chase")).where("over_pos = 6")
    assert_rows(
        chases_df.drop("win_probability"),
        [("steady", 6, 2, 0, True), ("collapse", 6, 2, 0, False)],
    )
    assert chases_df.select("win_probability").distinct().count() == 1
    totals_df = forecast_totals(docs_df, str(tmp_path / "totals")).withColumn(
        "predicted_runs", F.round("predicted_runs", 1)
    )
    assert_rows(
        totals_df, [("steady", 8, 10, 0, 16, 16.0), ("collapse", 8, 10, 0, 10, 16.0)]
    )


def test_forecasts_save_model_with_empty_training_set(spark, tmp_path):
    docs_df = make_docs_df(spark, only=make_constant_rate_match(2016, 2, 3))
    assert_rows(
        forecast_chases(docs_df, f"{tmp_path}/chase")
        .select("win_probability")
        .distinct(),
        [(0.5,)],
    )
    assert_rows(
        forecast_totals(docs_df, f"{tmp_path}/totals").select("predicted_runs"),
        [(16.0,)],
    )
    assert len(list(tmp_path.glob("*/metadata"))) == 2


def test_forecasts_train_on_single_match(spark, tmp_path):
    docs_df = make_docs_df(
        spark,
        won=make_constant_rate_match(2014, 2, 3),
        later=make_constant_rate_match(2016, 2, 3),
    )
    assert all(
        row.win_probability > 0.5
        for row in forecast_chases(docs_df, f"{tmp_path}/chase").collect()
    )
    assert_rows(
        forecast_totals(docs_df, f"{tmp_path}/totals").select(
            F.round("predicted_runs", 1)
        ),
        [(16.0,)],
    )


def test_matchup_forecasts_beat_global_mean_baseline(spark, large_dir):
    results = models.matchup_runs_forecast(spark, large_dir).toPandas()
    raw_df = tables.ball_rows(spark, large_dir).dropna(subset=["striker", "bowler"])
    balls_df = ball_csv.clean_balls(raw_df, "season", "runs_off_bat")
    (mean,) = (
        balls_df.where(F.col("season") < str(FIRST_HELD_OUT_SEASON))
        .agg(F.avg("runs_off_bat"))
        .first()
    )
    errors = [
        squared_error(pred, results.actual_rate, results.deliveries)
        for pred in (results.predicted_rate, mean)
    ]
    assert results.predicted_rate.between(0, 6).all()
    assert errors[0] <= 0.97 * errors[1]


def test_cold_start_matchup_falls_back_to_training_mean(spark):
    training = [
        ball_row(season="2015/16", runs_off_bat=runs) for runs in ("1", "1", "5", "NA")
    ]
    holdout = [
        ball_row(season="2016", striker="New", bowler="Newer", runs_off_bat="6"),
        ball_row(season="soon"),
        {},
    ]
    assert_rows(
        forecast_matchups(make_df(spark, training + holdout, schemas.BALL_ROWS)),
        [("New", "Newer", 1, 6.0, 2.0)],
    )


def test_style_clusters_are_compact_and_batters_are_near_their_centroid(
    spark, large_dir
):
    results = models.batter_style_clusters(spark, large_dir).toPandas()
    points = results[list(RUNS_BY_SHARE_COLUMN)].to_numpy()
    centroids = results.groupby("cluster")[list(RUNS_BY_SHARE_COLUMN)].mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(results.cluster.unique()) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == results.cluster).mean() >= 0.95
    assert (
        distances[results.index, results.cluster].sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("scores", [("NA", "2", "4", "6"), ("1",)])
def test_batters_with_identical_scoring_share_a_cluster(spark, scores):
    rows = [
        ball_row(striker=f"{runs} {suffix}", runs_off_bat=runs, ball=str(ball))
        for runs in scores
        for suffix in "ab"
        for ball in range(60)
    ]
    rows += [ball_row(striker="One ball repeated")] * 70
    by_cluster = cluster_styles(make_df(spark, rows, schemas.BALL_ROWS)).groupBy(
        "cluster"
    )
    members_df = by_cluster.agg(F.sort_array(F.collect_list("striker"))).drop("cluster")
    assert_rows(members_df, [([f"{runs} a", f"{runs} b"],) for runs in scores])
