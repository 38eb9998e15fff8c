"""Tests for shuffle volume and deduplication when consolidating balls."""

from nestlake.sources import schemas
from nestlake.warehouse.consolidation import consolidate
from tests.support.builders import ball_row, delivery, document, make_df, innings
from tests.support.compare import assert_rows
from tests.support.traffic import capture_io_metrics


def run_consolidation(spark, matches: list[tuple], csv_rows: list[dict]):
    docs_df = make_df(
        spark,
        [
            {"match_id": key, **document(match_innings)}
            for key, match_innings in matches
        ],
        schemas.MATCH_DOCS,
    )
    return consolidate(
        docs_df,
        make_df(spark, csv_rows, schemas.BALL_ROWS),
        make_df(spark, [], schemas.BALL_FEED),
    )


def test_does_not_shuffle_balls_of_match_archived_once(spark):
    long_innings = innings(*[[delivery(1)] * 6] * 100)
    with capture_io_metrics(spark) as io_metrics:
        balls = run_consolidation(
            spark, [("1", long_innings)], [ball_row(ball="0.7"), ball_row(ball="100.1")]
        ).collect()
    assert sorted(ball.source for ball in balls) == ["archive"] * 600 + ["csv"]
    assert io_metrics["shuffled_rows"] < 200


def test_deduplicates_balls_of_match_archived_twice(spark):
    matches = [
        ("1", innings([delivery(4)])),
        ("1", innings([delivery(1), delivery(6)])),
        (None, innings([delivery()])),
    ]
    balls_df = run_consolidation(spark, matches, [])
    assert_rows(
        balls_df.select("match_id", "ball_no", "runs_batter"),
        [("1", 1, 1), ("1", 2, 6)],
    )
