"""Check that approximate aggregates stay within their error bounds."""

import pytest

from nestlake.crosscheck import load_sql
from nestlake.reports.estimates import (
    QUANTILES,
    approx_distinct_matchups,
    approx_score_quantiles,
    estimate_matchups,
    find_frequent_strikers,
    sketch_matchups,
)
from nestlake.sources import schemas
from tests.support.builders import ball_row, make_df
from tests.support.compare import assert_rows, connect

EXACT_MATCHUPS_SQL = """
SELECT season, count(*), count(DISTINCT (striker, bowler))
FROM ball_rows
WHERE season IS NOT NULL AND striker IS NOT NULL AND bowler IS NOT NULL AND match_id IS DISTINCT FROM 'match_id'
GROUP BY ROLLUP (season)
"""

ALL_SCORES_SQL = f"""
WITH overs AS (
    SELECT match_id, innings_no, generate_subscripts(overs, 1) AS over_pos,
        unnest([coalesce(list_sum([d.runs.total FOR d IN o.deliveries]), 0) FOR o IN overs]) AS runs
    FROM ({load_sql("doc_innings")})
    WHERE super_over IS NOT TRUE
)
SELECT info.match_type, over_pos, list(score)
FROM (SELECT *, sum(runs) OVER (PARTITION BY match_id, innings_no ORDER BY over_pos) AS score FROM overs)
JOIN match_docs USING (match_id)
WHERE info.match_type IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_matchups(spark, data_dir):
    with connect(data_dir) as conn:
        exact = conn.sql(EXACT_MATCHUPS_SQL).fetchall()
    actual = {
        row.season: (row.deliveries, row.matchups)
        for row in approx_distinct_matchups(spark, data_dir).collect()
    }
    assert actual == {
        season: (rows, pytest.approx(pairs, rel=0.05, abs=2))
        for season, rows, pairs in exact
    }


def test_merges_sketches_across_batches(spark):
    batches = [
        [ball_row(), ball_row(striker="Bea", bowler="Ann")],
        [ball_row(), ball_row(season="2016")],
    ]
    first_df, second_df = (
        sketch_matchups(make_df(spark, batch, schemas.BALL_ROWS)) for batch in batches
    )
    expected = [("season", "2015", 3, 2), ("season", "2016", 1, 1), ("all", None, 4, 2)]
    assert_rows(estimate_matchups(first_df.union(second_df)), expected)


def test_score_quantiles(spark, data_dir):
    with connect(data_dir) as conn:
        groups = {
            (match_type, over): scores
            for match_type, over, scores in conn.sql(ALL_SCORES_SQL).fetchall()
        }
    actual = {
        (row.match_type, row.over_pos): row
        for row in approx_score_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, scores in groups.items():
        assert actual[key].innings == len(scores)
        for name, quantile in QUANTILES.items():
            estimate = actual[key][name]
            assert estimate in scores
            assert (
                sum(score < estimate for score in scores)
                <= (quantile + 0.01) * len(scores) + 1
            )
            assert (
                sum(score <= estimate for score in scores)
                >= (quantile - 0.01) * len(scores) - 1
            )


def test_finds_frequent_strikers_when_cardinality_exceeds_counter_capacity(spark):
    names = [
        "Often" if i % 20 == 0 else "Seldom" if i % 100 == 1 else f"Once {i}"
        for i in range(4000)
    ]
    df = make_df(spark, [ball_row(striker=name) for name in names], schemas.BALL_ROWS)
    assert_rows(find_frequent_strikers(df, share=0.05), [("Often", 200, 4000)])
