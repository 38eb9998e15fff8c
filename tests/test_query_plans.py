"""Tests for the physical plan properties that job performance depends on at scale."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake import workspace
from nestlake.careers.links import build_link_grid
from nestlake.jobs import JOBS
from nestlake.operators.similarity import find_similar_sets
from nestlake.reshaping.splitting import read_pruned_splits
from nestlake.sources import ball_csv, schemas, tables
from nestlake.warehouse.deliveries import build_deliveries
from tests.support.compare import get_physical_plan

# Maximum number of shuffles allowed in each job's plan.
EXPECTED_SHUFFLES = {
    "batting_scorecard": 0,
    "flatten_fanout_audit": 0,
    "flatten_nested_table": 0,
    "innings_totals": 0,
    "match_result_audit": 0,
    "over_progression": 0,
    "partnerships": 0,
    "powerplay_scoring": 0,
    "approx_score_quantiles": 1,
    "bowler_wicket_streaks": 1,
    "bowling_scorecard": 1,
    "fielding_records": 1,
    "head_to_head": 1,
    "venue_toss_results": 1,
    "ball_csv_profile": 2,
    "career_batting_from_balls": 2,
    "dismissal_pivot": 2,
    "season_leaders": 3,
}


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def staged(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame staged during the test, since staging cuts its lineage from the result's plan."""
    staged_dfs = []
    write_and_read = workspace._write_and_read

    def spy_write_and_read(spark, df, path):
        staged_dfs.append(df)
        return write_and_read(spark, df, path)

    monkeypatch.setattr(workspace, "_write_and_read", spy_write_and_read)
    return staged_dfs


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_reports_have_no_python_udfs_joins_or_extra_shuffles(spark, tiny_dir, name):
    plan_nodes = operators(get_physical_plan(JOBS[name](spark, tiny_dir)))
    assert (
        "Scan" in plan_nodes and plan_nodes.count("Exchange") <= EXPECTED_SHUFFLES[name]
    )
    assert not [
        node
        for node in plan_nodes
        if re.search("Python|Arrow|Pandas|Join|Cartesian", node)
    ]


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("head_to_head", "innings|players"),
        ("match_result_audit", "players|bowler"),
        ("over_progression", "info|bowler|extras|fielders"),
    ],
)
def test_unused_nested_fields_are_pruned(spark, tiny_dir, name, unread):
    (schema,) = re.findall(
        "ReadSchema: (.*)", get_physical_plan(JOBS[name](spark, tiny_dir))
    )
    assert not re.search(unread, schema)


def test_build_deliveries_adds_match_details_without_shuffle(spark, tiny_dir):
    assert "Exchange" not in operators(
        get_physical_plan(build_deliveries(tables.match_docs(spark, tiny_dir)))
    )


def test_season_leaders_applies_partial_rank_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"rank\(.*\), 10, Partial",
        get_physical_plan(JOBS["season_leaders"](spark, tiny_dir)),
    )


def test_each_split_table_reads_only_its_own_fields(spark, tiny_dir):
    splits = read_pruned_splits(
        partial(tables.read, spark, tiny_dir, "match_docs"),
        schemas.MATCH_DOCS,
        ["match_id"],
        "m",
    )
    read_schemas = {
        name: "".join(re.findall("ReadSchema: (.*)", get_physical_plan(df)))
        for name, df in splits.items()
    }
    assert [name for name, schema in read_schemas.items() if "bowler" in schema] == [
        "innings_overs_deliveries"
    ]


def test_csv_deduplication_does_not_shuffle_unused_columns(spark, tiny_dir):
    plan = get_physical_plan(
        ball_csv.clean_balls(
            tables.ball_rows(spark, tiny_dir), "striker", "runs_off_bat"
        )
    )
    (shuffle_input,) = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_input.startswith("[4]")


def test_revision_diff_filters_both_sides_before_shuffle(spark, tiny_dir):
    plan_nodes = operators(
        get_physical_plan(JOBS["match_revision_diff"](spark, tiny_dir))
    )
    assert [node for node in plan_nodes if "Join" in node] == [
        "BroadcastHashJoin",
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]


def test_lsh_candidates_are_unique_across_bands_without_aggregation(spark, staged):
    items = F.sort_array(
        F.transform(F.sequence("id", F.col("id") + 199), lambda item: F.xxhash64(item))
    )
    assert (
        find_similar_sets(
            spark.range(5).select("id", items.alias("items")), 0.8
        ).count()
        == 10
    )
    (candidates_df,) = (df for df in staged if df.columns == ["digest_a", "digest_b"])
    assert candidates_df.count() == 10
    assert not [
        node
        for node in operators(get_physical_plan(candidates_df))
        if "Aggregate" in node
    ]


def test_link_grid_with_few_stat_types_avoids_shuffle(spark, staged):
    plan = get_physical_plan(
        build_link_grid(
            spark.createDataFrame([("batting",), ("bowling",)], "stat_type string"),
            3,
            1000,
        )
    )
    assert [df.columns for df in staged] == [["stat_type"]]
    assert [node for node in operators(plan) if "Join" in node] == ["BroadcastHashJoin"]
    assert not re.search("(hash|range)partitioning", plan)
