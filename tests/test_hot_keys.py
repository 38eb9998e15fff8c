"""Tests that joins and running aggregates stay correct and balanced across partitions under key skew."""

import itertools
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.operators.joins import (
    bloom_semi_join,
    fan_out_join,
    reusable_bucketed_join,
    salted_join,
)
from nestlake.operators.ordered import with_preceding_count, with_running_aggregates
from nestlake.operators.partitioning import task_count
from nestlake.session import session_settings
from tests.support.builders import make_df
from tests.support.compare import assert_rows

KEYS = ("hot",) * 12 + ("a", "b", "z", None)
NAMES = [("hot", "Hot"), ("hot", "Hotter"), ("a", "A"), ("unused", "U"), (None, "Null")]


@pytest.fixture(autouse=True)
def as_on_large_data(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def facts() -> list[tuple]:
    rng = random.Random(1)
    # The value is constant for hundreds of rows in the middle, so one run spans several partitions.
    return [
        (rng.choice(KEYS), at, 1 if 150 < at < 450 else rng.choice((None, 1, 1, 5, at)))
        for at in range(600)
    ]


@pytest.fixture
def left(spark, facts) -> DataFrame:
    return make_df(spark, facts, "key string, at int, value bigint")


@pytest.fixture
def right(spark) -> DataFrame:
    return make_df(spark, NAMES, "key string, name string")


def reference_join(facts: list[tuple], unmatched: list) -> list[tuple]:
    return [
        (*fact, name)
        for fact in facts
        for name in [n for key, n in NAMES if key and key == fact[0]] or unmatched
    ]


def max_partition_share(df: DataFrame) -> float:
    partition_ids = [
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize(("how", "unmatched"), [("inner", []), ("left", [None])])
def test_salted_join(left, right, facts, how, unmatched):
    joined_df = salted_join(left, right, ["key"], how, rows_per_shard=10)
    assert_rows(joined_df, reference_join(facts, unmatched))
    assert (
        max_partition_share(joined_df)
        < 0.35
        < max_partition_share(left.join(right, "key", how))
    )


def test_fan_out_join(left, right, facts):
    joined_df = fan_out_join(left, right, ["key"], rows_per_shard=10)
    assert_rows(joined_df, reference_join(facts, []))
    assert max_partition_share(joined_df) < 0.35


def test_reusable_bucketed_join_drops_its_table_on_exit(spark, left, right, facts):
    with reusable_bucketed_join(left, ["key"], rows_per_shard=10) as join_to:
        assert_rows(join_to(right), reference_join(facts, []))
        assert max_partition_share(join_to(right)) < 0.35
    assert not spark.catalog.listTables()


def test_running_aggregates_carry_across_partitions(left, facts):
    expected = []
    for key in set(KEYS):
        group = [fact for fact in facts if fact[0] == key]
        for position, fact in enumerate(group, start=1):
            values = [value for _, _, value in group[:position]]
            non_null_values = [value for value in values if value is not None]
            run_count = len(list(itertools.groupby(values)))
            expected.append(
                (
                    *fact,
                    position,
                    sum(non_null_values),
                    run_count,
                    max(non_null_values, default=None),
                )
            )
    result_df = with_running_aggregates(
        left,
        ["key"],
        ["at"],
        sums={"total": "value"},
        maxima={"peak": "value"},
        runs_of="value",
    )
    assert_rows(
        result_df.select("key", "at", "value", "position", "total", "run_no", "peak"),
        expected,
    )
    assert max_partition_share(result_df) < 0.2


def test_preceding_count_excludes_ties(left, facts):
    def count_preceding(key: str | None, value: int | None) -> int | None:
        if key is None or value is None:
            return None
        return sum(
            row_key == key and row_value is not None and row_value < value
            for row_key, _, row_value in facts
        )

    result_df = with_preceding_count(left, ["key"], ["value"], "ahead")
    assert_rows(
        result_df,
        [(key, at, value, count_preceding(key, value)) for key, at, value in facts],
    )


@pytest.mark.parametrize(
    ("master", "cores", "tasks"),
    [("local[8]", 8, 8), ("yarn", 8, 200), ("yarn", 4000, 4000)],
)
def test_task_count_scales_with_local_or_cluster_parallelism(master, cores, tasks):
    context = SimpleNamespace(master=master, defaultParallelism=cores)
    assert (
        task_count(
            SimpleNamespace(
                conf={"spark.sql.shuffle.partitions": "200"}, sparkContext=context
            )
        )
        == tasks
    )


def test_salted_join_splits_hundreds_of_hot_keys(spark):
    hot_keys_df = spark.range(300 * 64).selectExpr("id % 300 AS key", "id")
    joined_df = salted_join(
        hot_keys_df, spark.range(300).toDF("key"), ["key"], rows_per_shard=4
    )
    stats_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.count_distinct("task"), F.count("*"))
    )
    assert [
        (num_partitions > 1, num_rows)
        for _, num_partitions, num_rows in stats_df.collect()
    ] == [(True, 64)] * 300


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    # Six keys per word matches the load of a full-size Bloom filter with 50 million keys.
    monkeypatch.setattr("nestlake.operators.joins._FILTER_WORDS", 1024)
    num_keys = 6 * 1024
    filtered_df = bloom_semi_join(
        spark.range(num_keys + 100_000), "id", spark.range(num_keys)
    )
    assert filtered_df.columns == ["id"]
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < num_keys), F.count_if(F.col("id") >= num_keys)
    ).first()
    assert true_positives == num_keys and false_positives < 100_000 / 50
