"""Expected remaining runs for each first-innings state, used to set targets in rain-affected matches."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import matches
from nestlake.sources import grains, tables

_STATE_SCHEMA = "overs_limit bigint, overs_done int, wickets_down int, observations bigint, expected_runs double"


def extract_first_innings(docs: DataFrame) -> DataFrame:
    """Return the first innings of completed limited-overs matches, with ``overs_limit`` and ``season``."""
    limited_overs_docs = docs.where(
        F.col("info.overs").isNotNull() & matches.is_completed()
    )
    innings = grains.innings_rows(
        limited_overs_docs,
        F.col("info.overs").alias("overs_limit"),
        matches.season().alias("season"),
    )
    return innings.where(F.col("innings_no") == 1)


def compute_expected_runs(docs: DataFrame) -> DataFrame:
    """Compute the expected remaining runs for each observed (overs limit, overs done, wickets down) state.

    A state's value is the mean of the runs scored in the next over plus the value of the resulting state.
    Spark aggregates all overs to one row per state transition. The number of transitions depends on the
    innings length, not on the number of matches, so each overs limit is then solved in a single task.
    """
    overs = grains.scored_overs(
        extract_first_innings(docs).withColumn("over_count", F.array_size("overs"))
    )
    transitions = overs.groupBy(
        "overs_limit",
        (F.col("over_pos") - 1).alias("overs_done"),
        F.col("wickets_before").alias("wickets_down"),
        F.when(F.col("over_pos") < F.col("over_count"), F.col("wickets_down")).alias(
            "wickets_next"
        ),
    ).agg(F.count("*").alias("observations"), F.sum("runs").alias("runs"))
    return transitions.groupBy("overs_limit").applyInPandas(
        _run_backward_induction, _STATE_SCHEMA
    )


def expected_runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of expected remaining runs for every first-innings state."""
    return compute_expected_runs(
        tables.match_docs(spark, data_dir, grains.SCORE_FIELDS)
    )


def _run_backward_induction(moves: pd.DataFrame) -> pd.DataFrame:
    """Compute state values from the transitions of one overs limit, from the last over to the first."""
    results = []
    next_state_values = pd.Series(dtype=float)
    for _, transitions in reversed(list(moves.groupby("overs_done"))):
        future_runs = transitions["wickets_next"].map(next_state_values).fillna(0.0)
        transition_values = transitions.assign(
            worth=transitions["runs"] + transitions["observations"] * future_runs
        )
        by_state = transition_values.groupby(
            ["overs_limit", "overs_done", "wickets_down"], as_index=False
        )
        states = by_state[["observations", "worth"]].sum()
        states["expected_runs"] = states.pop("worth") / states["observations"]
        next_state_values = states.set_index("wickets_down")["expected_runs"]
        results.append(states)
    return pd.concat(results)
