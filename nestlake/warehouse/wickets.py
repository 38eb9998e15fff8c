"""The wicket fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, scoring
from nestlake.operators.flatten import explode_with_position
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import grains, tables

WICKET_FIELDS = ("bowler", "runs.total", "wickets")


def build_wickets(docs: DataFrame) -> DataFrame:
    """Return one row per wicket entry, numbered within its innings, with the ``score`` after its delivery."""

    def count_wicket_entries(deliveries: Column) -> Column:
        return arrays.length(scoring.wicket_entries(deliveries))

    overs = grains.over_rows(
        grains.innings_rows(docs), runs=scoring.sum_runs, entries=count_wicket_entries
    )
    balls = explode_with_position(
        overs.filter(F.col("entries") > 0), F.col("deliveries"), "ball_no", "delivery"
    )
    wickets = explode_with_position(
        balls, F.col("delivery.wickets"), "entry_no", "wicket"
    )
    prior_entries_in_over = count_wicket_entries(
        F.slice("deliveries", 1, F.col("ball_no") - 1)
    )
    return wickets.select(
        "match_id",
        "innings_no",
        (F.col("entries_before") + prior_entries_in_over + F.col("entry_no"))
        .cast("int")
        .alias("wicket_no"),
        "over",
        "ball_no",
        "wicket.kind",
        "wicket.player_out",
        "delivery.bowler",
        F.coalesce(F.array_compact("wicket.fielders.name"), F.array()).alias(
            "fielders"
        ),
        (
            F.col("runs_before")
            + scoring.sum_runs(F.slice("deliveries", 1, F.col("ball_no")))
        ).alias("score"),
    )


def wicket_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the wicket table: one row per wicket, with its fielders and the score at which it fell."""
    docs = tables.match_docs(spark, data_dir, WICKET_FIELDS)
    return overwrite_folder(build_wickets(docs), Lake(spark, out_dir).folder("wickets"))
