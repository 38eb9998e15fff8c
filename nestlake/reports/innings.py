"""Innings-level reports. Each is computed within a single match document and needs no shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, scoring
from nestlake.operators.flatten import explode_with_position
from nestlake.operators.partitioning import with_column_evaluated_once
from nestlake.sources import grains, tables

TOTAL_FIELDS = (
    "runs.total",
    "runs.extras",
    "extras.wides",
    "extras.noballs",
    "wickets.kind",
)
PARTNERSHIP_FIELDS = ("batter", "non_striker", *grains.SCORE_FIELDS)


def compute_innings_totals(docs_df: DataFrame) -> DataFrame:
    """Compute runs, extras, wickets, legal balls and run rate per innings.

    ``odd_overs`` counts the overs, excluding the last, that do not have exactly six legal balls.
    """
    deliveries = F.col("deliveries")
    legal_by_over = F.col("legal_by_over")
    runs = F.col("runs")
    innings_df = (
        grains.innings_rows(docs_df)
        .withColumn(
            "legal_by_over", F.transform("overs.deliveries", scoring.count_legal_balls)
        )
        .withColumn("deliveries", scoring.flatten_over_deliveries(F.col("overs")))
        .withColumn("runs", scoring.sum_runs(deliveries))
    )
    completed_over_lengths = F.slice(
        legal_by_over, 1, F.greatest(F.array_size(legal_by_over) - 1, F.lit(0))
    )
    legal_balls = arrays.total(legal_by_over)
    return innings_df.select(
        "match_id",
        "innings_no",
        "team",
        runs,
        arrays.total(deliveries["runs"]["extras"]).alias("extras"),
        scoring.count_wickets(deliveries).alias("wickets"),
        legal_balls.alias("legal_balls"),
        scoring.rate(runs, legal_balls, per=scoring.BALLS_PER_OVER).alias("run_rate"),
        arrays.count_where(
            completed_over_lengths, lambda balls: balls != scoring.BALLS_PER_OVER
        ).alias("odd_overs"),
    )


def compute_over_progression(docs_df: DataFrame) -> DataFrame:
    """Return one row per over with the cumulative score, runs in the last five overs and runs still needed."""
    runs_to_target = F.col("target.runs") - F.col("score")
    score_five_overs_ago = scoring.zero_if_null(
        F.get("runs_by_over", F.col("over_pos") - 5)
    )
    return grains.scored_overs(grains.innings_rows(docs_df)).select(
        "match_id",
        "innings_no",
        "over_pos",
        "over",
        "runs",
        "wickets",
        "score",
        "wickets_down",
        (F.col("score") - score_five_overs_ago).alias("runs_last_5"),
        F.when(runs_to_target < 0, 0).otherwise(runs_to_target).alias("runs_needed"),
    )


def compute_partnerships(docs_df: DataFrame) -> DataFrame:
    """Return one row per partnership, which ends at any wicket entry or at the last delivery of the innings."""
    innings_df = with_column_evaluated_once(
        grains.innings_rows(docs_df),
        "played",
        scoring.flatten_over_deliveries(F.col("overs")),
    )
    deliveries = F.col("played")

    def has_wicket(delivery: Column) -> Column:
        return arrays.length(delivery["wickets"]) > 0

    def get_end_position(delivery: Column, index: Column) -> Column:
        return F.when(
            has_wicket(delivery) | (index + 1 == F.array_size(deliveries)), index + 1
        )

    def slice_partnership(end: Column, index: Column) -> Column:
        previous_end = scoring.zero_if_null(F.get("ends", index - 1))
        return F.slice(deliveries, previous_end + 1, end - previous_end)

    with_ends_df = with_column_evaluated_once(
        innings_df, "ends", F.array_compact(F.transform(deliveries, get_end_position))
    )
    partnerships_df = explode_with_position(
        with_ends_df, F.transform("ends", slice_partnership), "stand_no", "stand"
    )
    first_delivery = F.get("stand", 0)
    batters = arrays.sorted_distinct(
        F.array(first_delivery["batter"], first_delivery["non_striker"])
    )
    return partnerships_df.select(
        "match_id",
        "innings_no",
        "stand_no",
        F.get(batters, 0).alias("batter_a"),
        F.get(batters, 1).alias("batter_b"),
        F.array_size("stand").cast("bigint").alias("deliveries"),
        scoring.sum_runs(F.col("stand")).alias("runs"),
        (~has_wicket(F.element_at("stand", -1))).alias("unbroken"),
    )


def score_powerplays(docs_df: DataFrame) -> DataFrame:
    """Count the deliveries, runs and wickets within the inclusive bounds of each powerplay.

    A bound such as 5.6 is the sixth delivery of over 5. Each over is sliced to the deliveries in range.
    """

    def parse_bound(bound: Column) -> tuple[Column, Column]:
        tenths = F.round(bound * 10).try_cast("bigint")
        return F.floor(tenths / 10), F.pmod(tenths, F.lit(10)).cast("int")

    def with_deliveries(powerplay: Column) -> Column:
        (first_over, first_ball), (last_over, last_ball) = map(
            parse_bound, (powerplay["from"], powerplay["to"])
        )

        def slice_over(over: Column) -> Column:
            start = F.when(
                over["over"] == first_over, F.greatest(first_ball, F.lit(1))
            ).otherwise(1)
            stop = F.when(over["over"] == last_over, last_ball).otherwise(
                F.array_size(over["deliveries"])
            )
            return F.slice(
                over["deliveries"], start, F.greatest(stop - start + 1, F.lit(0))
            )

        overs = F.filter(
            "overs", lambda over: over["over"].between(first_over, last_over)
        )
        deliveries = arrays.flatten_arrays(F.transform(overs, slice_over))
        return F.struct(powerplay["type"].alias("type"), deliveries.alias("inside"))

    powerplays = F.transform("powerplays", with_deliveries)
    deliveries = F.col("powerplay.inside")
    return explode_with_position(
        grains.innings_rows(docs_df), powerplays, "powerplay_no", "powerplay"
    ).select(
        "match_id",
        "innings_no",
        "powerplay_no",
        F.col("powerplay.type").alias("powerplay_type"),
        arrays.length(deliveries).cast("bigint").alias("deliveries"),
        scoring.sum_runs(deliveries).alias("runs"),
        scoring.count_wickets(deliveries).alias("wickets"),
    )


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the score, wickets, run rate and number of irregular-length overs per innings."""
    return compute_innings_totals(tables.match_docs(spark, data_dir, TOTAL_FIELDS))


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative score, wickets and runs needed after each over of every innings."""
    return compute_over_progression(
        tables.match_docs(spark, data_dir, grains.SCORE_FIELDS)
    )


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every innings into partnerships, with their batters and runs."""
    return compute_partnerships(tables.match_docs(spark, data_dir, PARTNERSHIP_FIELDS))


def powerplay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the runs and wickets in each powerplay."""
    return score_powerplays(tables.match_docs(spark, data_dir, grains.SCORE_FIELDS))
