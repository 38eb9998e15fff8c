"""Rebuild nested innings documents from flat CSV rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.text import is_full_match, parse_int
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import ball_csv, tables


def nest_innings(df: DataFrame) -> DataFrame:
    """Build one document per match and innings, with overs and deliveries in ascending order.

    Rows are deduplicated before they are collected, so each group holds only the distinct rows of one
    innings and is no larger than the output document.
    """
    over, ball_no = ball_csv.parse_ball_label(F.col("ball"))
    has_valid_keys = (
        F.col("match_id").isNotNull()
        & is_full_match(F.col("innings"), "[0-9]{1,9}")
        & over.isNotNull()
    )
    delivery = F.struct(
        ball_no.alias("ball_no"),
        F.col("striker").alias("batter"),
        "bowler",
        parse_int(F.col("runs_off_bat")).alias("runs"),
    )
    balls_df = df.filter(has_valid_keys).distinct()
    parsed_df = balls_df.withColumns(
        {
            "innings_no": F.col("innings").try_cast("int"),
            "over": over,
            "delivery": delivery,
        }
    )
    # Partial aggregation does not shrink collect_list data, so shuffle once by innings for both aggregations.
    overs_df = (
        parsed_df.repartition("match_id", "innings_no")
        .groupBy("match_id", "innings_no", "over")
        .agg(
            F.min("batting_team").alias("team"),
            F.sort_array(F.collect_list("delivery")).alias("deliveries"),
        )
    )
    return overs_df.groupBy("match_id", "innings_no").agg(
        F.min("team").alias("team"),
        F.sort_array(F.collect_list(F.struct("over", "deliveries"))).alias("overs"),
    )


def ball_rows_to_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Nest the CSV rows into innings documents, export them as JSON and read them back."""
    docs_df = nest_innings(tables.ball_rows(spark, data_dir))
    return overwrite_folder(
        docs_df, Lake(spark, out_dir).folder("innings_json"), file_format="json"
    )
