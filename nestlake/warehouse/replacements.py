"""The replacement table, which records the substitutions omitted from the silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.operators.flatten import explode_with_position
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import grains, tables


def build_replacements(docs: DataFrame) -> DataFrame:
    """Return one row per substitution, numbered within the delivery at which it was made."""
    deliveries = grains.delivery_rows(grains.innings_rows(docs))
    return explode_with_position(
        deliveries, F.col("delivery.replacements.role"), "replacement_no", "change"
    ).select(
        "match_id",
        "innings_no",
        "delivery_no",
        "replacement_no",
        "over",
        "ball_no",
        F.col("change.in").alias("player_in"),
        F.col("change.out").alias("player_out"),
        "change.reason",
    )


def player_replacements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the replacement table, with each substitution's incoming and outgoing players, delivery and reason."""
    docs = tables.match_docs(spark, data_dir, ["replacements"])
    return overwrite_folder(
        build_replacements(docs), Lake(spark, out_dir).folder("replacements")
    )
