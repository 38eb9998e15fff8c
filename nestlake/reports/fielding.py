"""Fielding statistics per player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, matches, scoring
from nestlake.sources import tables

FIELDING_FIELDS = ("bowler", "wickets.kind", "wickets.fielders")

# Maps each output column to the dismissal kinds it counts.
FIELDING_COLUMNS = {
    "catches": ("caught", "caught and bowled"),
    "stumpings": ("stumped",),
    "run_outs": ("run out",),
}


def count_fielding(docs_df: DataFrame) -> DataFrame:
    """Count catches, stumpings and run-outs per season and fielder.

    A dismissal counts once for each fielder listed. A caught and bowled is credited to the bowler.
    """
    balls_df = docs_df.withColumn("season", matches.season()).select(
        "season", F.inline(scoring.flatten_match_deliveries(F.col("innings")))
    )
    kind = F.col("kind")
    fielders = F.when(kind == "caught and bowled", F.array("bowler")).otherwise(
        F.col("fielders.name")
    )
    return (
        balls_df.select("season", "bowler", F.inline("wickets"))
        .filter(
            kind.isin(
                [
                    kind_name
                    for kinds in FIELDING_COLUMNS.values()
                    for kind_name in kinds
                ]
            )
        )
        .select(
            "season",
            kind,
            F.explode(arrays.distinct_non_null(fielders)).alias("fielder"),
        )
        .groupBy("season", "fielder")
        .agg(
            *(
                F.count_if(kind.isin(*kinds)).alias(name)
                for name, kinds in FIELDING_COLUMNS.items()
            ),
            F.count("*").alias("dismissals"),
        )
    )


def fielding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's catches, stumpings and run-outs per season."""
    return count_fielding(tables.match_docs(spark, data_dir, FIELDING_FIELDS))
