"""The match dimension table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import dates, matches
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import tables

_PASSTHROUGH_INFO_FIELDS = (
    "match_type",
    "gender",
    "team_type",
    "venue",
    "city",
    "toss.winner",
    "toss.decision",
    "outcome.winner",
    "outcome.result",
    "outcome.by.runs",
    "outcome.by.wickets",
)


def build_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match, with its start and end dates, season, teams, umpires, stage and outcome."""
    return docs.select(
        "match_id",
        matches.match_date().alias("start_date"),
        dates.latest_date(F.col("info.dates")).alias("end_date"),
        matches.season().alias("season"),
        *matches.team_columns(),
        *matches.umpire_columns(),
        F.col("info.event.name").alias("event_name"),
        matches.event_stage().alias("event_stage"),
        *(
            F.col(f"info.{path}").alias(path.replace(".", "_"))
            for path in _PASSTHROUGH_INFO_FIELDS
        ),
    )


def match_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the match table: one row per match, with umpires and teams pivoted into columns."""
    return overwrite_folder(
        build_matches(tables.match_docs(spark, data_dir)),
        Lake(spark, out_dir).folder("matches"),
    )
