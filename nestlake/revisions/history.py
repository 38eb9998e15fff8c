"""Version history (SCD Type 2) of each match's landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import matches
from nestlake.operators.ordered import with_running_aggregates
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import match_json, tables
from nestlake.workspace import stage


def build_history(files: DataFrame) -> DataFrame:
    """Return one row per match version, with a validity interval based on arrival time.

    Each readable file starts a new version unless it duplicates the previous file. Files are compared
    by SHA-256 digest to avoid shuffling their content. A version is ``stale`` if an earlier one had a
    higher revision.
    """
    parsed = match_json.parse_files(files.withColumn("digest", F.sha2("content", 256)))
    file_metadata = match_json.readable(parsed).select(
        "match_id",
        "modified_at",
        "file_path",
        "digest",
        matches.revision().alias("revision"),
    )
    numbered = with_running_aggregates(
        stage(file_metadata),
        ["match_id"],
        ["modified_at", "file_path"],
        maxima={"highest": "revision"},
        runs_of="digest",
    )
    versions = numbered.groupBy(
        "match_id", F.col("run_no").cast("int").alias("version_no")
    ).agg(
        F.min_by("file_path", "position").alias("file_path"),
        F.min("revision").alias("revision"),
        F.min("modified_at").alias("valid_from"),
        F.bool_or(F.col("highest") > F.col("revision")).alias("stale"),
    )
    next_versions = versions.select(
        "match_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, ["match_id", "version_no"], "left").select(
        "match_id",
        "version_no",
        "file_path",
        "revision",
        "valid_from",
        "valid_to",
        "stale",
    )


def match_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history table for the landed match files."""
    history = build_history(tables.read_match_files(spark, data_dir))
    return overwrite_folder(history, Lake(spark, out_dir).folder("revision_history"))
