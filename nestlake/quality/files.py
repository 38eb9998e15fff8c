"""List the files in a landing folder and check that they are readable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, paths, scoring
from nestlake.sinks.lake import Lake
from nestlake.sources import landing, match_json


def describe_files(spark: SparkSession, source: str) -> DataFrame:
    """List every file under ``source`` with its folder, match ID (from the file name), extension and size."""
    path = F.col("file_path")
    return landing.list_files(spark, source).select(
        path,
        paths.folder_of(path).alias("folder"),
        paths.file_stem(path).alias("match_id"),
        paths.file_extension(path).alias("extension"),
        "size_bytes",
    )


def check_files(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Return each file's parse status and innings and delivery counts, and quarantine unreadable files."""
    innings = F.col("document.innings")
    arrays_to_count = {
        "innings_count": innings,
        "delivery_count": scoring.flatten_match_deliveries(innings),
    }
    is_ok = F.col("status") == "ok"
    file_stats_df = match_json.parse_files(landing.read_files(spark, source)).select(
        "file_path",
        "match_id",
        "status",
        "content",
        "document.meta.revision",
        *(
            F.when(is_ok, arrays.length(items)).cast("bigint").alias(name)
            for name, items in arrays_to_count.items()
        ),
    )
    return match_json.set_aside_unreadable(file_stats_df, quarantine).drop("content")


def file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all files under the landing folder with their sizes and match IDs."""
    return describe_files(spark, landing.restore_match_files(spark, data_dir))


def match_file_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read every landed file with the declared schema, and quarantine unreadable files."""
    source = landing.restore_match_files(spark, data_dir)
    return check_files(spark, source, Lake(spark, out_dir).quarantine("match_files"))
