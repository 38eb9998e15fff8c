"""Readers for the five raw tables, each stored in the data directory as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nestlake.operators.partitioning import repartition_across_cores
from nestlake.sources import schemas

TABLE_NAMES = ("match_docs", "match_files", "ball_rows", "ball_feed", "stat_pages")


def match_docs(
    spark: SparkSession, data_dir: str, delivery_fields: Sequence[str] | None = None
) -> DataFrame:
    """Read the archive: one nested document per match, with deliveries pruned to ``delivery_fields`` if given."""
    return read(spark, data_dir, "match_docs", schemas.archive_schema(delivery_fields))


def read_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of landing files: one row per file, with its full content."""
    return repartition_across_cores(
        read(spark, data_dir, "match_files", schemas.MATCH_FILES), "file_path"
    )


def ball_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the ball-by-ball CSV export: one row per delivery, with all columns as strings."""
    return read(spark, data_dir, "ball_rows", schemas.BALL_ROWS)


def ball_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded live scoring messages."""
    return read(spark, data_dir, "ball_feed", schemas.BALL_FEED)


def read_stat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scraped career statistics pages: one row per fetch."""
    return repartition_across_cores(
        read(spark, data_dir, "stat_pages", schemas.STAT_PAGES), "page_id"
    )


def read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, loading only the fields in ``schema``."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
