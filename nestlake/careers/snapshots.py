"""Upsert fetched snapshots to maintain the latest record per player and format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.careers.lists import parse_batting_rows, format_id
from nestlake.functions.text import parse_bigint
from nestlake.operators.latest import latest_per_key
from nestlake.sinks.lake import Lake
from nestlake.sinks.merging import MergeTable
from nestlake.sources import tables
from nestlake.workspace import stage_temporarily

CAREER_KEY = ("format_id", "player", "nationality")

_CAREER_SCHEMA = (
    "format_id int, player string, nationality string, span string, matches bigint, runs bigint, high_score bigint, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, page_id bigint, row_no int"
)


class CareerTable:
    """Table of the latest batting statistics for each player, stored at ``path``.

    Each row records its source fetch, so merges are idempotent and order-independent.
    Players missing from later fetches are retained.
    """

    def __init__(self, spark: SparkSession, path: str, period_days: int = 30):
        self._spark = spark
        self._table = MergeTable(
            spark,
            path,
            StructType.fromDDL(_CAREER_SCHEMA),
            CAREER_KEY,
            "last_seen",
            period_days,
        )

    def merge(self, pages: DataFrame) -> None:
        updates = parse_batting_rows(pages).select(
            format_id().alias("format_id"),
            F.trim("Player").alias("player"),
            F.col("Nationality").alias("nationality"),
            F.col("Span").alias("span"),
            parse_bigint(F.col("Mat")).alias("matches"),
            parse_bigint(F.col("Runs")).alias("runs"),
            F.col("HS").alias("high_score"),
            F.col("fetched_at").alias("first_seen"),
            F.col("fetched_at").alias("last_seen"),
            "page_id",
            "row_no",
        )
        with stage_temporarily(
            self._spark, updates.dropna(subset=["format_id", "player"])
        ) as staged_updates:
            self._table.merge(staged_updates, _get_latest_records)

    def read(self) -> DataFrame:
        return self._table.read().drop("page_id", "row_no")


def career_snapshot_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the batting lists in two chronological batches, keeping one row per player and format."""
    careers = CareerTable(spark, Lake(spark, out_dir).folder("careers"))
    pages = tables.read_stat_pages(spark, data_dir)
    (median_fetched_at,) = pages.agg(
        F.percentile_approx("fetched_at", 0.5).cast("string")
    ).first()
    is_after_median = F.col("fetched_at") > F.lit(median_fetched_at).cast(
        "timestamp_ntz"
    )
    careers.merge(pages.filter(~is_after_median))
    careers.merge(pages.filter(is_after_median))
    return careers.read()


def _get_latest_records(sightings: DataFrame) -> DataFrame:
    order_by = ["last_seen", "page_id", -F.col("row_no")]
    return latest_per_key(
        sightings, CAREER_KEY, order_by, merged={"first_seen": F.min("first_seen")}
    )
