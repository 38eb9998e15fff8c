"""Delivery-level diff between a landed file and the archived version of its match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.paths import file_stem
from nestlake.operators.flatten import explode_with_position
from nestlake.operators.joins import bloom_semi_join, salted_join
from nestlake.sources import match_json, tables

COMPARED_FIELDS = ("batter", "bowler", "runs.total")

# Each row in this join is a whole file, so a few hundred rows are enough to make a match a hot key.
_FILES_PER_SHARD = 200


def diff_deliveries(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per readable file and position where a delivery was added, removed or changed.

    Each side is pre-filtered to the other's match ids, and only matched files are parsed.
    The two versions are then zipped within the row, which avoids shuffling individual deliveries.
    """
    keyed_files = files.withColumn("match_id", file_stem(F.col("file_path")))
    revised = bloom_semi_join(keyed_files, "match_id", docs)
    archived = bloom_semi_join(docs, "match_id", keyed_files).select(
        "match_id", _extract_compared_values(F.col("innings")).alias("old")
    )
    # Parquet file sizes understate both sides, so force a sort-merge join to prevent an automatic broadcast.
    archived = archived.hint("shuffle_merge")
    matched_files = salted_join(
        revised,
        archived,
        ["match_id"],
        spread_by=["file_path"],
        rows_per_shard=_FILES_PER_SHARD,
    )
    pairs = match_json.readable(match_json.parse_files(matched_files)).select(
        "file_path",
        "match_id",
        F.struct("old", _extract_compared_values(F.col("innings")).alias("new")).alias(
            "pair"
        ),
    )
    for position_column in ("innings_no", "over_pos", "ball_no"):
        zipped = F.arrays_zip(
            *(
                F.coalesce(f"pair.{side}", F.array()).alias(side)
                for side in ("old", "new")
            )
        )
        pairs = (
            explode_with_position(pairs, zipped, position_column, "inner")
            .drop("pair")
            .withColumnRenamed("inner", "pair")
        )

    old, new = F.col("pair.old"), F.col("pair.new")
    output_fields = [
        (side, field)
        for field in ("batter", "bowler", "runs")
        for side in ("old", "new")
    ]
    return pairs.filter(~old.eqNullSafe(new)).select(
        "file_path",
        "match_id",
        "innings_no",
        "over_pos",
        "ball_no",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        *(
            F.col(f"pair.{side}.{field}").alias(f"{side}_{field}")
            for side, field in output_fields
        ),
    )


def match_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which deliveries each landed file adds, removes or changes compared with the archive."""
    return diff_deliveries(
        tables.match_docs(spark, data_dir, COMPARED_FIELDS),
        tables.read_match_files(spark, data_dir),
    )


def _extract_compared_values(innings: Column) -> Column:
    """Extract each delivery's compared fields as a non-null struct, in arrays nested by innings and over."""

    def extract_fields(delivery: Column) -> Column:
        players = (delivery[role].alias(role) for role in ("batter", "bowler"))
        return F.struct(*players, delivery["runs"]["total"].alias("runs"))

    return F.transform(
        innings["overs"],
        lambda overs: F.transform(
            overs["deliveries"],
            lambda deliveries: F.transform(deliveries, extract_fields),
        ),
    )
