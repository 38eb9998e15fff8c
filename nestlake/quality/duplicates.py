"""Exact and near-duplicate detection for matches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, matches
from nestlake.operators.joins import salted_join
from nestlake.operators.similarity import find_similar_sets
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import tables
from nestlake.workspace import stage

COMPARED_FIELDS = ("batter", "bowler", "runs.total")


def find_duplicate_matches(docs_df: DataFrame) -> DataFrame:
    """Return each match with its duplicate group's size and smallest match ID, which is the one to keep.

    Duplicates have identical innings and at least one delivery. They are grouped by a SHA-256
    digest of the innings to avoid shuffling full documents.
    """
    digest = F.when(matches.delivery_count() > 0, F.sha2(F.to_json("innings"), 256))
    fallback_key = F.concat(F.lit("id "), "match_id")
    keyed_df = stage(
        docs_df.select("match_id", F.coalesce(digest, fallback_key).alias("group"))
    )
    groups_df = keyed_df.groupBy("group").agg(
        F.min("match_id").alias("kept_match_id"), F.count("*").alias("copies")
    )
    return salted_join(keyed_df, groups_df, ["group"]).select(
        "match_id",
        "kept_match_id",
        "copies",
        (F.col("match_id") == F.col("kept_match_id")).alias("is_kept"),
    )


def deduplicate_matches(docs_df: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with the deduplicated documents and return each match's duplicate status."""
    status_df = stage(find_duplicate_matches(docs_df))
    overwrite_folder(
        docs_df.join(status_df.filter(~F.col("is_kept")), "match_id", "left_anti"),
        target,
    )
    return status_df


def find_near_duplicates(docs_df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of matches whose deliveries have a Jaccard similarity of at least ``threshold``.

    Each delivery is represented by a 64-bit hash of its innings, over number, position in the over,
    batter, bowler and runs. In rare cases, a pair just above the threshold is missed.
    """

    def hash_innings(overs: Column, innings_index: Column) -> Column:
        def hash_over(over: Column) -> Column:
            def hash_delivery(delivery: Column, ball_index: Column) -> Column:
                values = [
                    over["over"],
                    delivery["batter"],
                    delivery["bowler"],
                    delivery["runs"]["total"],
                ]
                # Include null flags because xxhash64 skips nulls.
                return F.xxhash64(
                    innings_index,
                    ball_index,
                    *values,
                    *(value.isNull() for value in values)
                )

            return F.transform(over["deliveries"], hash_delivery)

        return arrays.flatten_arrays(F.transform(overs, hash_over))

    hashes = arrays.sorted_distinct(
        arrays.flatten_arrays(F.transform("innings.overs", hash_innings))
    )
    pairs_df = find_similar_sets(
        docs_df.select(F.col("match_id").alias("id"), hashes.alias("items")), threshold
    )
    return pairs_df.toDF("match_a", "match_b", "similarity")


def duplicate_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find duplicate matches stored under different names, and write one copy of each."""
    return deduplicate_matches(
        tables.match_docs(spark, data_dir),
        Lake(spark, out_dir).folder("distinct_matches"),
    )


def approx_near_duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of archived matches that are the same game with small corrections."""
    return find_near_duplicates(tables.match_docs(spark, data_dir, COMPARED_FIELDS))
