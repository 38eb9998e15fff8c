"""Deterministic stratified sampling of whole matches, to build test data for the loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import matches
from nestlake.operators.ordered import with_running_aggregates
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import tables


def sample_seasons(docs_df: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample ``share`` of each season's documents (at least one), adding ``season`` and ``season_matches``.

    Each match gets a sample key hashed from its ID and the seed. The lowest keys per season are
    selected, so the sample is independent of partitioning and row order. Only the keys are ranked.
    Documents are then filtered by a broadcast cutoff key (one row per calendar year) to avoid a shuffle.
    """
    if not 0 < share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    sample_key = F.struct(
        F.xxhash64(F.lit(seed).cast("bigint"), "match_id").alias("draw"), "match_id"
    )
    keyed_df = docs_df.withColumns({"season": matches.season(), "lot": sample_key})
    ranked_df = with_running_aggregates(
        keyed_df.select("season", "lot"), ["season"], ["lot"]
    )
    season_counts_df = ranked_df.groupBy(F.col("season").alias("group")).agg(
        F.count("*").alias("season_matches")
    )
    same_season = F.col("season").eqNullSafe(F.col("group"))
    sample_size = F.greatest(F.round(F.col("season_matches") * share), F.lit(1))
    boundary_df = ranked_df.join(F.broadcast(season_counts_df), same_season).filter(
        F.col("position") == sample_size
    )
    cutoffs_df = boundary_df.select(
        "group", "season_matches", F.col("lot").alias("last_lot")
    )
    sample_df = keyed_df.join(F.broadcast(cutoffs_df), same_season).filter(
        F.col("lot") <= F.col("last_lot")
    )
    return sample_df.select(*docs_df.columns, "season", "season_matches")


def season_match_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of each season's match documents and return a summary row per match."""
    sample_df = sample_seasons(tables.match_docs(spark, data_dir), share, seed)
    written_df = overwrite_folder(
        sample_df, Lake(spark, out_dir).folder("match_sample")
    )
    return written_df.select(
        "match_id",
        "season",
        "season_matches",
        matches.delivery_count().alias("deliveries"),
    )
