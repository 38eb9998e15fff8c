"""Approximate metrics from fixed-size sketches, for when exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, scoring
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import ball_csv, grains, tables

# 2 ** 14 registers give a standard error of 0.8% and use at most 16 KB per season.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def sketch_matchups(df: DataFrame) -> DataFrame:
    """Return each season's ``deliveries`` count and a HyperLogLog ``sketch`` of its striker-bowler pairs."""
    pair_hash = F.xxhash64("striker", "bowler")
    by_season = (
        ball_csv.drop_header_rows(df)
        .dropna(subset=["season", "striker", "bowler"])
        .groupBy("season")
    )
    return by_season.agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg(pair_hash, SKETCH_BITS).alias("sketch"),
    )


def estimate_matchups(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate the number of distinct striker-bowler pairs per season and overall.

    A season may have several sketches, for instance one per load.
    """
    level = F.when(F.grouping("season") == 1, "all").otherwise("season")
    merged_df = sketches_df.rollup("season").agg(
        level.alias("level"),
        F.sum("deliveries").alias("deliveries"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("matchups"),
    )
    return merged_df.select("level", "season", "deliveries", "matchups")


def score_quantiles(docs_df: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 scores at the end of each over per match type, excluding super overs."""
    innings_df = grains.innings_rows(docs_df, "info.match_type").dropna(
        subset="match_type"
    )
    scores_df = innings_df.filter(~F.col("super_over").eqNullSafe(True)).select(
        "match_type",
        F.posexplode(
            arrays.running_totals(F.col("overs.deliveries"), scoring.sum_runs)
        ).alias("over_pos", "score"),
    )
    quantiles = F.percentile_approx(
        "score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        scores_df.filter(F.col("over_pos") > 0)
        .groupBy("match_type", "over_pos")
        .agg(
            F.count("*").alias("innings"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def find_frequent_strikers(df: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the strikers with at least ``share`` of all deliveries, without counting every striker.

    The first pass finds heavy-hitter candidates with 2 / share counters (Karp, Shenker and Papadimitriou)
    and has no false negatives. The second pass counts the candidates exactly and groups all others together.
    """
    strikers_df = ball_csv.drop_header_rows(df).select("striker").dropna()
    (candidates,) = strikers_df.freqItems(["striker"], support=share / 2).first()
    counts_df = strikers_df.groupBy(
        F.when(F.col("striker").isin(candidates), F.col("striker")).alias("striker")
    ).count()
    summary_df = counts_df.agg(
        F.collect_list(F.struct("striker", F.col("count").alias("deliveries"))).alias(
            "candidates"
        ),
        F.sum("count").alias("total_deliveries"),
    )
    candidates_df = summary_df.select(
        F.inline("candidates"), "total_deliveries"
    ).dropna(subset="striker")
    return candidates_df.filter(
        F.col("deliveries") / F.col("total_deliveries") >= share
    )


def approx_distinct_matchups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct batter-bowler pairs per season and overall, from stored sketches."""
    sketches_df = sketch_matchups(tables.ball_rows(spark, data_dir))
    return estimate_matchups(
        overwrite_folder(sketches_df, Lake(spark, out_dir).folder("matchup_sketches"))
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 scores at the end of each over, per match type."""
    return score_quantiles(tables.match_docs(spark, data_dir, ["runs.total"]))


def approx_frequent_strikers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strikers who account for a large share of all deliveries."""
    return find_frequent_strikers(tables.ball_rows(spark, data_dir))
