"""Clustering of batters by scoring style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.sources import ball_csv, tables
from nestlake.workspace import stage_and_measure

# Maps each share column to the ``runs_off_bat`` values that it counts.
RUNS_BY_SHARE_COLUMN = {
    "dot_share": (0,),
    "run_share": (1, 2, 3),
    "four_share": (4,),
    "six_share": (6,),
}

# Shares computed from fewer deliveries than this are mostly noise.
MIN_DELIVERIES = 60


def scoring_shares(raw_balls: DataFrame) -> DataFrame:
    """Return the share of each scoring outcome for every striker with at least ``MIN_DELIVERIES`` deliveries."""
    share_aggs = (
        F.avg(F.col("runs_off_bat").isin(*runs).cast("int")).alias(name)
        for name, runs in RUNS_BY_SHARE_COLUMN.items()
    )
    by_striker = ball_csv.clean_balls(
        raw_balls.dropna(subset="striker"), "striker", "runs_off_bat"
    ).groupBy("striker")
    return by_striker.agg(F.count("*").alias("deliveries"), *share_aggs).filter(
        F.col("deliveries") >= MIN_DELIVERIES
    )


def cluster_styles(
    raw_balls: DataFrame, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Return the scoring shares with a ``cluster`` label from the lowest-cost of ``num_inits`` k-means fits."""
    features = F.array(*RUNS_BY_SHARE_COLUMN)
    batters, has_distinct_points = stage_and_measure(
        scoring_shares(raw_balls), F.min(features) != F.max(features)
    )
    if not has_distinct_points:
        # Spark's KMeans fails on a single distinct point, so assign the one cluster directly.
        return batters.withColumn("cluster", F.lit(0))
    features_df = batters.withColumn("features", array_to_vector(features))
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster").fit(
            features_df
        )
        for seed in range(num_inits)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four scoring styles."""
    return cluster_styles(tables.ball_rows(spark, data_dir))
