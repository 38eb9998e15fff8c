"""Graph analysis of the teammate and dismissal networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import scoring
from nestlake.operators import graphs
from nestlake.operators.joins import salted_join
from nestlake.sources import grains, tables
from nestlake.workspace import stage

DISMISSAL_FIELDS = ("bowler", "wickets.kind", "wickets.player_out")


def find_player_components(docs: DataFrame) -> DataFrame:
    """Return each player's connected component (``circuit``), labelled by its minimum member, and its size.

    Linking every player in a line-up to one of them gives the same components as linking all pairs.
    """
    edges = grains.lineup_rows(docs).select(
        F.array_min("players").alias("src"), F.explode("players").alias("dst")
    )
    players = stage(
        graphs.connected_components(edges).withColumnRenamed("node", "player")
    )
    components = players.groupBy("root").agg(
        F.min("player").alias("circuit"), F.count("*").alias("circuit_size")
    )
    return salted_join(players, components, ["root"]).drop("root")


def compute_degrees_of_separation(docs: DataFrame) -> DataFrame:
    """Return each player's distance from the most-capped player in the teammate graph, or null if unreachable."""
    lineups = grains.lineup_rows(docs).select(
        "match_id", "lineup_no", F.explode("players").alias("node")
    )
    memberships = stage(
        lineups.withColumn("group", F.concat_ws(" ", "lineup_no", "match_id"))
    )
    caps = memberships.groupBy("node").agg(F.count_distinct("match_id").alias("caps"))
    most_capped = caps.orderBy(F.desc("caps"), "node").limit(1)
    distances = graphs.compute_shortest_paths(
        memberships.select("group", "node"), most_capped
    )
    return (
        memberships.select("node")
        .distinct()
        .join(distances, "node", "left")
        .withColumnRenamed("node", "player")
    )


def compute_dismissal_page_rank(docs: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank over the edges from each dismissed batter to the bowler credited with the wicket."""
    balls = docs.select(F.inline(scoring.flatten_match_deliveries(F.col("innings"))))
    wickets = balls.select("bowler", F.inline("wickets"))
    edges = (
        wickets.filter(
            scoring.is_bowler_wicket(F.col("kind"))
            & (F.col("player_out") != F.col("bowler"))
        )
        .groupBy(F.col("player_out").alias("src"), F.col("bowler").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    return graphs.page_rank(edges, iterations).toDF(
        "player", "wickets_taken", "times_out", "score"
    )


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into the connected components of the teammate graph."""
    return find_player_components(tables.match_docs(spark, data_dir))


def teammate_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's degrees of separation from the most-capped player."""
    return compute_degrees_of_separation(tables.match_docs(spark, data_dir))


def player_dismissal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bowlers by PageRank on the dismissal graph, where dismissing a highly ranked player counts for more."""
    return compute_dismissal_page_rank(
        tables.match_docs(spark, data_dir, DISMISSAL_FIELDS)
    )
