"""Consolidate balls from the archive, the CSV export and the live feed, in that order of priority."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.functions import arrays
from nestlake.operators.flatten import explode_with_position
from nestlake.operators.joins import bloom_semi_join, salted_join, bloom_anti_join
from nestlake.plans.typed_balls import get_valid_balls
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import grains, tables
from nestlake.sources.messages import get_latest_messages, is_voided
from nestlake.workspace import stage

SOURCES = ("archive", "csv", "feed")
DELIVERY_FIELDS = (
    "batter",
    "bowler",
    "runs.batter",
    "runs.extras",
    "wickets.kind",
    "wickets.player_out",
)

_OVER_KEY = ["match_id", "innings_no", "over_no"]
_VALUE_COLUMNS = [
    "batter",
    "bowler",
    "runs_batter",
    "runs_extras",
    "wicket_kind",
    "player_out",
]
_BALL_COLUMNS = (
    "match_id string, innings_no int, over_no bigint, ball_no int, batter string, bowler string, "
    "runs_batter bigint, runs_extras bigint, wicket_kind string, player_out string"
)


def consolidate(docs: DataFrame, csv_rows: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per ball, taking each whole over from the highest-priority ``source`` with any of its balls.

    Duplicates within a source resolve to the row with the smallest values, nulls last. Balls from a match
    that appears once in the archive are unique and always kept, so they are not shuffled.
    """
    csv_balls = get_valid_balls(csv_rows).select(
        *("match_id", "innings", "over_no", "ball_no"),
        *(
            "striker",
            "bowler",
            "runs_off_bat",
            "extras",
            "wicket_type",
            "player_dismissed",
        ),
    )
    feed_balls = (
        get_latest_messages(feed)
        .filter(~is_voided())
        .select(*_OVER_KEY, "ball_no", *_VALUE_COLUMNS)
    )
    schema = StructType.fromDDL(_BALL_COLUMNS)
    ranked_sources = (
        source_df.toDF(*schema.names).to(schema).withColumn("rank", F.lit(rank))
        for rank, source_df in enumerate(
            [_extract_archive_balls(docs), csv_balls, feed_balls]
        )
    )
    # Salt by input partition ID so that a ball with many duplicates does not skew the join.
    combined = reduce(DataFrame.union, ranked_sources).withColumn(
        "task", F.spark_partition_id()
    )
    balls = stage(combined).dropna(subset=_OVER_KEY)
    is_archived = F.col("rank") == 0
    over_stats = balls.groupBy(*_OVER_KEY).agg(
        F.min("rank").alias("trusted"), F.count_if(~is_archived).alias("balls")
    )
    overs = stage(over_stats.filter(F.col("balls") > 0))
    joined = salted_join(
        balls.filter(~is_archived),
        overs,
        _OVER_KEY,
        spread_by=["ball_no", "task"],
        counted_in="balls",
    )
    fallback = _deduplicate_balls(joined.filter(F.col("rank") == F.col("trusted")))

    archived = balls.filter(is_archived)
    duplicates = stage(docs.groupBy("match_id").count().filter(F.col("count") > 1))
    unique_balls = bloom_anti_join(archived, "match_id", duplicates).select(
        fallback.columns
    )
    merged = unique_balls.union(
        _deduplicate_balls(bloom_semi_join(archived, "match_id", duplicates))
    ).union(fallback)
    return merged.select(
        *_OVER_KEY,
        "ball_no",
        F.get(F.lit(list(SOURCES)), F.col("rank")).alias("source"),
        *_VALUE_COLUMNS,
    )


def delivery_consolidation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per ball, filling gaps in the archive from the CSV export and then from the live feed."""
    docs = tables.match_docs(spark, data_dir, DELIVERY_FIELDS)
    balls = consolidate(
        docs, tables.ball_rows(spark, data_dir), tables.ball_feed(spark, data_dir)
    )
    return overwrite_folder(balls, Lake(spark, out_dir).folder("all_balls"))


def _deduplicate_balls(balls: DataFrame) -> DataFrame:
    nulls_last_keys = (
        sort_key for name in _VALUE_COLUMNS for sort_key in (F.col(name).isNull(), name)
    )
    deduplicated = balls.groupBy(*_OVER_KEY, "rank", "ball_no").agg(
        F.min(F.struct(*nulls_last_keys)).alias("best")
    )
    return deduplicated.select(
        *_OVER_KEY, "rank", "ball_no", *(f"best.{name}" for name in _VALUE_COLUMNS)
    )


def _extract_archive_balls(docs: DataFrame) -> DataFrame:
    """Return the balls of all numbered overs, using the first non-empty entry of a duplicated over."""

    def over_no_if_nonempty(over: Column) -> Column:
        return F.when(arrays.length(over["deliveries"]) > 0, over["over"])

    innings = grains.innings_rows(docs).withColumn(
        "bowled", F.transform("overs", over_no_if_nonempty)
    )
    overs = grains.over_rows(innings).filter(
        F.array_position("bowled", F.col("over")) == F.col("over_pos")
    )
    first_wicket = F.get("delivery.wickets", 0)
    return explode_with_position(
        overs, F.col("deliveries"), "ball_no", "delivery"
    ).select(
        *("match_id", "innings_no", "over", "ball_no"),
        *(
            "delivery.batter",
            "delivery.bowler",
            "delivery.runs.batter",
            "delivery.runs.extras",
        ),
        *(first_wicket["kind"], first_wicket["player_out"]),
    )
