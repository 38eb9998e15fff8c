"""Streaming jobs that maintain the latest version of each ball and derive live scores from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.sinks.batches import BatchTable
from nestlake.sinks.lake import Lake
from nestlake.sinks.merging import MergeTable
from nestlake.sources import schemas, tables
from nestlake.sources.messages import (
    BALL_KEY,
    INNINGS_KEY,
    get_latest_messages,
    is_voided,
)
from nestlake.streaming import feed
from nestlake.streaming.job import StreamJob

_BALL_VALUES = (
    "revision",
    "event_id",
    "batting_team",
    "batter",
    "bowler",
    "runs_batter",
    "runs_extras",
    "extra_kind",
    "wicket_kind",
    "player_out",
)
_SCORE_COLUMNS = "match_id string, innings_no int, runs bigint, wickets bigint, legal_balls bigint, last_bowled_at timestamp_ntz"


def compute_innings_scores(latest_messages: DataFrame) -> DataFrame:
    """Aggregate the latest message for each ball into innings scores. Voided balls do not contribute."""
    is_active = ~is_voided()
    return latest_messages.groupBy(*INNINGS_KEY).agg(
        F.sum(F.when(is_active, feed.runs()).otherwise(0)).alias("runs"),
        F.count_if(is_active & feed.is_wicket()).alias("wickets"),
        F.count_if(is_active & feed.is_legal_ball()).alias("legal_balls"),
        F.max(F.when(is_active, F.col("bowled_at"))).alias("last_bowled_at"),
    )


class CurrentBalls(StreamJob):
    """Upserts each micro-batch into a table holding the latest message for each ball.

    The merge keeps the highest version, so it is idempotent and independent of arrival order. Voided
    balls are hidden from readers but retained as tombstones that older messages cannot overwrite.
    A batch rewrites only the date partitions that hold messages for its innings.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        period_days: int = feed.LIVE_PERIOD_DAYS,
    ):
        super().__init__(spark, job_dir)
        self._balls = MergeTable(
            spark,
            f"{job_dir}/balls",
            schemas.BALL_FEED,
            INNINGS_KEY,
            "sent_at",
            period_days,
        )

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        self._balls.merge(messages, get_latest_messages, batch_id)

    def result(self) -> DataFrame:
        return self._balls.read().filter(~is_voided()).select(*BALL_KEY, *_BALL_VALUES)


class LiveScores(StreamJob):
    """Publishes updated scores for the innings affected by each micro-batch.

    Scores are recomputed from the latest version of each ball, so corrections are not double-counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        period_days: int = feed.LIVE_PERIOD_DAYS,
    ):
        super().__init__(spark, job_dir)
        self._balls = MergeTable(
            spark,
            f"{job_dir}/balls",
            schemas.BALL_FEED,
            INNINGS_KEY,
            "sent_at",
            period_days,
        )
        self.published = BatchTable(
            spark, f"{job_dir}/scores", StructType.fromDDL(_SCORE_COLUMNS)
        )

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        scores = compute_innings_scores(
            self._balls.read(self._balls.merge(messages, get_latest_messages, batch_id))
        )
        affected_innings = messages.select(*INNINGS_KEY).distinct()
        self.published.append(
            scores.join(affected_innings, list(INNINGS_KEY)), batch_id
        )

    def result(self) -> DataFrame:
        return self.published.read_latest(INNINGS_KEY)


def stream_ball_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the live feed into a table of current deliveries, applying corrections and soft deletes."""
    job = CurrentBalls(
        spark,
        Lake(spark, out_dir).folder("live/current_balls"),
        feed.REPLAY_PERIOD_DAYS,
    )
    return feed.replay(job, tables.ball_feed(spark, data_dir))


def stream_live_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the live score of each innings, with corrections superseding earlier values."""
    job = LiveScores(
        spark, Lake(spark, out_dir).folder("live/scores"), feed.REPLAY_PERIOD_DAYS
    )
    return feed.replay(job, tables.ball_feed(spark, data_dir))
