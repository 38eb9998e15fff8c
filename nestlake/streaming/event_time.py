"""Event-time aggregations: sliding windows and sessionization based on when each ball was bowled."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.functions.dates import timestamp_to_utc_ntz
from nestlake.sinks.batches import BatchTable
from nestlake.sinks.lake import Lake
from nestlake.sinks.merging import MergeTable
from nestlake.sources import tables
from nestlake.streaming import feed
from nestlake.streaming.job import StreamJob
from nestlake.workspace import stage_temporarily

WINDOW_LENGTH = "30 minutes"
WINDOW_SLIDE = "10 minutes"

# Maximum inactivity gap within a session of play.
SESSION_GAP = timedelta(minutes=10)

_WINDOW_COLUMNS = (
    "batting_team string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "deliveries bigint, runs bigint, wickets bigint"
)
_SESSION_COLUMNS = "match_id string, session_start timestamp_ntz, session_end timestamp_ntz, deliveries bigint, runs bigint"


class TeamRunWindows(StreamJob):
    """Aggregates deliveries, runs and wickets per team and sliding window, and publishes every update."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.published = BatchTable(
            spark, f"{job_dir}/windows", StructType.fromDDL(_WINDOW_COLUMNS)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(
            feed.is_timed_first_report() & F.col("batting_team").isNotNull()
        ).select(
            "event_id",
            "batting_team",
            "bowled_at",
            feed.runs().alias("runs"),
            feed.is_wicket().alias("is_wicket"),
        )
        deduplicated = feed.deduplicate_messages(events).withColumn(
            "clock", feed.bowled_instant()
        )
        windows = deduplicated.groupBy(
            "batting_team", F.window("clock", WINDOW_LENGTH, WINDOW_SLIDE)
        ).agg(
            F.count("*").alias("deliveries"),
            F.sum("runs").alias("runs"),
            F.count_if("is_wicket").alias("wickets"),
        )
        return windows.withColumns(
            {
                f"window_{bound}": timestamp_to_utc_ntz(F.col("window")[bound])
                for bound in ("start", "end")
            }
        )

    def apply_batch(self, windows: DataFrame, batch_id: int) -> None:
        self.published.append(windows, batch_id)

    def result(self) -> DataFrame:
        return self.published.read_latest(["batting_team", "window_start"])


class PlaySessions(StreamJob):
    """Maintains a table of each match's sessions of continuous play, including the session still open.

    Spark's built-in session windows only emit sessions closed by the watermark, and they drop late data.
    This job instead pre-aggregates each micro-batch into intervals no longer than the session gap and
    merges them into the stored sessions, so a late message can still bridge two sessions. Regardless of
    message volume, a match has at most one interval and one session per ``SESSION_GAP`` of event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        period_days: int = feed.LIVE_PERIOD_DAYS,
    ):
        super().__init__(spark, job_dir)
        schema = StructType.fromDDL(_SESSION_COLUMNS)
        self._sessions = MergeTable(
            spark,
            f"{job_dir}/sessions",
            schema,
            ["match_id"],
            "session_start",
            period_days,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(feed.is_timed_first_report())
        selected = events.select(
            "event_id", "match_id", "bowled_at", feed.runs().alias("runs")
        )
        return feed.deduplicate_messages(selected)

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        intervals = events.groupBy(
            "match_id", F.window("bowled_at", f"{SESSION_GAP.seconds} seconds")
        ).agg(
            F.min("bowled_at").alias("session_start"),
            F.max("bowled_at").alias("session_end"),
            F.count("*").alias("deliveries"),
            F.sum("runs").alias("runs"),
        )
        with stage_temporarily(self.spark, intervals.drop("window")) as staged:
            self._sessions.merge(staged, merge_sessions, batch_id)

    def result(self) -> DataFrame:
        return self._sessions.read()


def merge_sessions(stretches: DataFrame) -> DataFrame:
    """Merge each match's intervals into sessions when they overlap or are at most ``SESSION_GAP`` apart."""
    match_window = Window.partitionBy("match_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = stretches.withColumn(
        "after_pause", F.col("session_start") > max_prior_end + F.lit(SESSION_GAP)
    )
    return (
        flagged.withColumn("session_no", F.count_if("after_pause").over(match_window))
        .groupBy("match_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("runs").alias("runs"),
        )
        .drop("session_no")
    )


def stream_team_run_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each team's scoring in 30-minute sliding event-time windows."""
    job = TeamRunWindows(spark, Lake(spark, out_dir).folder("live/team_windows"))
    return feed.replay(job, tables.ball_feed(spark, data_dir))


def stream_play_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each match's live feed into periods of continuous play."""
    job = PlaySessions(
        spark,
        Lake(spark, out_dir).folder("live/play_sessions"),
        period_days=feed.REPLAY_PERIOD_DAYS,
    )
    return feed.replay(job, tables.ball_feed(spark, data_dir))
