"""Alerts on wickets that fall in quick succession."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.sinks.batches import BatchTable
from nestlake.sinks.lake import Lake
from nestlake.sources import tables
from nestlake.streaming import feed
from nestlake.streaming.job import StreamJob

ALERT_WINDOW = timedelta(minutes=5)

_MICROS_PER_SECOND = 1_000_000
_ALERT_COLUMNS = (
    "first_event_id bigint, second_event_id bigint, match_id string, innings_no int, "
    "first_out string, second_out string, gap_seconds bigint"
)


class WicketAlerts(StreamJob):
    """Emits one alert per pair of wickets that fall within five minutes in the same innings.

    The alert is emitted once both messages have arrived. The stream is self-joined on the innings and
    a five-minute event-time bucket. Each wicket is matched only against its own bucket and the next,
    which distributes the join state of a high-volume innings across tasks.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._alerts = BatchTable(
            spark, f"{job_dir}/alerts", StructType.fromDDL(_ALERT_COLUMNS)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(feed.is_timed_first_report() & feed.is_wicket())
        selected = events.select(
            "event_id", "match_id", "innings_no", "player_out", "bowled_at"
        )
        wickets = (
            feed.deduplicate_messages(selected)
            .withColumn("clock", feed.bowled_instant())
            .drop("bowled_at")
        )
        time_bucket = F.floor(F.unix_seconds("clock") / ALERT_WINDOW.seconds)

        def build_join_side(prefix: str, *time_buckets: Column) -> DataFrame:
            return wickets.withColumn(
                "slot", F.explode(F.array(*time_buckets))
            ).withColumnsRenamed(
                {
                    "event_id": f"{prefix}_event_id",
                    "player_out": f"{prefix}_out",
                    "clock": f"{prefix}_at",
                }
            )

        first_at = F.col("first_at")
        second_at = F.col("second_at")
        gap_micros = F.unix_micros(second_at) - F.unix_micros(first_at)
        return (
            build_join_side("first", time_bucket, time_bucket + 1)
            .join(
                build_join_side("second", time_bucket),
                ["match_id", "innings_no", "slot"],
            )
            .filter(
                (second_at > first_at) & (second_at <= first_at + F.lit(ALERT_WINDOW))
            )
            .withColumn("gap_seconds", F.floor(gap_micros / _MICROS_PER_SECOND))
        )

    def apply_batch(self, alerts: DataFrame, batch_id: int) -> None:
        self._alerts.append(alerts, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


def stream_wicket_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever two wickets in the same innings fall within five minutes of each other."""
    job = WicketAlerts(spark, Lake(spark, out_dir).folder("live/wicket_alerts"))
    return feed.replay(job, tables.ball_feed(spark, data_dir))
