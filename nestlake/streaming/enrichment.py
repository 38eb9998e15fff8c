"""Deduplicate the live feed, flag late messages and enrich the feed with match details."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.functions import matches
from nestlake.operators.joins import salted_join
from nestlake.operators.partitioning import bucket_count, hash_bucket
from nestlake.sinks.batches import BatchTable
from nestlake.sinks.lake import Lake
from nestlake.sinks.snapshots import SnapshotTable
from nestlake.sources import tables
from nestlake.streaming import feed
from nestlake.streaming.job import StreamJob
from nestlake.workspace import scratch_folder, stage_temporarily

LATENESS_THRESHOLD = timedelta(minutes=10)
MATCHES_PER_BUCKET = 500_000

_MESSAGE_COLUMNS = (
    "event_id bigint, match_id string, batter string, bowled_at timestamp_ntz, runs bigint, is_late boolean, "
    "known_match boolean, venue string, match_type string, event_stage string"
)


class EnrichedFeed(StreamJob):
    """Appends deduplicated messages, enriched with match details from the archive ``docs``.

    The details are materialized in hash buckets each time the job starts, and a micro-batch reads only
    the buckets for its matches. The join is salted to spread skewed matches across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        docs: DataFrame,
        matches_per_bucket: int = MATCHES_PER_BUCKET,
    ):
        super().__init__(spark, job_dir)
        self._messages = BatchTable(
            spark, f"{job_dir}/messages", StructType.fromDDL(_MESSAGE_COLUMNS)
        )
        self._bucket = hash_bucket(
            ["match_id"], bucket_count(docs.count(), matches_per_bucket)
        ).alias("bucket")
        details = docs.select(
            "match_id",
            F.lit(True).alias("known_match"),
            "info.venue",
            "info.match_type",
            matches.event_stage().alias("event_stage"),
            self._bucket,
        )
        self._details = SnapshotTable(
            spark, str(scratch_folder(spark, "details")), details.schema, "bucket"
        )
        self._details.replace(details)

    def transform(self, stream: DataFrame) -> DataFrame:
        selected = stream.select(
            "event_id",
            "match_id",
            "batter",
            "bowled_at",
            "sent_at",
            feed.runs().alias("runs"),
        )
        is_late = F.col("sent_at") > F.col("bowled_at") + F.lit(LATENESS_THRESHOLD)
        return (
            feed.deduplicate_messages(selected)
            .withColumn("is_late", is_late)
            .drop("sent_at")
        )

    def details_of(self, messages: DataFrame) -> DataFrame:
        """Look up the details of the matches referenced in ``messages``."""
        match_ids = messages.select("match_id").distinct()
        buckets = [
            bucket for (bucket,) in messages.select(self._bucket).distinct().collect()
        ]
        return self._details.read(buckets).join(match_ids, "match_id", "left_semi")

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        with stage_temporarily(self.spark, messages) as staged:
            enriched = salted_join(
                staged,
                self.details_of(staged),
                ["match_id"],
                "left",
                spread_by=["event_id"],
            )
            self._messages.append(enriched.fillna({"known_match": False}), batch_id)

    def result(self) -> DataFrame:
        return self._messages.read()


def stream_feed_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the live feed, flag late messages and join in match details."""
    job = EnrichedFeed(
        spark,
        Lake(spark, out_dir).folder("live/enriched_feed"),
        tables.match_docs(spark, data_dir),
    )
    return feed.replay(job, tables.ball_feed(spark, data_dir))
