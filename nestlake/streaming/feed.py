"""Streaming source for the live scoring feed, and column expressions for its messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import scoring
from nestlake.functions.dates import utc_ntz_to_timestamp
from nestlake.operators.profile import compute_content_digest
from nestlake.sources import schemas
from nestlake.sources.messages import is_voided
from nestlake.storage import Location
from nestlake.streaming.job import MAX_FILE_AGE, StreamJob

# Days per partition of a merged table: small for a live job, which rewrites the latest partition
# in every batch, and large for a replay, whose few batches each span years.
LIVE_PERIOD_DAYS = 1
REPLAY_PERIOD_DAYS = 180


def read_feed(
    spark: SparkSession, inbox_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from the Parquet files under ``inbox_dir``, including its subdirectories."""
    reader = spark.readStream.schema(schemas.BALL_FEED).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_dir)


def replay(job: StreamJob, feed: DataFrame, num_chunks: int = 3) -> DataFrame:
    """Backfill ``job`` from a recorded ``feed`` and return its result.

    The feed is split by ``sent_at`` into roughly equal chunks. After each chunk arrives, the job
    restarts from its checkpoint, catches up and stops. The chunks are stored next to the checkpoint,
    so an interrupted replay resumes with its in-progress batch.
    """

    def write_chunks(path: str) -> None:
        quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
        bounds = (
            feed.agg(
                F.percentile_approx("sent_at", quantiles).cast("array<string>")
            ).first()[0]
            or []
        )
        exceeds_bounds = (
            F.col("sent_at") > F.lit(bound).cast("timestamp_ntz")
            for bound in bounds[:-1]
        )
        chunk_index = sum((flag.cast("int") for flag in exceeds_bounds), F.lit(0))
        feed.withColumn("instalment", chunk_index).write.partitionBy(
            "instalment"
        ).parquet(path)

    staging = Location(
        job.spark,
        f"{job.folder}/recordings/{compute_content_digest(feed.select('event_id'))}",
    )
    staging.make_once(write_chunks)
    inbox = Location(job.spark, f"{job.folder}/inbox")
    inbox.make_folder()
    if not inbox.is_empty():
        job.catch_up(read_feed(job.spark, str(inbox)))
    for name in staging.glob("instalment=*"):
        (staging / name).move_to(inbox / f"{staging.name}-{name.replace('=', '-')}")
        job.catch_up(read_feed(job.spark, str(inbox)))
    return job.result()


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``event_id``. There is no watermark, so state grows by one entry per ID."""
    return messages.dropDuplicates(["event_id"])


def bowled_instant() -> Column:
    return utc_ntz_to_timestamp(F.col("bowled_at"))


def is_timed_first_report() -> Column:
    """Return whether the message is a ball's first revision, is not voided and has a ``bowled_at`` timestamp."""
    return (F.col("revision") == 1) & ~is_voided() & F.col("bowled_at").isNotNull()


def is_wicket() -> Column:
    return F.col("wicket_kind").isNotNull() & scoring.is_team_wicket(
        F.col("wicket_kind")
    )


def is_legal_ball() -> Column:
    return F.col("extra_kind").isNull() | ~F.col("extra_kind").isin("wides", "noballs")


def runs() -> Column:
    return scoring.zero_if_null(F.col("runs_batter")).cast(
        "bigint"
    ) + scoring.zero_if_null(F.col("runs_extras"))
