"""Base class for streaming jobs, each of which stores its checkpoint and output in one directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nestlake.operators.partitioning import task_count
from nestlake.session import limit_listing_tasks, session_settings

# By default, the file source ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

# Late messages are always processed, so there is no watermark to evict state. RocksDB keeps the state
# off-heap and uploads only each batch's changelog, and a join needs only one state store per task.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamJob(ABC):
    """A streaming job that persists all of its state under ``folder`` and resumes from it on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '10 seconds'), or with ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply_batch)
        )
        shuffle_settings = {"spark.sql.shuffle.partitions": str(task_count(self.spark))}
        with session_settings(self.spark, STATE_SETTINGS | shuffle_settings):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data currently available in ``stream``, then stop."""
        with limit_listing_tasks(self.spark):
            query = self.start(stream)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which are planned once and may keep state across batches."""
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int, /) -> None:
        """Write one micro-batch of the transformed stream. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""
