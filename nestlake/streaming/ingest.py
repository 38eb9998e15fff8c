"""Incremental ingestion of match files from a landing directory."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.functions import paths
from nestlake.sinks.batches import BatchTable
from nestlake.sinks.lake import Lake
from nestlake.sources import landing, match_json, schemas, tables
from nestlake.storage import Location
from nestlake.streaming.job import MAX_FILE_AGE, StreamJob
from nestlake.warehouse.deliveries import build_deliveries
from nestlake.workspace import temporary_workspace, stage_temporarily

FILES_PER_BATCH = 10_000

_DELIVERY_COLUMNS = (
    "file_path string, match_id string, innings_no int, delivery_no int, team string, over bigint, "
    "batter string, bowler string, runs_batter bigint, runs_total bigint, extras_byes bigint, extras_legbyes bigint, "
    "extras_noballs bigint, extras_penalty bigint, extras_wides bigint, event_stage string, season int"
)
_QUARANTINE_COLUMNS = "file_path string, status string, content string"
_PACKED_FILE_SCHEMA = StructType(list(schemas.MATCH_FILES)).add("size_bytes", "long")


class MatchIngest(StreamJob):
    """Appends each landed file's deliveries exactly once, partitioned by season, and quarantines unreadable files.

    ``collect`` packs new files into Parquet, and ``arrivals`` streams those packs. Ingested files are
    therefore tracked in a table rather than in memory, and a batch can be replayed after its source
    files have been moved.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
    ):
        super().__init__(spark, folder)
        self._deliveries = BatchTable(
            spark,
            f"{folder}/deliveries",
            StructType.fromDDL(_DELIVERY_COLUMNS),
            ["season"],
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", StructType.fromDDL(_QUARANTINE_COLUMNS)
        )
        self._packs = Location(spark, f"{folder}/arrivals")
        self._packs.make_folder()
        self._packs_per_batch = min(
            spark.sparkContext.defaultParallelism, files_per_batch
        )
        self._files_per_pack = math.ceil(files_per_batch / self._packs_per_batch)

    def follow(self, source_dir: str, every: str | None = None) -> None:
        """Ingest new files from ``source_dir`` once, or poll at the ``every`` interval until the query stops."""
        self.collect(source_dir)
        if not every:
            return self.catch_up(self.arrivals())
        (poll_interval,) = (
            self.spark.range(1).select(F.expr(f"INTERVAL {every}")).first()
        )
        query = self.start(self.arrivals(), every)
        try:
            while not query.awaitTermination(poll_interval.total_seconds()):
                self.collect(source_dir)
        finally:
            query.stop()

    def collect(self, source_dir: str) -> int:
        """Pack the new files under ``source_dir`` into Parquet and return their count.

        In-flight uploads are deferred. A hidden file is ingested, and is not ingested again once renamed.
        """
        with temporary_workspace(self.spark):
            listing = landing.Listing.of(self.spark, source_dir)
            new_files = listing.only(self._unseen(listing.files))
            if new_files.file_count:
                size_bytes = F.coalesce(F.octet_length("content"), F.lit(0)).cast(
                    "bigint"
                )
                contents = new_files.read(missing_ok=True).withColumn(
                    "size_bytes", size_bytes
                )
                write_packs = contents.write.option(
                    "maxRecordsPerFile", self._files_per_pack
                ).parquet
                (self._packs / uuid.uuid4().hex).make_once(
                    write_packs, drafts=self.folder
                )
        return new_files.file_count

    def arrivals(self) -> DataFrame:
        """Return a stream of all collected files, including those collected later."""
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self._packs_per_batch,
            "maxFileAge": MAX_FILE_AGE,
        }
        return (
            self.spark.readStream.schema(schemas.MATCH_FILES)
            .options(**options)
            .parquet(str(self._packs))
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return match_json.parse_files(stream)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with stage_temporarily(self.spark, batch_df) as parsed:
            self._deliveries.append(
                build_deliveries(match_json.readable(parsed), "file_path"), batch_id
            )
            self.quarantine.append(match_json.unreadable(parsed), batch_id)

    def result(self) -> DataFrame:
        return self._deliveries.read()

    def _unseen(self, files: DataFrame) -> DataFrame:
        path = F.col("file_path")
        landed = files.filter(~paths.is_in_flight(path))
        seen = (
            self.spark.read.schema(_PACKED_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(str(self._packs))
        )
        file_key = F.struct(paths.unhidden(path), "size_bytes", "modified_at").alias(
            "traits"
        )
        renamed = (
            seen.filter(paths.unhidden(path) != path)
            .join(landed, "file_path", "left_anti")
            .select(file_key)
        )
        return (
            landed.join(seen, "file_path", "left_anti")
            .select("*", file_key)
            .join(renamed, "traits", "left_anti")
        )


def stream_match_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Ingest the match files in micro-batches, appending each file's deliveries exactly once."""
    lake = Lake(spark, out_dir)
    source_dir = lake.folder("landing")
    file_count = landing.unpack_files(
        tables.read_match_files(spark, data_dir), source_dir
    )
    job = MatchIngest(
        spark,
        lake.folder("live/match_ingest"),
        files_per_batch=math.ceil(file_count / batches) or 1,
    )
    job.follow(source_dir)
    return job.result()
