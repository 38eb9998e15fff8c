"""The match archive table, which stores the latest version of each match as one full document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.functions import matches
from nestlake.operators.latest import latest_per_key
from nestlake.operators.partitioning import bucket_count, hash_bucket
from nestlake.sinks.lake import Lake
from nestlake.sinks.snapshots import SnapshotTable
from nestlake.sources import match_json, schemas, tables
from nestlake.workspace import stage, stage_and_measure

# Sort order for deduplicating the files of a match; the last one is the latest version.
VERSION_ORDER = ("revision", "modified_at", "file_path")

MATCHES_PER_BUCKET = 200_000

_METADATA_COLUMNS = (
    "revision bigint, file_path string, modified_at timestamp_ntz, last_action string, changed_in int, "
    "season int, bucket int"
)


class MatchArchive:
    """Match documents stored at ``path``, partitioned by season and a hash bucket of the match id.

    Updating a match rewrites one bucket of one season. The bucket count is chosen on each full write
    of the archive. Merges are atomic and idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        matches_per_bucket: int = MATCHES_PER_BUCKET,
    ):
        self._spark = spark
        self._path = path
        self._matches_per_bucket = matches_per_bucket
        self._table = self._open()

    @property
    def version(self) -> int:
        return self._table.version

    def read(self, delivery_fields: Sequence[str] | None = None) -> DataFrame:
        """Read the documents with their source file, ``last_action`` and ``changed_in`` version.

        If ``delivery_fields`` is given, all other delivery fields are pruned from the scan.
        """
        return self._open(delivery_fields).read()

    def replace_all(self, docs: DataFrame) -> None:
        """Overwrite the archive with ``docs``, setting the source file columns to null."""
        source_columns = {
            "file_path": F.lit(None).cast("string"),
            "modified_at": F.lit(None).cast("timestamp_ntz"),
        }
        audit_columns = {
            "last_action": F.lit("inserted"),
            "changed_in": F.lit(self.version + 1),
        }
        num_buckets = bucket_count(docs.count(), self._matches_per_bucket)
        self._table.replace(
            _with_version_metadata(docs, num_buckets).withColumns(
                source_columns | audit_columns
            ),
            buckets=num_buckets,
        )

    def merge(
        self, files: DataFrame, newer_file_wins: bool = False
    ) -> list[int | None]:
        """Upsert documents from the readable ``files`` and return the seasons that changed.

        A stored document is replaced by a higher revision or, if ``newer_file_wins``, by a later file
        with the same revision. Upserts are selected using a few narrow columns, so full documents are
        only shuffled for the affected partitions, including any that a match moves out of.
        """
        num_buckets = self._table.properties.get("buckets") or bucket_count(
            files.count(), self._matches_per_bucket
        )
        readable = match_json.readable(match_json.parse_files(files))
        docs = _with_version_metadata(
            match_json.as_archive_documents(readable), num_buckets
        )
        incoming, incoming_buckets = stage_and_measure(docs, F.collect_set("bucket"))
        precedence = VERSION_ORDER if newer_file_wins else ("revision",)
        upserts = stage(
            _select_upserts(
                incoming, self._table.read(bucket=incoming_buckets), precedence
            )
        )
        changed_partitions = (
            upserts.select(F.explode("seasons"), "bucket").distinct().collect()
        )
        if changed_partitions:
            unchanged = self._table.read(changed_partitions).join(
                upserts, "match_id", "left_anti"
            )
            changes = upserts.select(
                "file_path", "last_action", F.lit(self.version + 1).alias("changed_in")
            )
            self._table.replace(
                unchanged.unionByName(incoming.join(changes, "file_path")),
                changed_partitions,
                buckets=num_buckets,
            )
        return list({season for season, _ in changed_partitions})

    def _open(self, delivery_fields: Sequence[str] | None = None) -> SnapshotTable:
        schema = StructType(
            [
                *schemas.archive_schema(delivery_fields),
                *StructType.fromDDL(_METADATA_COLUMNS),
            ]
        )
        return SnapshotTable(self._spark, self._path, schema, ["season", "bucket"])


def match_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised match files into the archive and report the action taken for each match."""
    archive = MatchArchive(spark, Lake(spark, out_dir).folder("archive"))
    if not archive.version:
        archive.replace_all(tables.match_docs(spark, data_dir))
    is_changed = F.col("changed_in") > archive.version
    archive.merge(tables.read_match_files(spark, data_dir))
    return archive.read(["runs.total"]).select(
        "match_id",
        F.when(is_changed, F.col("last_action")).otherwise("kept").alias("action"),
        F.when(is_changed, F.col("file_path")).alias("file_path"),
        "revision",
        "info.venue",
        matches.delivery_count().alias("deliveries"),
        matches.total_runs().alias("runs"),
    )


def season_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_from: str = "2017-01-01 00:00:00",
) -> DataFrame:
    """Load the files that landed before ``late_from``, then refresh only the seasons changed by late arrivals."""
    archive = MatchArchive(spark, Lake(spark, out_dir).folder("landed_matches"))
    files = tables.read_match_files(spark, data_dir)
    is_late = F.col("modified_at") >= F.lit(late_from).cast("timestamp_ntz")
    archive.merge(files.filter(~is_late), newer_file_wins=True)
    rewritten_seasons = F.lit(
        archive.merge(files.filter(is_late), newer_file_wins=True)
    ).cast("array<int>")
    by_season = archive.read(["runs.total"]).groupBy("season")
    return by_season.agg(
        F.count("*").alias("matches"),
        F.sum(matches.delivery_count()).alias("deliveries"),
        F.sum(matches.total_runs()).alias("runs"),
    ).withColumn(
        "rewritten",
        F.exists(rewritten_seasons, lambda season: season.eqNullSafe(F.col("season"))),
    )


def _with_version_metadata(docs: DataFrame, num_buckets: int) -> DataFrame:
    partition_columns = {
        "season": matches.season(),
        "bucket": hash_bucket(["match_id"], num_buckets),
    }
    return docs.withColumns({"revision": matches.revision()} | partition_columns)


def _select_upserts(
    incoming: DataFrame, stored: DataFrame, precedence: tuple[str, ...]
) -> DataFrame:
    """Return the latest incoming file per match, if the match is new or the file supersedes the stored version."""
    latest = latest_per_key(
        incoming.select("match_id", "season", "bucket", *VERSION_ORDER),
        ["match_id"],
        VERSION_ORDER,
    )
    existing = stored.select(
        "match_id",
        F.struct(*precedence).alias("held"),
        F.col("season").alias("held_season"),
    )
    is_new = F.col("held").isNull()
    return (
        latest.join(existing, "match_id", "left")
        .filter(is_new | (F.struct(*precedence) > F.col("held")))
        .select(
            "match_id",
            "file_path",
            "bucket",
            F.when(is_new, "inserted").otherwise("updated").alias("last_action"),
            F.when(is_new, F.array("season"))
            .otherwise(F.array("season", "held_season"))
            .alias("seasons"),
        )
    )
