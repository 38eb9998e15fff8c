"""Parquet tables with atomic multi-partition overwrites.

An in-place partition overwrite can fail halfway, cannot safely read the data it replaces, and leaves
behind partitions that should now be empty. Here each change is written to a new folder and then committed
by a small snapshot file that maps each partition to its folder. Assumes a single writer at a time.
"""

import json
from collections import deque
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nestlake.sinks.folders import create_empty_df
from nestlake.storage import Location, OwnLocation, ScratchFolder

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Superseded files are retained for this many more commits so that in-flight readers can finish.
GRACE_VERSIONS = 2

# The value of the partition column, or a tuple of values if there are several columns.
Partition = int | None | tuple[int | None, ...]


class SnapshotTable:
    """A table at ``path``, partitioned by one or more integer columns of its ``schema``.

    Each writer cleans up its own superseded files, so a running stream does not accumulate old
    versions. Use ``superseded_folders`` to list the data left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | Sequence[str],
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._partition_by = (
            [partition_by] if isinstance(partition_by, str) else list(partition_by)
        )
        self._own: dict[str, OwnLocation] = {}
        self._superseded: deque[list[OwnLocation]] = deque()

    @property
    def version(self) -> int:
        """The number of commits so far; 0 for a table that was never written."""
        return max(
            (
                int(name.removesuffix(".json"))
                for name in (self._root / "snapshots").glob("*.json")
            ),
            default=0,
        )

    @property
    def properties(self) -> dict:
        """The table properties accumulated across all commits."""
        return self._snapshot()["properties"]

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        **partition_filters: Collection[int],
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned by ``partitions`` or ``partition_filters`` (column=values)."""
        manifest = self._snapshot()["partitions"]
        selected = (
            manifest.keys()
            if partitions is None
            else manifest.keys() & map(self._partition_name, partitions)
        )
        for column, values in partition_filters.items():
            path_segments = {f"{column}={value}" for value in values}
            selected = [
                name for name in selected if path_segments.intersection(name.split("/"))
            ]
        if not selected:
            return create_empty_df(self._spark, self._schema)
        data_root = f"{self._root}/data"
        folders = (f"{data_root}/{manifest[name]}/{name}" for name in sorted(selected))
        df = (
            self._spark.read.schema(self._schema)
            .option("basePath", data_root)
            .parquet(*folders)
        )
        return df.select(*self._schema.names)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
        **properties: object,
    ) -> None:
        """Atomically overwrite ``partitions`` (the whole table by default) with ``rows``.

        The files of other partitions are not touched. Small partitions become one file each, and
        large ones are split across tasks.
        """
        previous_snapshot = self._snapshot()
        version = previous_snapshot["version"] + 1
        write_folder = ScratchFolder(
            self._spark, f"{self._root}/data", f"write=v{version}"
        )
        rebalanced = rows.select(*self._schema.names).hint(
            "rebalance", *self._partition_by
        )
        rebalanced.write.partitionBy(*self._partition_by).parquet(str(write_folder))
        manifest = dict.fromkeys(self._partitions_in(write_folder), write_folder.name)
        if partitions is not None:
            target_partitions = set(map(self._partition_name, partitions))
            if unexpected_partitions := manifest.keys() - target_partitions:
                write_folder.remove()
                raise ValueError(
                    f"rows fall outside the partitions to replace: {', '.join(sorted(unexpected_partitions))}"
                )
            manifest |= {
                name: folder
                for name, folder in previous_snapshot["partitions"].items()
                if name not in target_partitions
            }
        snapshot = {
            "version": version,
            "partitions": manifest,
            "properties": previous_snapshot["properties"] | properties,
        }
        snapshot_file = self._snapshot_file(version).publish_text(json.dumps(snapshot))
        self._own |= {
            write_folder.name: write_folder,
            snapshot_file.name: snapshot_file,
        }
        self._clear_own(previous_snapshot["partitions"], manifest, snapshot_file.name)

    def superseded_folders(self) -> list[str]:
        """List the partition folders not referenced by the current snapshot, for a retention job to delete."""
        data_root = self._root / "data"
        manifest = self._snapshot()["partitions"]
        return [
            f"{data_root}/{write_folder}/{name}"
            for write_folder in data_root.glob("write=*")
            for name in self._partitions_in(data_root / write_folder)
            if manifest.get(name) != write_folder
        ]

    def _clear_own(
        self,
        previous_manifest: dict[str, str],
        manifest: dict[str, str],
        snapshot_name: str,
    ) -> None:
        """Queue this writer's newly superseded files for cleanup, and delete those past the grace period."""
        referenced = {snapshot_name, *manifest.values()}
        unreferenced = [self._own.pop(name) for name in self._own.keys() - referenced]
        replaced = previous_manifest.items() - manifest.items()
        self._superseded.append(
            unreferenced
            + [
                self._own[folder] / name
                for name, folder in replaced
                if folder in self._own
            ]
        )
        if len(self._superseded) > GRACE_VERSIONS:
            for location in self._superseded.popleft():
                location.remove()

    def _partitions_in(self, write_folder: Location) -> list[str]:
        return write_folder.glob(
            "/".join(f"{column}=*" for column in self._partition_by)
        )

    def _snapshot(self) -> dict:
        if version := self.version:
            return json.loads(self._snapshot_file(version).read_text())
        return {"version": 0, "partitions": {}, "properties": {}}

    def _snapshot_file(self, version: int) -> Location:
        return self._root / f"snapshots/{version:010}.json"

    def _partition_name(self, partition: Partition) -> str:
        column_values = zip(
            self._partition_by,
            partition if isinstance(partition, tuple) else [partition],
            strict=True,
        )
        return "/".join(
            f"{column}={NULL_PARTITION if value is None else value}"
            for column, value in column_values
        )
