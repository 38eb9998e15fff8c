"""Read and write directory trees as one row per file: ``file_path``, ``modified_at`` and ``content``.

Paths are relative to the root directory, and the source may also be a single file. Spark's built-in file
source holds the entire file index on the driver and skips empty and hidden files. This module instead
writes a distributed listing to a table, then repartitions the paths across tasks for reading.
"""

import functools
import itertools
import math
import os
import posixpath
import uuid
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from nestlake.operators.partitioning import task_count
from nestlake.operators.profile import compute_content_digest
from nestlake.sources import tables
from nestlake.storage import Location, ScratchFolder, open_file_system
from nestlake.workspace import scratch_folder, stage_and_measure

# Per-task limits on subdirectories scanned (beyond those assigned) and entries listed. After reaching
# either limit, a task returns its pending directories to be redistributed in the next iteration.
_FOLDERS_PER_TURN = 64
_ENTRIES_PER_TURN = 10_000

# Read partitions are sized in bytes, including a fixed open cost per file.
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_OPEN = 256 << 10
_BYTES_PER_BATCH = 1 << 20

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_FILE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "content": pa.binary(),
    }
)


@dataclass(frozen=True)
class Listing:
    """A point-in-time file listing, materialized in ``files`` as ``file_path``, ``size_bytes`` and ``modified_at``."""

    root_uri: str
    files: DataFrame
    file_count: int
    total_bytes: int

    @classmethod
    def of(cls, spark: SparkSession, source: str) -> "Listing":
        """List ``source`` recursively without holding all paths in any single process."""
        location = Location(spark, source)
        if not location.exists():
            raise FileNotFoundError(source)
        root, start_path = (
            (location.parent, location.name) if location.is_file() else (location, "")
        )
        table_dir = scratch_folder(spark, "listing")
        pending_dirs = spark.range(1, numPartitions=1).select(
            F.lit(start_path).alias("file_path")
        )
        file_count = total_bytes = 0
        for iteration in itertools.count():
            metrics = F.struct(F.count_if("is_folder"), _file_count_and_bytes())
            entries, (num_pending, file_stats) = stage_and_measure(
                _expand_folders(pending_dirs, root.uri),
                metrics,
                f"{table_dir}/turn={iteration}",
            )
            file_count = file_count + file_stats[0]
            total_bytes = total_bytes + file_stats[1]
            if not num_pending:
                break
            num_partitions = min(num_pending, task_count(spark))
            pending_dirs = (
                entries.where("is_folder")
                .select("file_path")
                .repartition(num_partitions, "file_path")
            )
        files = (
            spark.read.schema(entries.schema)
            .parquet(str(table_dir))
            .where("NOT is_folder")
            .drop("is_folder", "turn")
        )
        return cls(root.uri, files, file_count, total_bytes)

    def only(self, files: DataFrame) -> "Listing":
        """Return a listing restricted to ``files``, a subset of this listing's rows."""
        staged, (file_count, total_bytes) = stage_and_measure(
            files.select(self.files.columns), _file_count_and_bytes()
        )
        return replace(
            self, files=staged, file_count=file_count, total_bytes=total_bytes
        )

    def fingerprint(self) -> str:
        """Return a string that changes whenever a file is added, removed or rewritten."""
        (checksum,) = self.files.agg(F.bit_xor(F.xxhash64(*self.files.columns))).first()
        return f"{self.root_uri} {self.file_count} {checksum}"

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read each file's content as a string, or null if empty. Missing files raise unless ``missing_ok`` is set."""
        root_uri = self.root_uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = open_file_system(root_uri)
            rows, buffered_bytes = [], 0
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                try:
                    with filesystem.open_input_file(
                        posixpath.join(root, entry["file_path"])
                    ) as file:
                        content = file.read()
                except FileNotFoundError:
                    if missing_ok:
                        continue
                    raise
                rows.append(entry | {"content": content or None})
                buffered_bytes += len(content) + len(entry["file_path"])
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)

        min_partitions = math.ceil(
            (self.total_bytes + self.file_count * _BYTES_PER_OPEN) / _BYTES_PER_TASK
        )
        num_partitions = max(
            min_partitions, self.files.sparkSession.sparkContext.defaultParallelism
        )
        repartitioned = self.files.select("file_path", "modified_at").repartition(
            num_partitions, "file_path"
        )
        with_content = repartitioned.mapInArrow(
            read_partition, _to_spark_schema(_FILE_SCHEMA)
        )
        return with_content.withColumn("content", F.col("content").cast("string"))


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Recursively list the files under ``source`` with their ``file_path``, ``size_bytes`` and ``modified_at``."""
    return Listing.of(spark, source).files


def read_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the content of every file under ``source`` as a string. Empty files have null content."""
    return Listing.of(spark, source).read()


def unpack_files(files: DataFrame, target: str) -> int:
    """Write each row's ``content`` to its ``file_path`` under ``target`` and return the number of files written.

    Tasks write to a sibling staging directory and then rename, so a failed task leaves no partial file
    in the target.
    """
    spark = files.sparkSession
    target_dir = Location(spark, target)
    staging_dir = ScratchFolder(spark, str(target_dir.parent), "_unpacking")
    target_dir.make_folder()
    staging_dir.make_folder()
    root_uri = target_dir.uri
    staging_name = staging_dir.name

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_file_system(root_uri)
        temp_path = posixpath.join(
            posixpath.dirname(root), staging_name, uuid.uuid4().hex
        )
        ensure_dir = functools.lru_cache(filesystem.create_dir)
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["content"]
            ):
                path = posixpath.normpath(posixpath.join(root, file_path))
                if not path.startswith(f"{root}/"):
                    raise ValueError(f"{file_path!r} leads out of the target folder")
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer() or b"")
                ensure_dir(posixpath.dirname(path))
                filesystem.move(temp_path, path)
            yield batch.select(["file_path"])

    try:
        return (
            files.select("file_path", "content")
            .mapInArrow(write_partition, "file_path string")
            .count()
        )
    finally:
        staging_dir.remove()


def restore_match_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the ``match_files`` table into a landing directory in the workspace and return its path."""
    root = str(scratch_folder(spark, "landing"))
    unpack_files(tables.read_match_files(spark, data_dir), root)
    return root


def unpack_once(files: DataFrame, parent: str) -> str:
    """Unpack ``files`` into a content-addressed directory under ``parent``, unless it exists, and return its path."""
    root = Location(files.sparkSession, f"{parent}/{compute_content_digest(files)}")
    root.make_once(lambda staging_dir: unpack_files(files, staging_dir))
    return str(root)


def _file_count_and_bytes() -> Column:
    """Aggregate entries into ``[file count, total bytes]``. Directories have a null size and are not counted."""
    return F.array(F.count("size_bytes"), F.coalesce(F.sum("size_bytes"), F.lit(0)))


def _to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def _expand_folders(directories: DataFrame, root_uri: str) -> DataFrame:
    """Run one listing iteration over ``directories``, returning the files found and any unscanned subdirectories."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_file_system(root_uri)
        for batch in batches:
            entries = _walk(filesystem, root, batch["file_path"].to_pylist())
            while chunk := list(itertools.islice(entries, _ENTRIES_PER_TURN)):
                yield pa.record_batch(
                    list(map(list, zip(*chunk))), schema=_ENTRY_SCHEMA
                )

    return directories.mapInArrow(list_partition, _to_spark_schema(_ENTRY_SCHEMA))


def _walk(
    filesystem: fs.FileSystem, root: str, assigned_dirs: list[str]
) -> Iterator[tuple]:
    """Scan all ``assigned_dirs``, then their subdirectories breadth-first, up to the per-iteration limits."""
    pending_dirs = deque(assigned_dirs)
    subdir_count = 0
    entry_count = 0
    for scanned_count in itertools.count():
        if not pending_dirs or (
            scanned_count >= len(assigned_dirs) and entry_count >= _ENTRIES_PER_TURN
        ):
            break
        for path, is_folder, *metadata in _iter_entries(
            filesystem, root, pending_dirs.popleft()
        ):
            entry_count = entry_count + 1
            subdir_count = subdir_count + is_folder
            if is_folder and subdir_count <= _FOLDERS_PER_TURN:
                pending_dirs.append(path)
            else:
                yield path, is_folder, *metadata
    yield from ((path, True, None, None) for path in pending_dirs)


def _iter_entries(filesystem: fs.FileSystem, root: str, path: str) -> Iterator[tuple]:
    """Yield the direct children of ``path``, or its own entry if it is a file.

    Local and mounted directories are listed lazily. Arrow's remote storage clients return all of a
    directory's entries at once.
    """
    full_path = posixpath.join(root, path).rstrip("/")
    path_info = filesystem.get_file_info(full_path)
    if path_info.is_file:
        path = posixpath.dirname(path)
        file_infos = [path_info]
    elif isinstance(filesystem, fs.LocalFileSystem):
        file_infos = (
            filesystem.get_file_info(entry.path) for entry in os.scandir(full_path)
        )
    else:
        file_infos = filesystem.get_file_info(fs.FileSelector(full_path))
    for info in file_infos:
        if info.is_file:
            yield posixpath.join(path, info.base_name), False, info.size, info.mtime
        elif info.type == fs.FileType.Directory:
            yield posixpath.join(path, info.base_name), True, None, None
