"""Flatten nested rows and write them to Parquet directly from Spark tasks using Arrow."""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from nestlake.operators.folded import Folded, gathered
from nestlake.session import session_settings
from nestlake.storage import Location, ScratchFolder, open_file_system
from nestlake.workspace import stage

# Types that Arrow and Spark write identically, regardless of session settings.
_PRIMITIVE_TYPES = {"string", "bigint", "int", "double", "boolean"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STATISTICS = "parquet.column.statistics.enabled"

# Beyond this limit a task closes its oldest file, and opens a new one if that partition appears again.
_MAX_OPEN_FILES = 128

# Limit batches by row count, as a Parquet scan does. Checking their byte size after every row doubles their cost.
_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


def can_write_flattened(
    folder: Location, df: DataFrame, partition_by: Sequence[str]
) -> bool:
    """Return whether Arrow can access ``folder``, all columns are primitive, and any partitioning is by one int column."""
    column_types = dict(df.dtypes)
    try:
        open_file_system(folder.uri)
    except (pa.ArrowException, OSError):
        return False
    return set(column_types.values()) <= _PRIMITIVE_TYPES and [
        column_types[name] for name in partition_by
    ] in ([], ["int"])


@contextmanager
def stage_flattened_files(
    folded: Folded,
    columns: Sequence[str],
    folder: Location,
    partition: str | None,
    options: Mapping[str, object],
) -> Iterator[Callable[[], None]]:
    """Stage ``columns`` of the flattened rows next to ``folder``, and yield a function that commits the files to it.

    Each task attempt writes uniquely named files and returns their names as rows. Spark keeps the output of
    only one attempt, so files from failed or speculative duplicate attempts are never committed. Only the
    Parquet ``options`` for compression and statistics are applied.
    """
    spark = folded.rows.sparkSession
    staging_folder = ScratchFolder(spark, str(folder.parent), "draft")
    staging_uri = staging_folder.uri
    folder_name = folder.name
    flatten = folded.unfold
    # Pass columns to Python by position, since a dot in a name would be parsed as struct field access.
    input_columns = folded.rows.columns
    positional_df = folded.rows.toDF(*map(str, range(len(input_columns))))
    data_columns = [name for name in columns if name != partition]
    statistics_default = options.get(_STATISTICS, True)
    writer_options = {
        "compression": options.get("parquet.compression", "snappy"),
        "write_statistics": [
            name
            for name in data_columns
            if options.get(f"{_STATISTICS}#{name}", statistics_default)
        ],
        "write_batch_size": 8192,
        "store_schema": False,
    }

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(staging_uri)
        writers: dict[str, pq.ParquetWriter] = {}
        try:
            for table in flatten(
                gathered(
                    (batch.rename_columns(input_columns) for batch in batches),
                    partition,
                )
            ):
                partition_path, data = _partition_folder(
                    table, partition
                ), table.select(data_columns)
                if partition_path not in writers:
                    if len(writers) == _MAX_OPEN_FILES:
                        writers.pop(next(iter(writers))).close()
                    file_name = f"part-{uuid.uuid4().hex}.parquet"
                    writers[partition_path] = pq.ParquetWriter(
                        posixpath.join(root, file_name),
                        data.schema,
                        fs,
                        **writer_options,
                    )
                    yield pa.record_batch(
                        {"below": [partition_path], "name": [file_name]}
                    )
                writers[partition_path].write_table(data)
        finally:
            for writer in writers.values():
                writer.close()

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(staging_uri)
        for batch in batches:
            for partition_path, file_name in zip(*batch.to_pydict().values()):
                target = posixpath.join(
                    posixpath.dirname(root), folder_name, partition_path, file_name
                )
                # An earlier attempt of this task may have already moved the file.
                if not fs.get_file_info(target).is_file:
                    fs.create_dir(posixpath.dirname(target))
                    fs.move(posixpath.join(root, file_name), target)
            yield batch

    def commit() -> None:
        staged_files.mapInArrow(move_files, staged_files.schema).count()
        if not (success_marker := folder / "_SUCCESS").exists():
            success_marker.publish_text("")

    staging_folder.make_folder()
    try:
        with session_settings(spark, _ARROW_BATCH_SETTINGS):
            staged_files = stage(
                positional_df.mapInArrow(write_files, "below string, name string"),
                str(staging_folder / "names"),
            )
        yield commit
    finally:
        staging_folder.remove()


def _partition_folder(table: pa.Table, partition: str | None) -> str:
    if not partition:
        return ""
    value = table[partition][0].as_py()
    return f"{partition}={_NULL_PARTITION if value is None else value}"
