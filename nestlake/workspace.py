"""Staging of intermediate data in the cluster's shared storage, where it survives executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from nestlake.session import is_local_mode
from nestlake.storage import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_temporary_folder: ContextVar[str | None] = ContextVar("brief_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a unique path in shared storage, deleted when the application or active temporary workspace exits."""
    if temp_dir := _temporary_folder.get():
        return ScratchFolder(spark, temp_dir, label)
    shared_dir = shared_folder(spark)
    if shared_dir not in _application_folders:
        folder = ScratchFolder(spark, shared_dir, "nestlake")
        folder.remove_at_exit()
        _application_folders[shared_dir] = str(folder)
    return ScratchFolder(spark, _application_folders[shared_dir], label)


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in shared storage and return that table.

    This truncates lineage in a way that survives executor loss, and gives the optimizer the actual
    data size instead of an estimate.
    """
    spark = rows.sparkSession
    return _write_and_read(spark, rows, path or str(scratch_folder(spark, "stage")))


def stage_and_measure(
    rows: DataFrame, metric: Column, path: str | None = None
) -> tuple[DataFrame, object]:
    """Stage ``rows`` and compute the aggregate ``metric`` over them in the same pass."""
    observation = Observation()
    staged = stage(rows.observe(observation, metric.alias("value")), path)
    return staged, observation.get["value"]


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread staged in the block, so long-running jobs do not accumulate files."""
    folder = scratch_folder(spark, "brief")
    token = _temporary_folder.set(str(folder))
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


@contextmanager
def stage_temporarily(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in a temporary workspace and yield a DataFrame bound to the ``spark`` session."""
    with temporary_workspace(spark):
        yield _write_and_read(spark, rows, str(scratch_folder(spark, "stage")))


@contextmanager
def stage_bucketed(
    rows: DataFrame, keys: Sequence[str], buckets: int
) -> Iterator[DataFrame]:
    """Stage ``rows`` as a bucketed table for the duration of the block, so joins on ``keys`` need not shuffle it.

    Only the catalog can store bucketing metadata, so the table is registered there under a unique name.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "buckets")
    table_name = folder.name.replace("-", "_")
    try:
        writer = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
        writer.saveAsTable(table_name, format="parquet", path=str(folder))
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        folder.remove()


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
