"""Helpers for the code that runs in Python workers."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from nestlake.storage import Location, open_file_system

Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """An object built lazily once per worker from a small broadcast ``source`` and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[str], Built], source: str
    ):
        self._build = factory
        self._cell = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Built:
        cache = self._cell.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def iter_bounded_slices(sizes: np.ndarray, max_total_size: int) -> Iterator[slice]:
    """Yield consecutive slices of ``sizes`` that sum to at most ``max_total_size``, or hold one oversized element."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + max_total_size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def ensure_empty_folder(spark: SparkSession, path: str) -> Location:
    """Return the folder at ``path``, creating it if needed. Raise ``FileExistsError`` if it is not empty."""
    folder = Location(spark, path)
    if folder.exists() and not folder.is_empty():
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    return folder


@contextmanager
def open_atomic_output(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success, so a retried task can safely overwrite it."""
    fs, folder = open_file_system(folder_uri)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    fs, folder = open_file_system(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")
