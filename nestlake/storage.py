"""Lightweight metadata operations on any file system accessible to the Spark session."""

import fnmatch
import re
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import SparkSession


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI. Used for file access on executors."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the absolute path with its scheme, without percent-encoding."""
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(self._spark, self._path.getParent().toString())

    @property
    def uri(self) -> str:
        """The absolute path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_empty(self) -> bool:
        return not self._fs.listStatusIterator(self._path).hasNext()

    def glob(self, pattern: str) -> list[str]:
        """Return relative paths matching ``pattern`` (empty if this directory is missing). Meant for small listings."""
        head, _, tail = pattern.partition("/")
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        names = sorted(
            fnmatch.filter((status.getPath().getName() for status in statuses), head)
        )
        return (
            [
                f"{name}/{subpath}"
                for name in names
                for subpath in (self / name).glob(tail)
            ]
            if tail
            else names
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def make_once(
        self, write: Callable[[str], object], drafts: str | None = None
    ) -> bool:
        """Atomically create this directory if it does not exist, and return whether this call created it.

        ``write`` populates a staging directory that is then renamed into place, so only one concurrent
        run succeeds. The staging directory is a sibling by default; pass ``drafts`` to stage elsewhere
        if a reader is watching the parent directory.
        """
        if self.exists():
            return False
        staging_dir = ScratchFolder(self._spark, drafts or str(self.parent), "draft")
        try:
            write(str(staging_dir))
            staging_dir.move_to(self)
        except FileExistsError:
            if not self.exists():
                raise
            return False
        finally:
            staging_dir.remove()
        # If a concurrent run won the race, the rename moved our staging directory inside that run's output.
        orphaned_dir = OwnLocation(self._spark, f"{self}/{staging_dir.name}")
        return not orphaned_dir.remove()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> "OwnLocation":
        """Atomically create this file with ``text``, so readers never see a partial write."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
        return OwnLocation(self._spark, str(self))


class OwnLocation(Location):
    """A file or directory created by this run. The library never deletes any other location."""

    def __truediv__(self, name: str) -> "OwnLocation":
        return OwnLocation(self._spark, f"{self}/{name}")

    def remove(self) -> bool:
        """Delete this path recursively and return whether anything was deleted."""
        return self._fs.delete(self._path, True)


class ScratchFolder(OwnLocation):
    """A uniquely named temporary directory under ``parent``."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._path)
