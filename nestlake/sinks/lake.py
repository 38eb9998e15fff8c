"""The layout of a job's outputs under one root folder."""

import hashlib

from pyspark.sql import SparkSession

from nestlake.sinks.catalog import Table
from nestlake.storage import Location
from nestlake.workspace import scratch_folder


class Lake:
    """Resolves output paths and catalog tables under ``root``.

    Without a root, outputs are temporary: they are written to the workspace and last as long as the
    application. Database names are suffixed with a hash of the root to avoid table name collisions between lakes.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ):
        self.root = str(root or scratch_folder(spark, "lake"))
        self.file_format = file_format
        self._digest = hashlib.sha256(
            Location(spark, self.root).uri.encode()
        ).hexdigest()[:10]

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def quarantine(self, name: str) -> str:
        return self.folder(f"quarantine/{name}")

    def table(self, database: str, name: str) -> Table:
        return Table(
            f"{database}_{self._digest}", name, self.folder(database), self.file_format
        )
