"""An append-only Parquet table for exactly-once streaming writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.operators.latest import latest_per_key
from nestlake.sinks.folders import create_empty_df, read_folder
from nestlake.storage import Location


class BatchTable:
    """A table partitioned by batch id, so a replayed batch overwrites its earlier output."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.select(*self._schema.names, F.lit(batch_id).alias("batch_id"))
        writer = batch_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            *self._partition_by, "batch_id"
        )
        writer.parquet(self._path, mode="overwrite")

    def read(self) -> DataFrame:
        return self.read_batches().drop("batch_id")

    def read_latest(self, keys: Sequence[str]) -> DataFrame:
        """Treat the table as a changelog and return the latest row per key, by batch id."""
        return latest_per_key(self.read_batches(), keys, ["batch_id"]).drop("batch_id")

    def read_batches(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` that wrote each one."""
        schema = StructType(list(self._schema)).add("batch_id", "long")
        if not Location(self._spark, self._path).exists():
            return create_empty_df(self._spark, schema)
        return read_folder(self._spark, self._path, schema).select(*schema.names)
