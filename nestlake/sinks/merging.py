"""A table for incremental merges of small batches, at a cost that does not grow with its history."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.operators.partitioning import bucket_count, hash_bucket
from nestlake.sinks.snapshots import SnapshotTable

ENTRIES_PER_BUCKET = 1_000_000


class MergeTable:
    """A snapshot table partitioned by time period, where a merge reads and rewrites only the affected periods.

    Changes almost always target recent rows, so a merge typically affects one or two periods. An index maps
    a batch's ``keys`` to their periods. A row's period is derived from its ``time`` column, and keys must
    not be null. ``period_days`` cannot change after the first merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        time: str,
        period_days: int,
    ):
        self._table = SnapshotTable(
            spark, path, StructType(list(schema)).add("period", "integer"), "period"
        )
        self._keys = list(keys)
        self._period_days = self._table.properties.get("period_days", period_days)
        self._period = (
            F.floor(F.unix_date(F.to_date(time)) / self._period_days)
            .cast("int")
            .alias("period")
        )
        self._index = _PeriodIndex(
            spark, f"{path}/index", StructType([schema[name] for name in keys])
        )
        if self._table.version and not self._index.exists():
            self._index.enter(self._table.read().select(*keys, "period"))

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        return self._table.read(periods).drop("period")

    def merge(
        self,
        changes: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[int]:
        """Merge ``changes`` by applying ``reduce_fn`` to their union with the stored rows; return the affected periods.

        ``changes`` is evaluated more than once. ``reduce_fn`` may only combine rows with the same keys, and
        each output row must take its time from one of those rows. For non-idempotent changes, pass an
        increasing ``batch_id``; batches that were already merged are skipped.
        """
        # Update the index first, so after a failure it may list extra periods but never misses one.
        affected_periods = self._index.enter(changes.select(*self._keys, self._period))
        batch_properties = {} if batch_id is None else {"batch_id": batch_id}
        is_replay = batch_id is not None and batch_id <= self._table.properties.get(
            "batch_id", -1
        )
        if affected_periods and not is_replay:
            merged = reduce_fn(self.read(affected_periods).unionByName(changes)).select(
                "*", self._period
            )
            self._table.replace(
                merged,
                affected_periods,
                period_days=self._period_days,
                **batch_properties,
            )
        return affected_periods


class _PeriodIndex:
    """A hash-bucketed index of the periods each key has appeared in. The bucket count doubles as buckets fill."""

    def __init__(self, spark: SparkSession, path: str, keys: StructType):
        self._keys = keys.names
        schema = (
            StructType(list(keys)).add("period", "integer").add("bucket", "integer")
        )
        self._table = SnapshotTable(spark, path, schema, "bucket")

    def exists(self) -> bool:
        return self._table.version > 0

    def enter(self, entries: DataFrame) -> list[int]:
        """Add ``entries`` (keys and ``period``) to the index and return all periods for those keys."""
        properties = {"buckets": 1, "entries": 0} | self._table.properties
        num_buckets = properties["buckets"]
        incoming = entries.withColumn("bucket", hash_bucket(self._keys, num_buckets))
        buckets_to_read = (
            [bucket for (bucket,) in incoming.select("bucket").distinct().collect()]
            if num_buckets > 1
            else [0]
        )
        existing = self._table.read(buckets_to_read).withColumnRenamed(
            "period", "known"
        )
        combined = existing.unionByName(
            incoming.withColumnRenamed("period", "now"), allowMissingColumns=True
        )
        periods_by_key = combined.groupBy(*self._keys, "bucket").agg(
            *(F.collect_set(name).alias(name) for name in ("known", "now"))
        )
        affected_entries = periods_by_key.filter(F.size("now") > 0).withColumn(
            "period", F.explode(F.array_union("known", "now"))
        )
        is_new = ~F.array_contains("known", F.col("period"))
        aggregates = (
            F.collect_set("period"),
            F.collect_set(F.when(is_new, F.col("bucket"))),
            F.count_if(is_new),
        )
        periods, changed_buckets, num_added = affected_entries.agg(*aggregates).first()

        num_entries = properties["entries"] + num_added
        if bucket_count(num_entries, ENTRIES_PER_BUCKET) > num_buckets:
            num_buckets = bucket_count(2 * num_entries, ENTRIES_PER_BUCKET)
            changed_buckets = None
        if num_added:
            merged = (
                self._table.read(changed_buckets)
                .union(incoming)
                .withColumn("bucket", hash_bucket(self._keys, num_buckets))
            )
            entries_to_write = (
                merged.filter(F.col("bucket").isin(changed_buckets))
                if changed_buckets
                else merged
            )
            self._table.replace(
                entries_to_write.distinct(),
                changed_buckets,
                buckets=num_buckets,
                entries=num_entries,
            )
        return periods
