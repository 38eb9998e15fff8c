"""Helpers for partitioning, bucketing and avoiding repeated expression evaluation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.session import is_local_mode

# Maximum number of bucket directories per table. Past this limit, buckets grow in size instead.
_MAX_BUCKETS = 4096


def partition_count(df: DataFrame) -> int:
    return df.rdd.getNumPartitions()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for non-adaptive shuffles, such as for bucketing and streaming state.

    On a cluster this is the session's number of shuffle partitions, and at least one per core.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    )


def repartition_across_cores(
    df: DataFrame, unique_key: str, per_core_threshold: int = 1
) -> DataFrame:
    """Repartition evenly across all cores if ``df`` has fewer than ``per_core_threshold`` partitions per core.

    The shuffle is only worthwhile before expensive per-row work. Large scans are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, unique_key)
        if partition_count(df) < cores * per_core_threshold
        else df
    )


def bucket_count(row_count: int, rows_per_bucket: int) -> int:
    return min(max(math.ceil(row_count / rows_per_bucket), 1), _MAX_BUCKETS)


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the bucket ID for ``keys``, so that a lookup only needs to read one bucket directory."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it repeatedly.

    Predicate pushdown inlines a projected expression into each filter. Wrapping it in a generator
    prevents this, because filters on a generator's output are not pushed below the generator.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))
