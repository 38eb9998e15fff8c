"""Spark session creation and configuration."""

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Single-JVM batch jobs need GC throughput rather than short pauses, and a large cache for generated code.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseCondCardMark -Xmn1500m -XX:ReservedCodeCacheSize=512m "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Match files are small and Parquet compresses them 30x, so the default open cost of 4 MB per file
    # creates too many tasks for the raw files and too few for Parquet.
    "spark.sql.files.openCostInBytes": "256k",
    # A row can hold a whole file or match, so the default batch of 4,096 rows takes hundreds of megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The JVM does not JIT-compile methods above this size, which codegen for a 50-column table can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``settings``.

    Jobs also run on an externally created session; results do not depend on these defaults.
    """
    conf = (
        SparkConf()
        .setAppName("nestlake")
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session on ``cores`` cores (all by default), with one shuffle partition per core."""
    cores = cores or os.cpu_count()
    local_defaults = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "4m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(f"local[{cores}]", local_defaults | dict(settings or {}))


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism at two tasks per core instead of one task per path."""
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    return session_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(max_tasks)},
    )
