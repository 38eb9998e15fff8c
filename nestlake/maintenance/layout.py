"""Rewrite the file layout of stored data and report file and partition statistics."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.operators.columns import quote_identifier
from nestlake.operators.repeats import fold_rare_repeats
from nestlake.session import session_settings
from nestlake.sinks import catalog
from nestlake.sinks.folders import read_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import tables
from nestlake.workspace import temporary_workspace, scratch_folder

# Up to this many output files are built by coalescing staged Parquet, which adds one scan per file to the plan.
_SMALL_FILE_COUNT = 64


def rewrite_as_files(
    df: DataFrame, path: str, n_files: int, even: bool = True
) -> DataFrame:
    """Overwrite ``path`` with ``df`` in ``n_files`` files and return a DataFrame over the written data.

    With ``even``, rows are distributed evenly regardless of their keys. One task writes each file, so for
    small file counts the large partitions are staged as Parquet, which is much smaller than shuffle data.
    Otherwise the input is only coalesced, which saves a pass but cannot produce more files than there
    are input partitions and limits read parallelism to one task per output file.
    """
    spark = df.sparkSession
    # By default Spark would collapse a union of single-partition DataFrames into one partition.
    with temporary_workspace(spark), session_settings(
        spark, {"spark.sql.unionOutputPartitioning": "false"}
    ):
        if even:
            output_df = (
                _repartition_evenly(df, n_files)
                if n_files <= _SMALL_FILE_COUNT
                else df.repartition(n_files)
            )
        else:
            output_df = df.coalesce(n_files)
        output_df.write.option("maxRecordsPerFile", 0).parquet(path, mode="overwrite")
    return read_folder(spark, path, df.schema)


def compute_file_stats(df: DataFrame) -> DataFrame:
    """Summarize a file scan in one row: row count, distinct row count, file count, and min and max rows per file."""
    per_file_df = (
        df.groupBy("_metadata.file_path").agg(F.count("*").alias("rows")).select("rows")
    )
    distinct_count_df = fold_rare_repeats(df).agg(F.count("*").alias("distinct_rows"))
    return per_file_df.unionByName(distinct_count_df, allowMissingColumns=True).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("rows").alias("file_count"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
    )


def describe_partitions(spark: SparkSession, table: catalog.Table) -> DataFrame:
    """Return the row count, file count and size in bytes of each table partition, without reading data columns."""
    table_df = catalog.read_table(spark, table)
    partition_cols = [
        quote_identifier(name) for name in catalog.partition_columns(spark, table)
    ]
    file_metadata_df = table_df.select(
        *partition_cols, "_metadata.file_path", "_metadata.file_size"
    )
    return (
        file_metadata_df.groupBy(*partition_cols, "file_path", "file_size")
        .count()
        .groupBy(*partition_cols)
        .agg(
            F.sum("count").alias("row_count"),
            F.lit(len(table_df.columns)).alias("column_count"),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("size_bytes"),
            F.lit(catalog.describe_table(spark, table)["Provider"]).alias("format"),
        )
    )


def ball_csv_repartition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_counts: Sequence[int] = (2, 16, 20),
) -> DataFrame:
    """Rewrite the ball rows once per target file count and return file statistics for each layout."""
    lake = Lake(spark, out_dir)
    balls_df = tables.ball_rows(spark, data_dir)
    stats_dfs = []
    for n_files in file_counts:
        written_df = rewrite_as_files(
            balls_df, lake.folder(f"ball_rows_in_{n_files}_files"), n_files
        )
        stats_dfs.append(
            compute_file_stats(written_df).select(
                F.lit(n_files).alias("files_wanted"), "*"
            )
        )
    return reduce(DataFrame.union, stats_dfs)


def table_detail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ball rows to a table partitioned by season and describe each partition."""
    table = Lake(spark, out_dir).table("bronze", "ball_rows")
    catalog.overwrite_table(tables.ball_rows(spark, data_dir), table, ["season"])
    return describe_partitions(spark, table)


def _repartition_evenly(df: DataFrame, n_partitions: int) -> DataFrame:
    """Split ``df`` into equal-sized partitions by staging it as Parquet in parallel. Adjacent rows stay together."""
    spark = df.sparkSession
    row_counts = dict(df.groupBy(F.spark_partition_id()).count().collect())
    *offsets, total_rows = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ),
        initial=0,
    )
    partition_offset = F.get(
        F.from_json(F.lit(str(offsets)), "array<bigint>"), F.spark_partition_id()
    )
    row_index = F.coalesce(
        partition_offset, F.lit(0)
    ) + F.monotonically_increasing_id() % (1 << 33)
    # The modulo keeps every row's target partition in range even if the input partitioning changed after the count.
    target_partition = (
        F.floor(row_index * n_partitions / max(total_rows, 1)) % n_partitions
    ).cast("int")
    assigned_df = df.withColumn("_share", target_partition)
    staging_dir = str(scratch_folder(spark, "shares"))
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(n_partitions + 1)}
    ):
        assigned_df.write.parquet(staging_dir, partitionBy="_share", compression="zstd")
    staged_df = read_folder(spark, staging_dir, assigned_df.schema)
    partition_dfs = (
        staged_df.filter(F.col("_share") == partition_id).drop("_share").coalesce(1)
        for partition_id in range(n_partitions)
    )
    return reduce(DataFrame.union, partition_dfs)
