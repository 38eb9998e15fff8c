"""Readers for the corpus tables, and the text and key expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents: ``doc_id``, ``text`` and any metadata columns."""
    return _repartition_if_few_files(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return _repartition_if_few_files(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def document_key() -> Column:
    """Build a key that distinguishes documents even if ``doc_id`` is null or duplicated. Sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _repartition_if_few_files(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition if the scan would leave most cores idle. Inputs with at least one file per core are never shuffled.

    Each Parquet row group belongs to a single split, so only non-empty partitions count. The check reads no columns.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) >= num_cores
        or 2 * df.select(F.spark_partition_id()).distinct().count() >= num_cores
    ):
        return df
    return df.repartition(num_cores, partition_key)
