"""Flatten match documents to wide or long format, and audit the fan-out of the wide format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import matches
from nestlake.operators.flatten import flattened_row_count, flattened_sum, flatten
from nestlake.operators.json_leaves import leaf_values
from nestlake.operators.nested_types import drop_fields
from nestlake.sources import schemas, tables

# Reading one field from each array in a delivery is enough to get the array lengths.
AUDITED_FIELDS = ("runs.total", "wickets.fielders.name", "replacements.role.reason")


def audit_fanout(docs_df: DataFrame) -> DataFrame:
    """Compare each match's projected row count and run total in the bronze table with the true values.

    The projections are computed from array lengths, without materializing any flattened rows.
    """
    schema = drop_fields(docs_df.schema, schemas.DATA_KEYED_FIELDS)
    innings = F.col("innings")
    innings_type = schema["innings"].dataType
    counts_df = docs_df.select(
        "match_id",
        flattened_row_count(F.col("info"), schema["info"].dataType).alias("info_rows"),
        flattened_row_count(innings, innings_type).alias("innings_rows"),
        matches.delivery_count().alias("deliveries"),
        matches.total_runs().alias("true_runs"),
        flattened_sum(
            innings, innings_type, ["overs", "deliveries", "runs", "total"]
        ).alias("innings_runs"),
    )
    return counts_df.select(
        "match_id",
        "info_rows",
        "innings_rows",
        (F.col("info_rows") * F.col("innings_rows")).alias("flat_rows"),
        "deliveries",
        "true_runs",
        (F.col("info_rows") * F.col("innings_runs")).alias("flat_runs"),
    )


def flatten_nested_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archive's innings into scalar columns."""
    return flatten(tables.match_docs(spark, data_dir).select("match_id", "innings"))


def flatten_leaf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten match files of any schema into one row per leaf value, avoiding fan-out."""
    return leaf_values(
        tables.read_match_files(spark, data_dir), "content", keep=["file_path"]
    )


def flatten_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, before a load, how much flattening would inflate each match's row count and run total."""
    return audit_fanout(tables.match_docs(spark, data_dir, AUDITED_FIELDS))
