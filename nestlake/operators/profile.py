"""Exact profiling of string columns, and row hashing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.functions.text import is_full_match
from nestlake.operators.columns import quote_identifier


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, distinct and integer counts, maximum length and mode.

    All statistics are derived from value counts computed in a single scan. Ties for the most
    frequent value resolve to the smallest value.
    """
    column_names = F.lit(df.columns)
    unpivoted_df = df.select(
        F.posexplode(F.array(*map(quote_identifier, df.columns))).alias(
            "column_no", "value"
        )
    )
    value_counts_df = unpivoted_df.groupBy("column_no", "value").count()
    # Add a zero null count per column so that every column is profiled even if the table is empty.
    zero_counts_df = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    value, count = F.col("value"), F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    mode = F.min(F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value)))
    return (
        value_counts_df.union(zero_counts_df)
        .groupBy(F.get(column_names, F.col("column_no")).alias("column_name"))
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            count_rows_where(is_full_match(value, "[0-9]+")).alias("integer_count"),
            F.max(F.length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            (-mode["rarity"]).alias("top_count"),
        )
    )


def compute_content_digest(df: DataFrame) -> str:
    """Compute a short, order-independent digest of the rows in one scan. Collisions are very unlikely."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash(df.columns).cast("decimal(28)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns``, including null flags because Spark's hash skips nulls."""
    names = list(map(quote_identifier, columns))
    return F.expr(
        f"xxhash64({seed}, {', '.join(names)}, {', '.join(f'{name} IS NULL' for name in names)})"
    )
