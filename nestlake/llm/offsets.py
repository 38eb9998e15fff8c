"""Compute cumulative row offsets within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_offset(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group: Column,
    bucket: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the exclusive running sum of ``weight`` per ``group``, ordered by ``bucket``, ``order_by``.

    Each window partition covers one bucket of one group. Bucket totals are pre-aggregated before the shuffle
    and then broadcast, so the caller must bound the number of (group, bucket) pairs. ``df`` is scanned twice.
    """
    keyed_df = df.withColumns(
        {
            "_cell": F.struct(group.alias("group"), bucket.alias("part")),
            "_weight": weight,
        }
    )
    totals = keyed_df.groupBy("_cell").agg(F.sum("_weight").alias("_weight"))
    base_offsets = totals.select(
        "_cell",
        _exclusive_running_sum(
            Window.partitionBy("_cell.group").orderBy("_cell.part")
        ).alias("_base"),
    )
    local_offsets = keyed_df.withColumn(
        "_within",
        _exclusive_running_sum(Window.partitionBy("_cell").orderBy(*order_by)),
    )
    joined = local_offsets.join(F.broadcast(base_offsets), "_cell")
    return joined.select(
        *df.columns, (F.col("_base") + F.col("_within")).alias(output_col)
    )


def _exclusive_running_sum(window) -> Column:
    return F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("_weight")
