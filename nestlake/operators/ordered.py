"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task. These operators return the same results
but split large groups across multiple tasks in proportion to their size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlake.operators.joins import salted_join
from nestlake.operators.partitioning import task_count
from nestlake.workspace import stage


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    runs_of: str | None = None,
) -> DataFrame:
    """Add running aggregates, including the current row, per ``keys`` group sorted by ascending ``order_by``.

    ``position`` is the 1-based row number. ``sums`` and ``maxima`` map output column names to input
    columns; sums treat nulls as 0. If ``runs_of`` is set, ``run_no`` numbers the runs of consecutive
    equal values in that column, starting at 1. Key and value comparisons are null-safe.

    Rows are range-partitioned by key and order into evenly sized slices, which are aggregated
    independently. Only a slice's first group can continue from an earlier slice, so the carry-over is
    at most one row per shuffle partition and is broadcast. The result is cheap to read repeatedly.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    partials_df = stage(_scan_within_slices(df, keys, order_by, sums, maxima, runs_of))
    additive_cols = ["position", *sums, *(["run_no"] if runs_of else [])]

    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_exprs = {name: F.sum(name).over(preceding_window) for name in additive_cols}
    carry_exprs |= {name: F.max(name).over(preceding_window) for name in maxima}
    slice_ends_df = partials_df.filter("_ends_slice").withColumn(
        "_continues", F.row_number().over(slice_window) > 1
    )
    if runs_of:
        same_value = F.col("_first_value").eqNullSafe(F.lag(runs_of).over(slice_window))
        slice_ends_df = slice_ends_df.withColumn(
            "_splits_run", (F.col("_continues") & same_value).cast("int")
        )
        carry_exprs["run_no"] -= F.sum("_splits_run").over(slice_window)
    carry_df = slice_ends_df.select(
        "_slice",
        "_continues",
        F.struct(
            *keys, *(expr.alias(name) for name, expr in carry_exprs.items())
        ).alias("_carry"),
    ).filter("_continues")

    same_group = F.lit(True)
    for key in keys:
        same_group &= F.col(key).eqNullSafe(F.col("_carry")[key])
    carry = F.when(same_group, F.col("_carry"))
    return partials_df.join(F.broadcast(carry_df), "_slice", "left").select(
        *df.columns,
        *(
            (F.col(name) + F.coalesce(carry[name], F.lit(0))).alias(name)
            for name in additive_cols
        ),
        *(F.greatest(name, carry[name]).alias(name) for name in maxima),
    )


def _scan_within_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str],
    runs_of: str | None,
) -> DataFrame:
    """Compute running aggregates per group within each slice, ignoring earlier slices."""
    window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Partition by slice ID, since the window's hash partitioning could assign several slices to one task.
    sliced_df = partitioned_df.repartitionById(task_count(df.sparkSession), "_slice")
    exprs = {
        "position": F.row_number().over(window),
        "_ends_slice": F.lead(F.lit(False), 1, True).over(window),
    }
    exprs |= {
        name: F.coalesce(F.sum(source).over(running_window), F.lit(0))
        for name, source in sums.items()
    }
    exprs |= {
        name: F.max(source).over(running_window) for name, source in maxima.items()
    }
    if not runs_of:
        return sliced_df.withColumns(exprs)
    exprs["_first_value"] = F.first(runs_of).over(running_window)
    exprs["_repeats"] = F.col(runs_of).eqNullSafe(F.lag(runs_of).over(window))
    starts_run = (F.col("position") == 1) | ~F.col("_repeats")
    return (
        sliced_df.withColumns(exprs)
        .withColumn("run_no", F.count_if(starts_run).over(running_window))
        .drop("_repeats")
    )


def with_preceding_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` counting the group's rows that sort strictly earlier by ascending ``order_by``.

    Intended for low-cardinality sort columns, such as days or points: rows are pre-aggregated per
    value and the window runs only over those counts. Rows with a null key or sort value get null and
    are not counted. ``df`` is read three times, so it should be cheap to compute.
    """
    join_keys = [*keys, *order_by]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = (
        df.dropna(subset=join_keys).groupBy(*join_keys).agg(F.count("*").alias("_rows"))
    )
    preceding_df = counts_df.select(
        *join_keys, F.coalesce(F.sum("_rows").over(window), F.lit(0)).alias(name)
    )
    return salted_join(df, preceding_df, join_keys, "left").select(*df.columns, name)
