"""Deduplication to the latest row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    merged: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    ``merged`` maps columns to aggregates over all rows of the key, which override the latest row's
    values. Partial aggregation reduces a key of any size to one row per task before the shuffle.
    """
    merged = merged or {}
    value_cols = [
        name for name in df.columns if name not in keys and name not in merged
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner"),
        *(agg_expr.alias(name) for name, agg_expr in merged.items()),
    )
    return latest_df.select(
        *(f"_winner.{name}" if name in value_cols else name for name in df.columns)
    )
