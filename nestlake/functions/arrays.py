"""Per-row aggregations over array columns. Null arrays are treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def length(items: Column) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0))


def total(
    items: Column, value_fn: Callable[[Column], Column] = lambda item: item
) -> Column:
    """Sum ``value_fn`` over the array as a bigint, treating nulls as 0."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(
            items, zero, lambda acc, item: acc + F.coalesce(value_fn(item), zero)
        ),
        zero,
    )


def count_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return length(F.filter(items, predicate)).cast("bigint")


def running_totals(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Return prefix sums: element ``n`` sums ``value_fn`` over the first ``n`` items. Values must be non-null."""
    return F.aggregate(
        items,
        F.array(F.lit(0).cast("bigint")),
        lambda acc, item: F.array_append(acc, F.element_at(acc, -1) + value_fn(item)),
    )


def flatten_arrays(arrays: Column) -> Column:
    """Flatten an array of arrays, skipping null inner arrays."""
    return F.flatten(F.array_compact(arrays))


def distinct_non_null(items: Column) -> Column:
    """Return the distinct non-null elements in order of first appearance."""
    return F.array_distinct(F.array_compact(items))


def sorted_distinct(items: Column) -> Column:
    """Return the distinct non-null elements in ascending order. Strings sort by code point."""
    return F.sort_array(distinct_non_null(items))
