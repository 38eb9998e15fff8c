"""Column expression helpers for processing a full text within one row, using only built-in Spark functions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if a lambda in ``body`` references it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def index_range(count: Column, step: int | Column = 1) -> Column:
    """Return the array equivalent of ``range(0, count, step)``, which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def accumulate(
    values: Column, initial: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return a prefix scan, where element ``n`` is ``initial`` combined with the first ``n`` values.

    Each append copies the array, so the result is built in blocks of about sqrt(length) elements.
    """

    def append(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def scan_in_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1

        def append_block(acc: Column, start: Column) -> Column:
            block = F.aggregate(
                F.slice(items, start + 1, block_size),
                F.array(F.element_at(acc, -1)),
                append,
            )
            return F.concat(acc, F.slice(block, 2, block_size))

        return F.aggregate(
            index_range(F.size(items), block_size), F.array(initial), append_block
        )

    return let(values, scan_in_blocks)


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )
