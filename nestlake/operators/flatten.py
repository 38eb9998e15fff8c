"""Schema-driven flattening of nested columns."""

import math
from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from nestlake.functions import arrays
from nestlake.operators.columns import quote_identifier, rename_all

MapHandling = Literal["keep", "drop", "explode"]


class _PendingColumn(NamedTuple):
    """An output column being flattened, with the SQL expression that selects it from the current DataFrame."""

    name: str
    sql: str
    data_type: DataType


def flatten(
    df: DataFrame,
    separator: str = "_",
    explode_lists: bool = True,
    maps: MapHandling = "keep",
) -> DataFrame:
    """Recursively expand structs into columns and explode arrays into rows.

    Columns are named by their path and keep the depth-first order of the schema. No rows are dropped:
    a null struct yields nulls, and a null or empty array yields one row of nulls. Sibling arrays produce
    a Cartesian product; ``flattened_row_count`` computes its size, and ``normalize_to_tables`` gives each
    array its own table instead. Maps are kept, dropped or exploded into key and value columns.

    The query plan has one generator per array and no shuffle.
    """

    def expand_column(column: _PendingColumn) -> Iterator[_PendingColumn]:
        if isinstance(column.data_type, StructType):
            for field in column.data_type:
                name = f"{column.name}{separator}{field.name}"
                yield from expand_column(
                    _PendingColumn(
                        name,
                        f"{column.sql}.{quote_identifier(field.name)}",
                        field.dataType,
                    )
                )
        elif not isinstance(column.data_type, MapType) or maps == "keep":
            yield column
        elif maps == "explode":
            entry_type = (
                StructType()
                .add("key", column.data_type.keyType)
                .add("value", column.data_type.valueType)
            )
            yield _PendingColumn(
                column.name, f"map_entries({column.sql})", ArrayType(entry_type)
            )

    columns = [
        _PendingColumn(field.name, quote_identifier(field.name), field.dataType)
        for field in df.schema
    ]
    while True:
        columns = [expanded for column in columns for expanded in expand_column(column)]
        first_array = next(
            (column for column in columns if isinstance(column.data_type, ArrayType)),
            None,
        )
        if first_array is None or not explode_lists:
            return rename_all(
                df.selectExpr(*(column.sql for column in columns)),
                [column.name for column in columns],
            )
        element = _PendingColumn(
            first_array.name,
            f"explode_outer({first_array.sql})",
            first_array.data_type.elementType,
        )
        columns = [element if column is first_array else column for column in columns]
        # Use positional aliases so that source column names cannot cause ambiguous references later.
        df = df.selectExpr(
            *(f"{column.sql} AS _{index}" for index, column in enumerate(columns))
        )
        columns = [
            column._replace(sql=f"_{index}") for index, column in enumerate(columns)
        ]


def explode_with_position(
    df: DataFrame, array_col: Column, position_col: str, element_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with its 1-based position in ``position_col``."""
    exploded = df.select("*", F.posexplode(array_col).alias(position_col, element_col))
    return exploded.withColumn(position_col, F.col(position_col) + 1)


def normalize_to_tables(
    df: DataFrame, keys: Sequence[str], table_name: str
) -> dict[str, DataFrame]:
    """Normalize ``df`` into a flat parent table, ``table_name``, and one child table per array or map.

    Each value is stored once. A child table is named by its path and has one row per element. It is keyed
    by the parent's keys and the element's 1-based position, in a column with the suffix '_no'.
    """
    flat_df = flatten(df, explode_lists=False, maps="explode")
    array_fields = [
        field for field in flat_df.schema if isinstance(field.dataType, ArrayType)
    ]
    tables = {table_name: flat_df.drop(*(field.name for field in array_fields))}
    for field in array_fields:
        position_col = f"{field.name}_no"
        element_col = (
            f"{field.name}_item"
            if isinstance(field.dataType.elementType, ArrayType | MapType)
            else field.name
        )
        exploded = flat_df.select(
            *map(quote_identifier, keys),
            F.posexplode(quote_identifier(field.name)).alias(position_col, element_col),
        )
        child_df = exploded.withColumn(
            position_col, F.col(quote_identifier(position_col)) + 1
        )
        tables |= normalize_to_tables(child_df, [*keys, position_col], field.name)
    return tables


def flattened_row_count(value: Column, data_type: DataType) -> Column:
    """Count the rows that ``flatten`` would produce from ``value``, without exploding it."""
    one = F.lit(1).cast("bigint")
    if isinstance(data_type, ArrayType):
        if not _contains_array(data_type.elementType):
            return F.greatest(F.array_size(value), one)
        return F.greatest(
            arrays.total(
                value, lambda item: flattened_row_count(item, data_type.elementType)
            ),
            one,
        )
    if isinstance(data_type, StructType):
        fields_with_arrays = [
            field for field in data_type if _contains_array(field.dataType)
        ]
        return math.prod(
            (
                flattened_row_count(value[field.name], field.dataType)
                for field in fields_with_arrays
            ),
            start=one,
        )
    return one


def flattened_sum(value: Column, data_type: DataType, path: Sequence[str]) -> Column:
    """Sum the integer field at ``path`` over the rows that ``flatten`` would produce."""
    if isinstance(data_type, ArrayType):
        return arrays.total(
            value, lambda item: flattened_sum(item, data_type.elementType, path)
        )
    if not path:
        return F.coalesce(value, F.lit(0))
    sibling_schema = StructType([field for field in data_type if field.name != path[0]])
    return flattened_sum(
        value[path[0]], data_type[path[0]].dataType, path[1:]
    ) * flattened_row_count(value, sibling_schema)


def _contains_array(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_array(field.dataType) for field in data_type)
    return isinstance(data_type, ArrayType)
