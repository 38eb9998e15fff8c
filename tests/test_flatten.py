"""Tests for flattening and normalizing nested rows, checked against recursive Python reference implementations."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType

from nestlake.operators.flatten import (
    flattened_row_count,
    flattened_sum,
    flatten,
    normalize_to_tables,
)
from nestlake.operators.nested_types import select_fields, drop_fields
from nestlake.reshaping import nested_table_split
from tests.support.builders import make_df, read_table
from tests.support.compare import assert_rows

NUMBERS = ArrayType(IntegerType())
SCHEMA = (
    StructType()
    .add("id", "integer")
    .add("a b", StructType().add("x.y", "string").add("tags", ArrayType(StringType())))
    .add("grid", ArrayType(NUMBERS))
    .add("items", ArrayType(StructType().add("size", "integer").add("parts", NUMBERS)))
)
ROWS = [
    {
        "id": 1,
        "a b": {"x.y": "dot", "tags": ["t", "t"]},
        "grid": [[1, None], [], None],
        "items": [{"size": 5, "parts": [7, 8]}, None, {"size": 2, "parts": []}],
    },
    {"id": 2, "a b": None, "grid": [], "items": None},
]


def reference_flatten(value: object, data_type: DataType) -> list[tuple]:
    if isinstance(data_type, ArrayType):
        return [
            row
            for item in value or [None]
            for row in reference_flatten(item, data_type.elementType)
        ]
    if isinstance(data_type, StructType):
        rows_per_field = [
            reference_flatten((value or {}).get(field.name), field.dataType)
            for field in data_type
        ]
        return [sum(parts, ()) for parts in itertools.product(*rows_per_field)]
    return [(value,)]


def test_sibling_arrays_produce_cartesian_product_without_dropping_rows(spark):
    flat_df = flatten(make_df(spark, ROWS, SCHEMA))
    expected = [flat_row for row in ROWS for flat_row in reference_flatten(row, SCHEMA)]
    assert flat_df.columns == [
        "id",
        "a b_x.y",
        "a b_tags",
        "grid",
        "items_size",
        "items_parts",
    ]
    assert_rows(flat_df, expected)
    assert_rows(flatten(flat_df), expected)


def test_computes_row_counts_and_sums_without_flattening(spark):
    row_struct = F.struct("*")
    nested_df = make_df(spark, ROWS, SCHEMA).select(row_struct.alias("row"))
    result_df = nested_df.select(
        flattened_row_count(F.col("row"), SCHEMA),
        flattened_sum(F.col("row"), SCHEMA, ["items", "size"]),
    )
    reference_rows = [reference_flatten(row, SCHEMA) for row in ROWS]
    assert_rows(
        result_df,
        [(len(rows), sum(row[4] or 0 for row in rows)) for rows in reference_rows],
    )


@pytest.mark.parametrize(
    ("maps", "expected"),
    [
        ("keep", [(1, {"a": [1, 2]}), (2, None)]),
        ("drop", [(1,), (2,)]),
        ("explode", [(1, "a", 1), (1, "a", 2), (2, None, None)]),
    ],
)
def test_map_handling_modes(spark, maps, expected):
    df = make_df(
        spark,
        [(1, {"a": [1, 2]}), (2, None)],
        "id int, by_team map<string, array<int>>",
    )
    assert_rows(flatten(df, maps=maps), expected)


def test_flattens_structs_without_exploding_arrays(spark):
    flat_df = flatten(make_df(spark, ROWS, SCHEMA), separator="/", explode_lists=False)
    assert flat_df.columns == ["id", "a b/x.y", "a b/tags", "grid", "items"]
    assert flat_df.count() == len(ROWS)


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten(make_df(spark, [], "a struct<b: int>, A_b int"))


def test_normalized_tables_have_one_row_per_element_keyed_by_position(spark):
    tables = normalize_to_tables(make_df(spark, ROWS, SCHEMA), ["id"], "rows")
    expected = {
        "rows": [(1, "dot"), (2, None)],
        "a b_tags": [(1, 1, "t"), (1, 2, "t")],
        "grid": [(1, 1), (1, 2), (1, 3)],
        "grid_item": [(1, 1, 1, 1), (1, 1, 2, None)],
        "items": [(1, 1, 5), (1, 2, None), (1, 3, 2)],
        "items_parts": [(1, 1, 1, 7), (1, 1, 2, 8)],
    }
    assert tables.keys() == expected.keys()
    assert tables["items_parts"].columns == [
        "id",
        "items_no",
        "items_parts_no",
        "items_parts",
    ]
    for name, rows in expected.items():
        assert_rows(tables[name], rows)


def test_normalized_archive_has_one_row_per_array_element(spark, awkward_dir):
    docs = read_table(awkward_dir, "match_docs")
    element_counts = Counter(matches=len(docs))

    def count_elements(value: object, name: str) -> None:
        if isinstance(value, list):
            element_counts[name] += len(value)
            for item in value:
                count_elements(item, name)
        elif isinstance(value, dict):
            for key, item in value.items():
                count_elements(item, f"{name}_{key}" if name else key)

    for doc in docs:
        count_elements(doc, "")
    assert_rows(
        nested_table_split(spark, awkward_dir).select("table_name", "row_count"),
        element_counts.items(),
    )


def test_prunes_schema_fields_nested_in_arrays():
    assert (
        select_fields(SCHEMA, ["items.size", "id"]).simpleString()
        == "struct<id:int,items:array<struct<size:int>>>"
    )
    assert drop_fields(SCHEMA, ["a b", "grid", "items.parts"]) == select_fields(
        SCHEMA, ["id", "items.size"]
    )
    with pytest.raises(ValueError, match="weight"):
        select_fields(SCHEMA, ["items.weight"])
