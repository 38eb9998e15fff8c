"""Helpers for comparing a DataFrame with expected rows or reference SQL, and for inspecting its query plan."""

from collections.abc import Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from nestlake.sources.tables import TABLE_NAMES


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and comparing doubles with a tolerance."""

    def sort_key(row: tuple) -> str:
        return repr(
            [round(value, 6) if isinstance(value, float) else value for value in row]
        )

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    assert actual == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(expected, key=sort_key)
    ]


def connect(data_dir: str, tables: Iterable[str] = TABLE_NAMES):
    """Open a DuckDB connection with the raw ``tables`` in ``data_dir`` registered as views."""
    conn = duckdb.connect()
    for name in tables:
        conn.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return conn


def assert_equals_sql(
    df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = TABLE_NAMES
) -> None:
    """Assert that columns, types and rows (counting duplicates) match the result of ``sql`` on the raw tables."""
    with connect(data_dir, tables) as conn:
        conn.register("found", df.toArrow())
        conn.execute(f"CREATE TABLE expected AS {sql}")
        schema_queries = (
            f"SELECT column_name, column_type FROM (DESCRIBE {table})"
            for table in ("found", "expected")
        )
        actual_types, expected_types = (
            dict(conn.sql(query).fetchall()) for query in schema_queries
        )
        assert actual_types == expected_types
        select_list = ", ".join(
            (
                f'round("{field.name}"::DOUBLE, 7)'
                if isinstance(field.dataType, DoubleType)
                else f'"{field.name}"'
            )
            for field in df.schema
        )
        unexpected, missing = (
            conn.sql(
                f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right} LIMIT 3"
            ).fetchall()
            for left, right in (("found", "expected"), ("expected", "found"))
        )
        assert (
            not unexpected and not missing
        ), f"surplus: {unexpected}\nmissing: {missing}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain('formatted')``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
