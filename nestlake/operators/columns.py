"""Helpers to select, drop, rename and fill columns by name."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the columns by position, raising ``ValueError`` on case-insensitive duplicate names."""
    duplicates = sorted(
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    )
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def rename_matching(df: DataFrame, pattern: str, replacement: str = "") -> DataFrame:
    """Replace every match of ``pattern`` in every column name."""
    return rename_all(df, [re.sub(pattern, replacement, name) for name in df.columns])


def select_matching(
    df: DataFrame, include: str, exclude: str | None = None, always: Sequence[str] = ()
) -> DataFrame:
    """Select the ``always`` columns, followed by those whose name matches ``include`` but not ``exclude``."""
    matching_cols = [
        name
        for name in df.columns
        if name not in always
        and re.search(include, name)
        and not (exclude and re.search(exclude, name))
    ]
    return df.select(*map(quote_identifier, [*always, *matching_cols]))


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns whose name matches ``pattern``."""
    return df.select(
        *(quote_identifier(name) for name in df.columns if not re.search(pattern, name))
    )


def fill_defaults(
    df: DataFrame,
    defaults: Mapping[str, object],
    missing: Literal["add", "skip", "error"] = "add",
) -> DataFrame:
    """Fill nulls in each named column with its default value.

    Flattened data may lack a column altogether, for instance in a season without penalty runs.
    ``missing`` controls whether to add such a column, skip it or raise an error.
    """
    missing_cols = [name for name in defaults if name not in df.columns]
    if missing_cols and missing == "error":
        raise ValueError(f"no such columns: {', '.join(missing_cols)}")
    filled_cols = {
        field.name: F.coalesce(
            F.col(quote_identifier(field.name)),
            F.lit(defaults[field.name]).cast(field.dataType),
        )
        for field in df.schema
        if field.name in defaults
    }
    added_cols = (
        {name: F.lit(defaults[name]) for name in missing_cols}
        if missing == "add"
        else {}
    )
    return df.withColumns(filled_cols | added_cols)
