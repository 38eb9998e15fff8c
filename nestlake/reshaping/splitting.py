"""Normalize a nested table into one flat table per array, for tools that cannot read nested columns."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from nestlake.operators.flatten import normalize_to_tables
from nestlake.operators.nested_types import element_type, select_fields
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import schemas, tables

Reader = Callable[[StructType], DataFrame]


def read_pruned_splits(
    reader: Reader, schema: StructType, keys: Sequence[str], root_name: str
) -> dict[str, DataFrame]:
    """Read each table of ``normalize_to_tables`` with only its own fields, as Spark cannot do this pruning itself."""
    expected_columns = {
        table_name: df.columns
        for table_name, df in normalize_to_tables(
            reader(schema), keys, root_name
        ).items()
    }
    paths_by_collection = defaultdict(list)
    for collection_path, path in _iter_leaf_paths(schema, "", ""):
        paths_by_collection[collection_path].append(path)
    pruned_splits = (
        normalize_to_tables(
            reader(select_fields(schema, [*keys, *paths])), keys, root_name
        )
        for paths in paths_by_collection.values()
    )
    pruned_tables = {}
    for table_name, df in (
        entry for split_tables in pruned_splits for entry in split_tables.items()
    ):
        if df.columns == expected_columns[table_name]:
            pruned_tables.setdefault(table_name, df)
    return pruned_tables


def write_split_tables(
    split_tables: Mapping[str, DataFrame], target_dir: str
) -> DataFrame:
    """Overwrite each table's folder under ``target_dir`` and return the stored row and column counts."""
    size_dfs = []
    for table_name, df in split_tables.items():
        stored_df = overwrite_folder(df, f"{target_dir}/{table_name}")
        size_dfs.append(
            stored_df.agg(
                F.lit(table_name), F.count("*"), F.lit(len(stored_df.columns))
            )
        )
    return reduce(DataFrame.union, size_dfs).toDF(
        "table_name", "row_count", "column_count"
    )


def nested_table_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the archive as one flat table per array to avoid duplicating values, and list those tables."""
    reader = partial(tables.read, spark, data_dir, "match_docs")
    split_tables = read_pruned_splits(
        reader, schemas.MATCH_DOCS, ["match_id"], "matches"
    )
    return write_split_tables(
        split_tables, Lake(spark, out_dir).folder("split_matches")
    )


def _iter_leaf_paths(
    schema: StructType, prefix: str, collection_path: str
) -> Iterator[tuple[str, str]]:
    """Yield the dotted paths ``(innermost array or map, leaf field)`` for every leaf in ``schema``."""
    for field in schema:
        path = prefix + field.name
        inner_type = element_type(field.dataType)
        innermost_path = (
            path if isinstance(field.dataType, ArrayType | MapType) else collection_path
        )
        yield from (
            _iter_leaf_paths(inner_type, f"{path}.", innermost_path)
            if isinstance(inner_type, StructType)
            else [(innermost_path, path)]
        )
