"""Field profiling and schema drift detection for landed files."""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from nestlake.operators.json_leaves import LEAF_KINDS, count_paths, flat_name
from nestlake.sources import schemas, tables

# Represents an array element in a field path.
_ARRAY_PATH_SEGMENT = "[]"


def profile_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per flattened column with its inferred type, frequency and first-seen time.

    Leaf values are pre-aggregated during parsing, so each file emits one row per column.
    """

    def all_kinds_in(*kinds: str) -> Column:
        return F.bool_and(F.col("kind").isin(*kinds))

    data_type = (
        F.when(all_kinds_in("bigint"), "bigint")
        .when(all_kinds_in("bigint", "double"), "double")
        .when(all_kinds_in("boolean"), "boolean")
        .otherwise("string")
    )
    return (
        count_paths(files_df, "content", keep=["file_path", "modified_at"])
        .filter(F.col("kind").isin(*LEAF_KINDS))
        .groupBy(flat_name(F.col("path")).alias("column_name"))
        .agg(
            data_type.alias("data_type"),
            F.sum("values").alias("leaves"),
            F.count_distinct("file_path").alias("files"),
            F.min("modified_at").alias("first_seen"),
        )
    )


def detect_schema_drift(
    files_df: DataFrame,
    schema: StructType = schemas.MATCH_JSON,
    opaque_fields: Collection[str] = schemas.DATA_KEYED_FIELDS,
) -> DataFrame:
    """Return one row per observed field and JSON type that does not conform to ``schema``.

    A null ``declared_type`` indicates a new field, which loads ignore. Otherwise the row is a type
    mismatch, and loads quarantine the affected files. ``opaque_fields`` lists objects with dynamic
    keys, which are not traversed.
    """
    declared_types = dict(_iter_declared_json_types(schema))
    field = F.array_join("path", ".", null_replacement=_ARRAY_PATH_SEGMENT)
    paths_df = count_paths(
        files_df, "content", ["file_path", "modified_at"], opaque=opaque_fields
    ).withColumn("field", field)
    type_lookup = F.map_from_arrays(
        F.lit(list(declared_types)), F.lit(list(declared_types.values()))
    )
    declared_type = F.col("declared_type")
    found_type = F.col("found_type")
    is_compatible = (declared_type == found_type) | (
        (declared_type == "double") & (found_type == "bigint")
    )
    return (
        paths_df.groupBy("field", F.col("kind").alias("found_type"))
        .agg(
            F.try_element_at(type_lookup, F.col("field")).alias("declared_type"),
            F.count_distinct("file_path").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .filter(found_type.isNotNull() & ~is_compatible.eqNullSafe(True))
    )


def json_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the flattened columns of all match files, with their types and first-seen times."""
    return profile_fields(tables.read_match_files(spark, data_dir))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List match file fields that are missing from the declared schema or have a different type."""
    return detect_schema_drift(tables.read_match_files(spark, data_dir))


def _iter_declared_json_types(
    data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and expected JSON type of every field in ``data_type``."""
    container_types = {StructType: "object", MapType: "object", ArrayType: "list"}
    yield ".".join(path), container_types.get(type(data_type), data_type.simpleString())
    if isinstance(data_type, ArrayType):
        yield from _iter_declared_json_types(
            data_type.elementType, (*path, _ARRAY_PATH_SEGMENT)
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_declared_json_types(field.dataType, (*path, field.name))
