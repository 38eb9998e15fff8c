"""Prune nested schemas by dotted field path. Arrays do not add a path segment."""

from collections.abc import Collection, Iterator

from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def iter_field_paths(
    struct: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield each field's path and type, using the innermost element type for arrays."""
    for field in struct:
        path = (*prefix, field.name)
        field_type = element_type(field.dataType)
        yield path, field_type
        if isinstance(field_type, StructType):
            yield from iter_field_paths(field_type, path)


def element_type(data_type: DataType) -> DataType:
    """Return the innermost element type of an array, or ``data_type`` itself if it is not an array."""
    return (
        element_type(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else data_type
    )


def select_fields(data_type: DataType, paths: Collection[str]) -> DataType:
    """Return ``data_type`` with only the fields at ``paths``, preserving the original field order."""
    if isinstance(data_type, ArrayType):
        return ArrayType(select_fields(data_type.elementType, paths))
    _validate_field_paths(data_type, paths)
    selected_fields = []
    for field in data_type:
        if field.name in paths:
            selected_fields.append(field)
        elif child_paths := _get_child_paths(field.name, paths):
            selected_fields.append(
                StructField(field.name, select_fields(field.dataType, child_paths))
            )
    return StructType(selected_fields)


def drop_fields(data_type: DataType, paths: Collection[str]) -> DataType:
    """Return ``data_type`` without the fields at ``paths``."""
    if not paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(drop_fields(data_type.elementType, paths))
    _validate_field_paths(data_type, paths)
    return StructType(
        [
            StructField(
                field.name,
                drop_fields(field.dataType, _get_child_paths(field.name, paths)),
            )
            for field in data_type
            if field.name not in paths
        ]
    )


def _get_child_paths(name: str, paths: Collection[str]) -> list[str]:
    return [
        path.removeprefix(f"{name}.") for path in paths if path.startswith(f"{name}.")
    ]


def _validate_field_paths(struct: StructType, paths: Collection[str]) -> None:
    unknown = {path.split(".")[0] for path in paths} - set(struct.names)
    if unknown:
        raise ValueError(f"no such fields: {', '.join(sorted(unknown))}")
