"""Databases and tables in the session's catalog."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from nestlake.operators.columns import quote_identifier
from nestlake.operators.folded import Folded
from nestlake.operators.profile import compute_content_digest
from nestlake.session import session_settings
from nestlake.sinks.folders import create_empty_df
from nestlake.sinks.unfolded_files import can_write_flattened, stage_flattened_files
from nestlake.storage import Location

# The file open cost equals the maximum partition size, so each task reads at most one file.
_FILE_BY_FILE = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "32m",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

_NOT_YET_COMPLETE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


@dataclass(frozen=True)
class Table:
    """A catalog table.

    With a ``database_folder`` the table is external: its files are stored in a subfolder named after it
    and outlive the catalog entry. Otherwise it is managed. ``file_format`` can be any format the session
    supports, and is appended to the folder name unless it is Parquet.
    """

    database: str
    name: str
    database_folder: str | None = None
    file_format: str = "parquet"

    @property
    def identifier(self) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(self.name)}"

    @property
    def folder(self) -> str | None:
        suffix = (
            ""
            if self.file_format.lower() == "parquet"
            else f".{self.file_format.lower()}"
        )
        return self.database_folder and f"{self.database_folder}/{self.name}{suffix}"


def create_database(
    spark: SparkSession,
    database: str,
    folder: str | None = None,
    if_missing: bool = True,
) -> None:
    exists_clause = "IF NOT EXISTS" if if_missing else ""
    location_clause = (
        f"LOCATION {_sql_string_literal(str(Location(spark, folder)))}"
        if folder
        else ""
    )
    spark.sql(
        f"CREATE DATABASE {exists_clause} {quote_identifier(database)} {location_clause}"
    )


def describe_database(spark: SparkSession, database: str) -> dict[str, str]:
    """Return a database's catalog metadata, such as 'Location' and 'Owner'."""
    return dict(spark.sql(f"DESCRIBE DATABASE {quote_identifier(database)}").collect())


def list_databases(spark: SparkSession) -> list[str]:
    return [name for (name,) in spark.sql("SHOW DATABASES").collect()]


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop a database; fails if it still contains tables."""
    spark.sql(f"DROP DATABASE {quote_identifier(database)} RESTRICT")


def overwrite_table(
    rows: DataFrame,
    table: Table,
    partition_by: Sequence[str] = (),
    open_files: int = 32,
    options: Mapping[str, object] | None = None,
    folded: Folded | None = None,
) -> DataFrame:
    """Overwrite the data and schema of ``table``, creating it and its database if needed, and read it back.

    Each task uses concurrent writers for its partitions, and only falls back to sorting by partition
    once it has ``open_files`` files open. ``options`` are passed to the file format's writer.

    ``folded`` is a compact, nested representation of the same rows. If given, it is used to write
    external Parquet tables, which is many times faster.
    """
    spark = rows.sparkSession
    is_external_parquet = table.folder and table.file_format.lower() == "parquet"
    if (
        folded
        and is_external_parquet
        and can_write_flattened(Location(spark, table.folder), rows, partition_by)
    ):
        _save_flattened(
            folded,
            create_empty_df(spark, rows.schema),
            table,
            partition_by,
            options or {},
        )
    else:
        _save_as_table(rows, table.identifier, table, partition_by, open_files, options)
    return read_table(spark, table)


def attach_table(spark: SparkSession, table: Table) -> None:
    """Register existing files as an external table if its catalog entry is missing or points elsewhere."""
    folder = str(Location(spark, table.folder))
    if table_exists(spark, table):
        metadata = describe_table(spark, table)
        if folder in (
            str(Location(spark, path))
            for path in (metadata["Location"], unquote(metadata["Location"]))
        ):
            return
        if metadata["Type"] != "EXTERNAL":
            raise ValueError(
                f"{table.identifier} names a managed table, whose files would be lost"
            )
        drop_table(spark, table)
    create_database(spark, table.database, table.database_folder)
    spark.catalog.createTable(table.identifier, path=folder, source=table.file_format)
    if partition_columns(spark, table):
        spark.catalog.recoverPartitions(table.identifier)


def convert_table(
    spark: SparkSession,
    table: Table,
    file_format: str,
    order: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> Table:
    """Convert ``table`` to another file format, preserving its name, columns, partitions and rows.

    The data is written to a staging table, which is validated and then renamed. An interruption at
    any point leaves a complete copy of the data, and a retry finishes the conversion. An external table's
    old files are left in place. Each new file comes from one source file and preserves its row order,
    so nothing is sorted unless ``order`` is given. ``options`` are passed to the writer.
    """
    converted_table = replace(table, file_format=file_format)
    staging_table = Table(table.database, f"{table.name}_as_{file_format.lower()}")
    if (
        table_exists(spark, table)
        and stored_format(spark, table) != file_format.lower()
    ):
        source_df = read_table(spark, table)
        partition_by = partition_columns(spark, table)
        ordered_df = (
            source_df.sortWithinPartitions(*partition_by, *order)
            if order
            else source_df
        )
        with session_settings(spark, _FILE_BY_FILE):
            _save_as_table(
                ordered_df,
                staging_table.identifier,
                converted_table,
                partition_by,
                open_files=2,
                options=options,
            )
        staged_df = read_table(spark, staging_table)
        if (staged_df.dtypes, compute_content_digest(staged_df)) != (
            source_df.dtypes,
            compute_content_digest(source_df),
        ):
            raise RuntimeError(
                f"{file_format} does not hold {table.identifier} unchanged, so it stays as it was"
            )
        drop_table(spark, table)
    if not table_exists(spark, table):
        spark.sql(
            f"ALTER TABLE {staging_table.identifier} RENAME TO {table.identifier}"
        )
    if not table.folder and partition_columns(spark, table):
        # Renaming a managed table moves its files, but the catalog may not update its partition locations.
        spark.sql(f"REPAIR TABLE {table.identifier} SYNC PARTITIONS")
    return converted_table


def stored_format(spark: SparkSession, table: Table) -> str:
    """Return the table's file format as recorded in the catalog, in lower case."""
    return describe_table(spark, table)["Provider"].lower()


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    return spark.table(table.identifier)


def table_exists(spark: SparkSession, table: Table) -> bool:
    return spark.catalog.tableExists(table.identifier)


def partition_columns(spark: SparkSession, table: Table) -> list[str]:
    return [
        column.name
        for column in spark.catalog.listColumns(table.identifier)
        if column.isPartition
    ]


def describe_table(spark: SparkSession, table: Table) -> dict[str, str]:
    """Return a table's catalog metadata, such as 'Provider', 'Location' and 'Type'."""
    return {
        name: value
        for name, value, _ in spark.sql(
            f"DESCRIBE TABLE EXTENDED {table.identifier}"
        ).collect()
    }


def table_folder(spark: SparkSession, table: Table) -> str:
    """Return the storage location of an external or managed table."""
    return table.folder or describe_table(spark, table)["Location"]


def drop_table(spark: SparkSession, table: Table) -> None:
    """Drop a table; for a managed table this also deletes its files."""
    spark.sql(f"DROP TABLE {table.identifier}")


def _save_as_table(
    rows: DataFrame,
    identifier: str,
    table: Table,
    partition_by: Sequence[str],
    open_files: int,
    options: Mapping[str, object] | None = None,
) -> None:
    """Write the files of ``table`` and register them in the catalog as ``identifier``."""
    spark = rows.sparkSession
    create_database(spark, table.database, table.database_folder)
    writer = rows.write.options(
        overwriteSchema=True, partitionOverwriteMode="static"
    ).partitionBy(*partition_by)
    if table.folder:
        writer = writer.option("path", str(Location(spark, table.folder)))
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(open_files)}
    ):
        writer.saveAsTable(
            identifier, format=table.file_format, mode="overwrite", **(options or {})
        )


def _save_flattened(
    folded: Folded,
    empty: DataFrame,
    table: Table,
    partition_by: Sequence[str],
    options: Mapping[str, object],
) -> None:
    """Recreate ``table`` from ``empty`` and load the flattened files, using a staging name until all are committed."""
    spark = empty.sparkSession
    staging_table = Table(table.database, f"{table.name}_being_filled")
    partition_column = next(iter(partition_by), None)
    with stage_flattened_files(
        folded, empty.columns, Location(spark, table.folder), partition_column, options
    ) as commit:
        if table_exists(spark, table):
            drop_table(spark, table)
        _save_as_table(
            empty,
            staging_table.identifier,
            table,
            partition_by,
            open_files=0,
            options={**options, **_NOT_YET_COMPLETE},
        )
        commit()
    if partition_column:
        spark.catalog.recoverPartitions(staging_table.identifier)
    spark.sql(f"ALTER TABLE {staging_table.identifier} RENAME TO {table.identifier}")
    spark.catalog.refreshByPath(str(Location(spark, table.folder)))


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
