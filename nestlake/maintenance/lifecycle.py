"""Check that a catalog supports the operations required by load and cleanup jobs."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from nestlake.sinks import catalog
from nestlake.sources import tables
from nestlake.storage import Location
from nestlake.workspace import scratch_folder

_log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "step_no int, step string, succeeded boolean, database_exists boolean, table_exists boolean, "
    "row_count bigint, column_count int"
)


def run_catalog_lifecycle_check(
    df: DataFrame, overwrite_columns: Sequence[str]
) -> DataFrame:
    """Create and drop a temporary database and a managed table populated from ``df``.

    The table is written, overwritten with only ``overwrite_columns``, and dropped. Dropping the database
    while it contains the table is expected to fail. Return one row per step with the resulting catalog state.
    """
    spark = df.sparkSession
    database = f"drill_{uuid.uuid4().hex}"
    database_path = str(scratch_folder(spark, "database"))
    table = catalog.Table(database, "rows")

    def create_database(if_missing: bool) -> None:
        catalog.create_database(spark, database, database_path, if_missing)
        _log.info(
            "database %s: %s", database, catalog.describe_database(spark, database)
        )

    def drop_table() -> None:
        table_location = Location(spark, catalog.table_folder(spark, table))
        catalog.drop_table(spark, table)
        if table_location.exists():
            raise RuntimeError(
                f"dropping {table.identifier} left its files at {table_location}"
            )

    steps = [
        ("create_database", lambda: create_database(if_missing=False)),
        ("create_database", lambda: create_database(if_missing=True)),
        ("write_table", lambda: catalog.overwrite_table(df, table)),
        (
            "overwrite_table",
            lambda: catalog.overwrite_table(df.select(*overwrite_columns), table),
        ),
        ("drop_database", lambda: catalog.drop_database(spark, database)),
        ("drop_table", drop_table),
        ("drop_database", lambda: catalog.drop_database(spark, database)),
    ]
    report = []
    for step_no, (name, action) in enumerate(steps, start=1):
        try:
            action()
            succeeded = True
        except AnalysisException as exc:
            if exc.getCondition() != "SCHEMA_NOT_EMPTY":
                raise
            succeeded = False
        report.append((step_no, name, succeeded, *_get_catalog_state(spark, table)))
    return spark.createDataFrame(report, _REPORT_SCHEMA)


def catalog_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, describe, list and drop a database and a managed table of the ball rows."""
    return run_catalog_lifecycle_check(
        tables.ball_rows(spark, data_dir), ["match_id", "striker", "runs_off_bat"]
    )


def _get_catalog_state(
    spark: SparkSession, table: catalog.Table
) -> tuple[bool, bool, int | None, int | None]:
    """Return whether the database and table exist, along with the table's row and column counts."""
    database_exists = table.database in catalog.list_databases(spark)
    if not catalog.table_exists(spark, table):
        return database_exists, False, None, None
    table_df = catalog.read_table(spark, table)
    return database_exists, True, table_df.count(), len(table_df.columns)
