"""Read and write datasets stored as a folder of files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.storage import Location, ScratchFolder

# RFC 4180 with a header line; leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size.
CSV_ROWS_PER_FILE = 250_000

_SUCCESS = "_SUCCESS"


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a stored dataset. Pass ``schema`` to support empty datasets and preserve partition column types."""
    return spark.read.load(path, format=file_format, schema=schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def overwrite_folder(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite all data at ``path`` with ``df`` and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.save(path, format=file_format, mode="overwrite")
    return read_folder(df.sparkSession, path, df.schema, file_format)


def create_folder(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``df`` to ``path``, which must not already contain data, and read it back.

    The data is staged in a sibling folder and then moved, so a crash leaves no partial output to block
    the next run, and concurrent runs cannot mix their rows.
    """
    spark = df.sparkSession
    require_empty_path(spark, path)
    folder = Location(spark, path)
    write_fn = df.write.format(file_format).partitionBy(*partition_by).save
    if not (
        _commit_to_existing_folder(spark, folder, write_fn)
        if folder.exists()
        else folder.make_once(write_fn)
    ):
        raise FileExistsError(f"another run has written {path}")
    return read_folder(spark, path, df.schema, file_format)


def require_empty_path(spark: SparkSession, path: str) -> None:
    if _committed_names(Location(spark, path)):
        raise FileExistsError(f"{path} already holds files")


def append_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Append ``df`` to a folder of CSV files with a header, keeping the existing files."""
    writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    writer.csv(path, mode="append", compression=compression)


def _committed_names(folder: Location) -> set[str]:
    return set(folder.glob("*")) - {"_temporary"}


def _commit_to_existing_folder(
    spark: SparkSession, folder: Location, write_fn: Callable[[str], None]
) -> bool:
    """Stage output and move it into an existing ``folder``; roll back and return False on a concurrent write."""
    staging_folder = ScratchFolder(spark, str(folder.parent), "draft")
    try:
        write_fn(str(staging_folder))
        if _committed_names(folder):
            return False
        staged_names = set(staging_folder.glob("*")) - {_SUCCESS}
        for name in staged_names:
            (staging_folder / name).move_to(folder / name)
        if _committed_names(folder) != staged_names:
            for name in staged_names:
                (folder / name).move_to(staging_folder / name)
            return False
        (folder / _SUCCESS).publish_text("")
        return True
    finally:
        staging_folder.remove()
