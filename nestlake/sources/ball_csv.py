"""Readers and cleaning helpers for the ball-by-ball CSV export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.text import is_full_match, parse_int_or_zero
from nestlake.operators.profile import row_hash
from nestlake.sinks.folders import CSV_DIALECT, append_csv
from nestlake.sources import schemas, tables
from nestlake.workspace import scratch_folder

# Columns that break down ``extras`` by type, in export order.
EXTRA_COLUMNS = ("wides", "noballs", "byes", "legbyes", "penalty")
RUN_COLUMNS = ("runs_off_bat", "extras", *EXTRA_COLUMNS)


def read_ball_csv(
    spark: SparkSession, source: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read a directory of CSV files with headers. All columns are strings, and empty strings become null.

    A header that does not match the schema raises an error. Enable ``quoted_line_breaks`` only if values
    may contain line breaks, since it prevents Spark from splitting a large file across tasks.
    """
    reader = spark.read.schema(schemas.BALL_ROWS).options(**CSV_DIALECT)
    return reader.options(multiLine=quoted_line_breaks, enforceSchema=False).csv(source)


def read_exported_ball_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ``ball_rows`` table to CSV files in the workspace and read them back.

    Multiline CSV files are not splittable anyway, so compression does not reduce parallelism.
    """
    csv_dir = str(scratch_folder(spark, "ball-csv"))
    append_csv(tables.ball_rows(spark, data_dir), csv_dir, compression="snappy")
    return read_ball_csv(spark, csv_dir, quoted_line_breaks=True)


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop header rows left in the data when files were concatenated."""
    return df.filter(~F.col("match_id").eqNullSafe("match_id"))


def clean_balls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop header rows, deduplicate deliveries and return ``columns`` with run columns parsed as integers.

    Duplicates are identified by a 128-bit hash of the full row, so unselected columns are not shuffled.
    Run values that are not small whole numbers default to 0.
    """
    hash_cols = (
        row_hash(df.columns, seed).alias(f"_digest_{seed}") for seed in range(2)
    )
    output_cols = (
        parse_int_or_zero(F.col(name)).alias(name) if name in RUN_COLUMNS else name
        for name in columns
    )
    return (
        drop_header_rows(df)
        .select(*output_cols, *hash_cols)
        .distinct()
        .select(*columns)
    )


def parse_ball_label(
    label: Column, number: str = "[0-9]{1,9}"
) -> tuple[Column, Column]:
    """Parse a label such as '3.10' into over and ball numbers. Both are null if the label is invalid."""
    is_valid = is_full_match(label, rf"{number}\.{number}")
    over, ball_no = (
        F.when(is_valid, F.substring_index(label, ".", index).try_cast("int"))
        for index in (1, -1)
    )
    return over, ball_no
