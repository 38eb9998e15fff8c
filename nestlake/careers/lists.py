"""Extract HTML tables from fetched pages and parse the career batting and bowling lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import text
from nestlake.operators.html_tables import parse_table_rows
from nestlake.sinks.folders import append_csv, overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import tables
from nestlake.workspace import stage

# The career list is the third table on a page, after the menu and pagination tables.
LIST_TABLE_NO = 2

# Output columns of the cleaned batting list.
BATTING_COLUMNS = (
    "Player",
    "Nationality",
    "Span",
    "Runs",
    "Mat",
    "Inns",
    "NO",
    "HS",
    "Ave",
    "100",
    "50",
    "0",
)

# Map source headers to output column names for the integer and decimal bowling statistics.
BOWLING_COUNTS = {
    "Mat": "matches",
    "Inns": "innings",
    "Balls": "balls",
    "Runs": "runs_conceded",
    "Wkts": "wickets",
    "5": "five_wickets",
}
BOWLING_RATES = {"Ave": "average", "Econ": "economy"}

_PAGE_COLUMNS = ("page_id", "url", "fetched_at")


def extract_page_cells(pages: DataFrame) -> DataFrame:
    """Return one row per table cell, with its column header, if any, as ``column_name``."""
    cell_no = F.col("cell_no")
    cells = parse_table_rows(pages, "html", ["page_id"]).select(
        "*", F.posexplode("cells").alias("cell_no", "cell_text")
    )
    return cells.select(
        "page_id",
        "table_no",
        "row_no",
        cell_no,
        F.get("is_header", cell_no).alias("is_header"),
        F.when(
            F.get("first_row_is_header", cell_no), F.get("first_row_cells", cell_no)
        ).alias("column_name"),
        "cell_text",
    )


def extract_player_rows(
    pages: DataFrame, stat_type: str, columns: Sequence[str]
) -> DataFrame:
    """Extract player rows from all ``stat_type`` pages, with the page id, URL, fetch time and ``row_no``.

    ``columns`` are looked up by header because they vary by match format; missing columns are null.
    Rows whose cell count differs from the header's, such as notices, are skipped. A ``Player`` value
    of 'A Bo (XY)' is split into ``Player`` 'A Bo ' and ``Nationality`` 'XY'.
    """
    rows = parse_table_rows(
        pages.filter(F.col("url").endswith(f"type={stat_type}")), "html", _PAGE_COLUMNS
    )
    player_rows = rows.filter(
        (F.col("table_no") == LIST_TABLE_NO)
        & (F.col("row_no") > 0)
        & (F.array_size("cells") == F.array_size("first_row_cells"))
    )
    cells = (
        F.get("cells", F.array_position("first_row_cells", name).cast("int") - 1).alias(
            name
        )
        for name in columns
    )
    player = F.col("Player")
    return player_rows.select(*_PAGE_COLUMNS, "row_no", *cells).withColumns(
        {
            "Nationality": text.extract_parenthesised(player),
            "Player": text.remove_parenthesised(player),
        }
    )


def parse_batting_rows(pages: DataFrame) -> DataFrame:
    """Parse batting rows, stripping the not-out asterisk from ``HS`` and casting it to bigint."""
    high_score = text.parse_bigint(F.replace("HS", F.lit("*")))
    return extract_player_rows(pages, "batting", BATTING_COLUMNS).withColumn(
        "HS", high_score
    )


def parse_bowling_rows(pages: DataFrame) -> DataFrame:
    """Parse bowling rows into typed columns, splitting ``BBI`` (such as '4/21') into wickets and runs."""
    best_wickets, best_runs = (
        F.regexp_extract("BBI", r"\A([0-9]+)/([0-9]+)\z", group) for group in (1, 2)
    )
    return extract_player_rows(
        pages, "bowling", ["Player", "Span", "BBI", *BOWLING_COUNTS, *BOWLING_RATES]
    ).select(
        "page_id",
        "row_no",
        format_id().alias("format_id"),
        "fetched_at",
        F.trim("Player").alias("player"),
        F.col("Nationality").alias("nationality"),
        F.col("Span").alias("span"),
        *(
            text.parse_bigint(F.col(header)).alias(name)
            for header, name in BOWLING_COUNTS.items()
        ),
        text.parse_bigint(best_wickets).alias("best_wickets"),
        text.parse_bigint(best_runs).alias("best_runs"),
        *(
            text.parse_double(F.col(header)).alias(name)
            for header, name in BOWLING_RATES.items()
        ),
    )


def format_id() -> Column:
    """Extract the match format id from the ``url`` column, or null if it is missing."""
    return F.regexp_extract("url", "class=([0-9]+)", 1).try_cast("int")


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all tables from the fetched pages as one row per cell, so different lists share a schema."""
    return extract_page_cells(tables.read_stat_pages(spark, data_dir))


def career_batting_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the career batting lists, append them to a CSV directory and return the appended rows."""
    cleaned = stage(
        parse_batting_rows(tables.read_stat_pages(spark, data_dir)).select(
            *BATTING_COLUMNS
        )
    )
    append_csv(cleaned, Lake(spark, out_dir).folder("career_batting_csv"))
    return cleaned


def career_bowling_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the career bowling lists from all fetches to a single typed table."""
    cleaned = parse_bowling_rows(tables.read_stat_pages(spark, data_dir))
    return overwrite_folder(cleaned, Lake(spark, out_dir).folder("career_bowling"))
