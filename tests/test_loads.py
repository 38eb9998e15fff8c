"""Tests for bronze, silver and typed table loads: sources, file layout and restarts."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from nestlake.plans.typed_balls import load_typed_balls
from nestlake.sinks import catalog
from nestlake.sinks.lake import Lake
from nestlake.sources import schemas
from tests.support.builders import (
    ball_row,
    delivery,
    document,
    make_df,
    innings,
    write_files,
)
from tests.support.compare import assert_rows


def make_unordered_match(*dates: str) -> dict:
    """Build a six-delivery match with its teams and overs in reverse sort order."""
    overs = [{"over": over_no, "deliveries": [delivery(1)]} for over_no in (10, 2, 0)]
    return document(
        {"team": "Reds", "overs": overs},
        {"team": "Blues", "overs": overs},
        dates=list(dates),
    )


@pytest.fixture
def source(tmp_path) -> str:
    contents = {
        f"2014/{i}.json": make_unordered_match("2014-05-01") for i in range(1, 21)
    }
    contents |= {
        "v1.1/new year.json": make_unordered_match("2014-12-31", "2015-01-01"),
        "v1.1/README": "Match files.",
    }
    return write_files(tmp_path / "landing", contents)


def column_chunks(directory: str) -> list[pq.ColumnChunkMetaData]:
    footers = map(
        pq.read_metadata, Path(directory.removeprefix("file:")).rglob("part-*.parquet")
    )
    row_groups = (
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    )
    return [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]


def test_convert_table_preserves_file_boundaries_and_row_order(spark):
    table = Lake(spark, file_format="orc").table("scores", "rows")
    df = spark.range(400, numPartitions=40).selectExpr("-id AS value", "2015 AS season")
    catalog.overwrite_table(df, table, ["season"])
    table_dir = Path(
        catalog.convert_table(spark, table, "parquet").folder.removeprefix("file:")
    )
    actual = [
        pq.ParquetFile(file).read()["value"].to_pylist()
        for file in table_dir.rglob("part-*.parquet")
    ]
    assert sorted(actual, reverse=True) == [
        list(range(start, start - 10, -1)) for start in range(0, -400, -10)
    ]


def test_every_csv_row_is_loaded_deduplicated_or_quarantined(spark, tmp_path):
    duplicate_rows = [
        ball_row(ball="3.10"),
        ball_row(ball=" 03.10", wides="0", striker="Ann "),
    ]
    invalid_rows = [
        ball_row(bowler=" "),
        ball_row(start_date="01/04/2015"),
        ball_row(byes="-1"),
        ball_row(ball="?"),
    ]
    df = make_df(
        spark,
        [*duplicate_rows, ball_row(season="2015/16"), *invalid_rows],
        schemas.BALL_ROWS,
    )
    result = load_typed_balls(df, str(tmp_path / "typed"), str(tmp_path / "quarantine"))

    assert (result.input_rows, result.kept, result.repeated, result.rejected) == (
        7,
        2,
        1,
        4,
    )
    assert_rows(
        result.table.select("season", "over_no", "ball_no", "wides"),
        [("2015", 3, 10, 0), ("2015/16", 0, 1, 0)],
    )
    assert len(list((tmp_path / "typed").glob("season=*"))) == 2
    reasons = ("missing bowler", "invalid start_date", "invalid byes", "invalid ball")
    expected_quarantined = [
        (*map(row.get, df.columns), reason)
        for row, reason in zip(invalid_rows, reasons)
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "quarantine")), expected_quarantined)
