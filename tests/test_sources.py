"""Tests for reading and writing landing and CSV directories on disk."""

import pytest

from nestlake.sinks.folders import append_csv
from nestlake.sources import landing, schemas
from nestlake.sources.ball_csv import read_ball_csv
from tests.support.builders import ball_row, make_files_df, make_df, write_files
from tests.support.compare import assert_rows

FILE_TREE = {
    "1.json": "one",
    "a b/50%/c+d/deep/é.json": "two\r\nlines",
    "season=2014/[x]{y}*.json": "three",
    "_drafts/4.json": "hidden folder",
    "a b/.5.json": "hidden file",
    "a b/empty.json": None,
    "12:30/a:b.json": "colons",
    "packed.gz": "not packed at all",
}


def test_unpack_and_read_files_round_trip(spark, tmp_path):
    root = str(tmp_path / "land [1] 5%")
    assert landing.unpack_files(make_files_df(spark, FILE_TREE), root) == len(FILE_TREE)
    assert [path.name for path in tmp_path.iterdir()] == ["land [1] 5%"]
    assert_rows(
        landing.read_files(spark, root).select("file_path", "content"),
        FILE_TREE.items(),
    )
    sizes = [
        (path, len((content or "").encode())) for path, content in FILE_TREE.items()
    ]
    assert_rows(
        landing.list_files(spark, root).select("file_path", "size_bytes"), sizes
    )


def test_listing_parallelizes_large_directory_reads_and_batches_directory_traversal(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "_ENTRIES_PER_TURN", 30)
    monkeypatch.setattr(landing, "_FOLDERS_PER_TURN", 4)
    contents = {f"raw/2014/{i}.json": str(i) for i in range(200)}
    contents |= {f"old/{i}/a/b/c/d/e/f/{i}.json": "deep" for i in range(12)}
    listing = landing.Listing.of(spark, write_files(tmp_path, contents))
    assert (listing.file_count, listing.total_bytes) == (
        len(contents),
        len("".join(contents.values())),
    )
    assert len({file.split("turn=")[1][0] for file in listing.files.inputFiles()}) > 2
    rows = (
        listing.read()
        .selectExpr("file_path", "content", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:2] for row in rows) == sorted(contents.items())
    assert len({row.task for row in rows if row.file_path.startswith("raw/2014/")}) == 8


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of the target folder"):
        landing.unpack_files(
            make_files_df(spark, {"../stray.json": "{}"}), str(tmp_path / "landing")
        )
    assert not (tmp_path / "stray.json").exists()


def test_read_files_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.read_files(spark, str(tmp_path / "absent"))


def test_append_and_read_csv_round_trip(spark, tmp_path):
    input_rows = [
        ball_row(venue='The "Old",\nGreen\\', striker=" Ann "),
        ball_row(match_id="#1", wides="01"),
        {},
    ]
    df = make_df(spark, input_rows, schemas.BALL_ROWS)
    append_csv(df, str(tmp_path))
    append_csv(df, str(tmp_path))
    assert_rows(
        read_ball_csv(spark, str(tmp_path), quoted_line_breaks=True),
        map(tuple, df.collect() * 2),
    )


def test_read_ball_csv_raises_on_header_mismatch(spark, tmp_path):
    source_dir = write_files(
        tmp_path, {"balls.csv": ",".join(reversed(schemas.BALL_ROWS.names)) + "\n1\n"}
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_ball_csv(spark, source_dir).collect()
