"""Tests that check file layouts, table details and the catalog against the files on disk."""

from collections import Counter
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from nestlake.maintenance import ball_csv_repartition, catalog_lifecycle, table_detail
from nestlake.maintenance.layout import compute_file_stats, rewrite_as_files
from nestlake.sinks import catalog
from nestlake.sinks.snapshots import NULL_PARTITION
from tests.support.builders import ball_row, read_table, write_tables
from tests.support.compare import assert_rows
from tests.support.traffic import capture_io_metrics


def test_repartition_preserves_rows_and_balances_files_despite_duplicates(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, ball_rows=[{}] * 1000 + [ball_row(ball=str(i)) for i in range(1000)]
    )
    input_counts = Counter(
        tuple(row.values()) for row in read_table(data_dir, "ball_rows")
    )
    report_df = ball_csv_repartition(spark, data_dir, str(tmp_path / "out"))

    expected = []
    for num_files in (2, 16, 20):
        files = [
            pq.read_table(file)
            for file in tmp_path.glob(f"out/ball_rows_in_{num_files}_files/part-*")
        ]
        assert (
            Counter(tuple(row.values()) for file in files for row in file.to_pylist())
            == input_counts
        )
        min_rows = min(map(len, files))
        max_rows = max(map(len, files))
        assert max_rows <= 1.25 * min_rows
        expected.append((num_files, 2000, 1001, num_files, min_rows, max_rows))
    assert_rows(report_df, expected)


def test_rewrite_bounds_bytes_read_per_task_by_output_file_size(spark, tmp_path):
    df = spark.range(400_000, numPartitions=3).selectExpr(
        "string(id DIV 300) AS match", "hash(id) % 50 AS runs"
    )
    with capture_io_metrics(spark) as io_metrics:
        stored_df = rewrite_as_files(df, str(tmp_path), 2)
    assert io_metrics["most_read"] < 1.5 * max(
        file.stat().st_size for file in tmp_path.glob("part-*")
    )
    assert_rows(
        compute_file_stats(stored_df),
        [(400_000, df.distinct().count(), 2, 200_000, 200_000)],
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, (0, 0, 0, None, None)), (3, (3, 3, 3, 1, 1))]
)
def test_rewrite_with_fewer_rows_than_files(spark, tmp_path, rows, expected):
    assert_rows(
        compute_file_stats(rewrite_as_files(spark.range(rows), str(tmp_path), 5)),
        [expected],
    )


def test_coalesce_cannot_increase_file_count(spark, tmp_path):
    df = spark.range(100, numPartitions=4)
    file_counts = [
        len(rewrite_as_files(df, str(tmp_path), num_files, even=False).inputFiles())
        for num_files in (2, 9)
    ]
    assert file_counts == [2, 4]


def test_table_detail_matches_partitions_on_disk(spark, awkward_dir, tmp_path):
    detail_df = table_detail(spark, awkward_dir, str(tmp_path))
    row_counts = Counter(
        row["season"] or None for row in read_table(awkward_dir, "ball_rows")
    )
    sizes = {
        unquote(directory.name.removeprefix("season=")): [
            file.stat().st_size for file in directory.glob("part-*")
        ]
        for directory in tmp_path.glob("bronze/ball_rows/season=*")
    }
    sizes[None] = sizes.pop(NULL_PARTITION)
    expected = [
        (
            season,
            row_counts[season],
            22,
            len(sizes[season]),
            sum(sizes[season]),
            "parquet",
        )
        for season in row_counts
    ]
    assert_rows(detail_df, expected)


def test_catalog_lifecycle_does_not_affect_other_databases(spark, awkward_dir):
    databases = catalog.list_databases(spark)
    report_df = catalog_lifecycle(spark, awkward_dir)
    assert_rows(
        report_df.filter("NOT succeeded").select("step_no", "table_exists"), [(5, True)]
    )
    assert catalog.list_databases(spark) == databases
